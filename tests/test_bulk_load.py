"""Loads of the bulk data set from made-up session archives."""

from __future__ import annotations

import base64
import datetime as dt
import io
import json
import zipfile

import pytest

from billtrail.plans import bulk_load
from billtrail.sources import files

SCHEMA = "dataset long, archive string, data string"


def packed(version: str, bills: int, votes: int = 1, people: tuple = (1, 2)) -> str:
    members = {"TX/1/hash.md5": version}
    for n in range(bills):
        members[f"TX/1/bill/{n}.json"] = json.dumps({"bill": {"bill_id": n, "bill_number": f"HB{n}", "committee": []}})
    for n in range(votes):
        cast = [{"people_id": p, "vote_id": 1, "vote_text": "Yea"} for p in (*people, people[0])]
        members[f"TX/1/vote/{n}.json"] = json.dumps({"roll_call": {"roll_call_id": n, "bill_id": 0, "votes": cast}})
    for p in people:
        members[f"TX/1/people/{p}.json"] = json.dumps({"person": {"people_id": p, "name": "A", "party": "D"}})
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return base64.b64encode(file.getvalue()).decode()


def test_only_changed_archives_are_loaded(spark, tmp_path):
    out = str(tmp_path / "bulk")

    def load(day, *archives):
        return bulk_load.load_archives(spark.createDataFrame(archives, SCHEMA), out, dt.datetime(2025, 1, day))

    def counts():
        return {(r.session_id, r.table_name): r.n_rows for r in bulk_load.loaded_rows(spark, out).collect()}

    def state():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    first = [(1, "1-0.zip", packed("007", 3)), (1, "1-1.zip", packed("8", 2)), (2, "2.zip", packed("9", 1, votes=0))]
    assert load(1, *first) == 3
    assert counts() == {(1, "bills"): 5, (1, "votes"): 6, (1, "people"): 2,
                        (2, "bills"): 1, (2, "votes"): 0, (2, "people"): 2}
    before = state()
    assert load(2, *first) == 0 and state() == before

    # A new version replaces its own archive's rows, also where it has fewer or none.
    assert load(3, first[0], (1, "1-1.zip", packed("10", 4, votes=0, people=(3,)))) == 1
    assert counts() == {(1, "bills"): 7, (1, "votes"): 3, (1, "people"): 3,
                        (2, "bills"): 1, (2, "votes"): 0, (2, "people"): 2}
    # The former version is a change too.
    assert load(4, *first) == 1
    assert counts()[1, "bills"] == 5


def test_a_load_that_stops_leaves_the_former_rows(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "bulk")
    archive = spark.createDataFrame([(1, "a.zip", packed("1", 3))], SCHEMA)
    bulk_load.load_archives(archive, out, dt.datetime(2025, 1, 1))
    changed = spark.createDataFrame([(1, "a.zip", packed("2", 9))], SCHEMA)

    def stops(docs, keep):
        raise OSError("stopped")

    with monkeypatch.context() as stopped, pytest.raises(OSError):
        stopped.setitem(bulk_load.TABLES, "people", ("people", stops))
        bulk_load.load_archives(changed, out, dt.datetime(2025, 1, 2))
    assert bulk_load.read_loaded(spark, out, "bills").count() == 3
    bulk_load.load_archives(changed, out, dt.datetime(2025, 1, 3))
    assert bulk_load.read_loaded(spark, out, "bills").count() == 9


def test_members_come_in_bounded_batches(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(files, "BATCH_BYTES", 100)
    batch = pa.RecordBatch.from_pydict({"archive": ["a"], "data": [packed("1", 50)], "only": pa.nulls(1, pa.string())})
    parts = list(files._members(iter([batch])))
    assert len(parts) > 20 and sum(map(len, parts)) == 54
    assert max(sum(len(text.as_py()) for text in part.column(3)) for part in parts) < 300


@pytest.mark.parametrize("size", [0, 1, 2, 3, 100])
def test_base64_file_reads_like_its_bytes(size):
    raw = bytes(range(size))
    file = files.Base64File(base64.b64encode(raw).decode())
    for start in range(0, size + 2, 7):
        file.seek(start)
        assert file.read(10) == raw[start:start + 10]
    assert file.seek(0, io.SEEK_END) == size


def test_child_lists_become_tables(spark, tmp_path):
    docs = [{"bill": {"bill_id": 1, "progress": [{"date": "2025-01-01", "event": 4}, {"event": None}], "votes": [],
                      "history": [{"action": "a=b"}], "sponsors": [{"people_id": 1}]}}, {"bill": {"bill_id": 2}}]
    out = str(tmp_path / "children")
    for _ in range(2):
        bulk_load.load_children(spark.createDataFrame([(json.dumps(d),) for d in docs], "content string"), out)
    assert sorted(map(tuple, bulk_load.child_rows(spark, out).collect())) == [
        ("history", 1, ["action=a=b"]), ("progress", 1, ["date=", "event="]), ("progress", 1, ["date=2025-01-01", "event=4"])]
    assert len(list((tmp_path / "children").iterdir())) == 9


def test_archives_are_dealt_out_without_sorting_them(spark):
    archives = spark.createDataFrame([("a", b"")], "archive string, data binary")
    assert "RoundRobin" not in files.read_archives(archives)._jdf.queryExecution().executedPlan().toString()
