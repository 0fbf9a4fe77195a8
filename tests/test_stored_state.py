"""The stored bill-number spine, author reconciliation, introduced texts and stored tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from billtrail import jobs
from billtrail.sources.bill_xml import valid_documents
from billtrail.sources.tables import read_stored_table, read_table


def test_spine_history_equals_one_spine_per_run(spark, odd_dir):
    runs = defaultdict(int)
    for r in valid_documents(read_table(spark, odd_dir, "bill_xml")).select("bill_id", "leg_id", "fetched_at").collect():
        prefix, number = r["bill_id"].rstrip("0123456789"), r["bill_id"].lstrip("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        key = r["leg_id"], prefix, r["fetched_at"].replace(second=0, microsecond=0)
        runs[key] = max(runs[key], int(number))
    expected = defaultdict(list)
    for (leg, prefix, minute), top in runs.items():
        for n in range(1, top + 1):
            expected[f"{prefix}{n}", leg].append(minute)
    got = [tuple(r) for r in jobs.bill_spine_history(spark, odd_dir).collect()]
    assert sorted(got) == sorted((*key, min(seen), max(seen)) for key, seen in expected.items())


def test_reconciling_authors_again_changes_nothing(spark, small_dir):
    history = read_table(spark, small_dir, "bill_authors")
    rows = jobs.reconcile_authors(spark, small_dir).collect()
    changes = [r["change"] for r in rows]
    assert len(rows) - changes.count("new") == history.count()
    run_at = dt.datetime(2026, 1, 1, 2)
    assert all((r["last_seen_at"] == run_at) == (r["change"] != "absent") for r in rows)


def test_introduced_texts(spark, small_dir):
    rows = jobs.introduced_texts(spark, small_dir).collect()
    links = {r["bill_id"] + r["leg_id"]: r["introduced_pdf_url"]
             for r in jobs.latest_documents(spark, small_dir).where("introduced_pdf_url IS NOT NULL").collect()}
    assert {r["bill_id"] + r["leg_id"]: r["pdf_url"] for r in rows} == links
    assert any(r["text"] for r in rows)


def test_stored_tables(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.createDataFrame([("<NA>", 1), ("<na>", 2), ("", None)], "t string, n int").write.parquet(path)
    assert {tuple(r) for r in read_stored_table(spark, path).collect()} == {(None, 1), ("<na>", 2), ("", None)}
    missing = str(tmp_path / "missing")
    assert read_stored_table(spark, missing, optional=True) is None
    with pytest.raises(FileNotFoundError, match="missing"):
        read_stored_table(spark, missing)
