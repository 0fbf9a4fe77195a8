"""Landed files read from folders: bill-history XML files and ZIP archives.

The documents and archive members below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import zipfile

from billtrail.sources import bill_xml, files

DOC = '<billhistory bill="{attr}"><caption version="Introduced">Relating to {what}.</caption></billhistory>'


def land(root, session, kind, rng, name, text, at):
    folder = root / session / "billhistory" / kind / rng
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    path.write_text(text)
    stamp = at.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))
    return path


def test_scan_bill_files(spark, tmp_path):
    at = dt.datetime(2025, 3, 1, 2, 0, 5)
    land(tmp_path, "89R", "house_bills", "HB00001_HB00099", "HB 1.xml", DOC.format(attr="89(R) HB 1", what="water"), at)
    land(tmp_path, "892", "senate_joint_resolutions", "SJR00001_SJR00099", "SJR 14.xml",
         DOC.format(attr="89(2) SJR 14", what="roads"), at)
    land(tmp_path, "89R", "house_bills", "HB00001_HB00099", "notes.txt", "not a bill", at)
    rows = sorted(tuple(r) for r in bill_xml.scan_bill_files(spark, str(tmp_path))
                  .select("doc_url", "leg_id", "fetched_at").collect())
    assert sorted((os.path.basename(u), leg, f) for u, leg, f in rows) == [
        ("HB 1.xml", "89R", at), ("SJR 14.xml", "892", at)]
    assert all(u.endswith(".xml") and "%20" not in u for u, _, _ in rows)
    only = bill_xml.scan_bill_files(spark, str(tmp_path), session="892").collect()
    assert [r["leg_id"] for r in only] == ["892"]
    parsed = bill_xml.valid_documents(bill_xml.scan_bill_files(spark, str(tmp_path)), ["caption"])
    assert sorted((r["bill_id"], r["leg_id"]) for r in parsed.collect()) == [("HB1", "89R"), ("SJR14", "892")]


def test_read_archive_files(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "TX_2025.zip", "w") as z:
        z.writestr("TX/2025/bill/HB1.json", '{"bill": {}}')
        z.writestr("TX/2025/vote/1.json", '{"roll_call": {}}')
    (tmp_path / "readme.txt").write_text("not an archive")
    rows = sorted((r["member"], r["kind"]) for r in files.read_archive_files(spark, str(tmp_path)).collect())
    assert rows == [("TX/2025/bill/HB1.json", "bill"), ("TX/2025/vote/1.json", "vote")]
