"""The streaming author refresh equals the batch result, also across a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from billtrail.schemas import BILL_XML
from billtrail.operators.history import compact_history
from billtrail.streaming import author_history, history
from helpers import spark_rows

# Made-up bill documents for the test.
DOC = ('<?xml version="1.0" encoding="utf-8"?>\n<billhistory bill="89(R) HB {n}">'
       "<authors>{a}</authors><coauthors>{c}</coauthors></billhistory>")


def docs(spark, rows):
    data = [(f"ftp://x/HB {n}.xml", "89R", at, DOC.format(n=n, a=a, c=c)) for n, at, a, c in rows]
    return spark.createDataFrame(data, BILL_XML)


def test_stream_restart_matches_batch(spark):
    t = [dt.datetime(2025, 1, d, 2, 0, 30) for d in (1, 2, 3)]
    first = [(1, t[1], "Ash | Birch", ""), (2, t[0], "Cedar", "Ash")]
    late = [(1, t[0], "Ash", "  "), (1, t[2], "Ash", "Dogwood"), (3, t[2], "", "")]
    broken = [("4", t[2], "x", "y")]
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "checkpoint"))
    docs(spark, first).coalesce(1).write.parquet(os.path.join(landing, "batch1"))

    def run():
        q = author_history.start_author_history_stream(spark, landing + "/*", out, ckpt)
        q.awaitTermination()
        assert q.exception() is None

    run()
    docs(spark, late).coalesce(1).write.parquet(os.path.join(landing, "batch2"))
    cut = docs(spark, broken).withColumn("content", F.lit('<billhistory bill="89(R) HB 4"><authors>x'))
    cut.coalesce(1).write.parquet(os.path.join(landing, "batch3"))
    run()
    run()
    streamed = author_history.read_author_history(spark, out)
    batch = author_history.author_history(author_observations_batch(spark, first + late))
    assert spark_rows(streamed) == spark_rows(batch)
    got = {(r["bill_id"], r["author"]): (r["first_seen_at"], r["last_seen_at"]) for r in streamed.collect()}
    assert got[("HB1", "Ash")] == (dt.datetime(2025, 1, 1, 2), dt.datetime(2025, 1, 3, 2))
    assert ("HB4", "x") not in got
    # Each key stands once in the stored history.
    stored = spark.read.parquet(out)
    assert stored.count() == stored.select(*author_history.KEY).distinct().count()


def author_observations_batch(spark, rows):
    return author_history.author_observations(docs(spark, rows))


def test_snapshot_stream_equals_batch_merge(spark):
    schema = "bill_id string, leg_id string, description string, run_at timestamp_ntz"
    content = ["bill_id", "leg_id", "description"]
    t = [dt.datetime(2025, 1, d, 2) for d in (1, 2, 3)]
    runs = [[("HB1", "89R", "Filed", t[0]), ("HB1", "89R", None, t[0])],
            [("HB1", "89R", "Filed", t[1]), ("HB2", "89R", "Filed", t[1])],
            [("HB1", "89R", "Filed", t[0]), ("HB1", "89R", "Referred", t[2])]]
    root = tempfile.mkdtemp(prefix="snapshot-stream-test-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "checkpoint"))
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"run={i}"))
        q = history.start_snapshot_stream(spark, landing + "/*", schema, content, "run_at", out, ckpt)
        q.awaitTermination()
        assert q.exception() is None
    streamed = history.read_history_stream(spark, out, content)
    every = spark.createDataFrame([r for rows in runs for r in rows], schema)
    batch = compact_history(every.withColumnsRenamed({"run_at": "first_seen_at"})
                            .withColumn("last_seen_at", F.col("first_seen_at")))
    assert spark_rows(streamed) == spark_rows(batch, streamed.columns)
