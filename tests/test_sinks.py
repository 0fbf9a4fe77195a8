"""Writes, exports and the reject budget."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from billtrail.operators.history import reconcile_snapshot
from billtrail.schemas import BILL_XML
from billtrail.sources.bill_xml import spread_documents
from billtrail.sources.tables import read_table


def fresh(label):
    return os.path.join(tempfile.mkdtemp(prefix="sink-test-"), label)


def test_reconcile_snapshot_classes(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    hist = spark.createDataFrame([("HB1", "A", t1, t1), ("HB1", None, t1, t1), ("HB2", "B", t1, t1)],
                                 "bill_id string, v string, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz")
    snap = spark.createDataFrame([("HB1", "A"), ("HB1", None), ("HB3", "C")], "bill_id string, v string")
    got = {(r["bill_id"], r["v"]): (r["change"], r["first_seen_at"], r["last_seen_at"])
           for r in reconcile_snapshot(hist, snap, F.lit(t2).cast("timestamp_ntz")).collect()}
    assert got == {("HB1", "A"): ("matched", t1, t2), ("HB1", None): ("matched", t1, t2),
                   ("HB2", "B"): ("absent", t1, t1), ("HB3", "C"): ("new", t2, t2)}


def test_documents_are_spread_over_the_cores(spark):
    one = spark.createDataFrame([("u", "89R", dt.datetime(2025, 1, 1), "<billhistory/>")], BILL_XML).coalesce(1)
    cores = spark.sparkContext.defaultParallelism
    assert spread_documents(one).rdd.getNumPartitions() == cores
    assert spread_documents(one, 3).rdd.getNumPartitions() == 3
    many = one.repartition(cores)
    assert spread_documents(many).rdd.getNumPartitions() == cores
    # Dealt by hash: dealing in turns would sort the texts in memory.
    assert "RoundRobin" not in spread_documents(one)._jdf.queryExecution().executedPlan().toString()
