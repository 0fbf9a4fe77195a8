"""Laws of the history merge (idempotent, order-free, union-compatible), of snapshot reconciliation,
and of the bill-number spine."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from billtrail.operators.history import compact_history, merge_history, reconcile_snapshot, stamp_observations
from billtrail.sources.tables import read_table

SCHEMA = ("bill_id string, leg_id string, description string, "
          "first_seen_at timestamp_ntz, last_seen_at timestamp_ntz")
BASE = dt.datetime(2025, 1, 1)

row = st.tuples(st.sampled_from(["HB1", "HB2", None]), st.sampled_from(["89R", "891", "88R", None]),
                st.sampled_from(["Filed", "Filed ", "filed", "", None]),
                st.integers(0, 5), st.integers(0, 5))


def frame(spark, rows):
    data = [(b, l, d, BASE + dt.timedelta(days=min(a, c)), BASE + dt.timedelta(days=max(a, c)))
            for b, l, d, a, c in rows]
    return spark.createDataFrame(data, SCHEMA)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=12), st.lists(row, max_size=12))
def test_merge_laws(spark, a, b):
    left, right = frame(spark, a), frame(spark, b)
    merged = merge_history(left, right)
    assert rows_of(compact_history(merged)) == rows_of(merged)
    assert rows_of(merge_history(merged, right)) == rows_of(merged)
    assert rows_of(merge_history(right, left)) == rows_of(merged)
    assert rows_of(merge_history(compact_history(left), compact_history(right))) == rows_of(merged)


def test_hand_worked_span(spark):
    t = [BASE + dt.timedelta(days=i) for i in range(3)]
    df = spark.createDataFrame([("HB1", "89R", "A", t[0], t[0]), ("HB1", "89R", "B", t[1], t[1]),
                                ("HB1", "89R", "A", t[2], t[2]), ("HB1", "89R", None, t[0], t[0]),
                                ("HB1", "89R", None, t[1], t[1])], SCHEMA)
    got = {r["description"]: (r["first_seen_at"], r["last_seen_at"]) for r in compact_history(df).collect()}
    assert got == {"A": (t[0], t[2]), "B": (t[1], t[1]), None: (t[0], t[1])}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=12), st.lists(row, max_size=12))
def test_scoped_merge_equals_full_merge_on_a_compacted_history(spark, a, b):
    history, batch = compact_history(frame(spark, a)), frame(spark, b)
    assert rows_of(merge_history(history, batch, scope="leg_id")) == rows_of(merge_history(history, batch))


ids = st.tuples(st.sampled_from(["HB", "SB", "hb", "HJR"]), st.integers(0, 40), st.sampled_from(["89R", "891"]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=10), st.lists(row, max_size=10))
def test_reconciling_a_later_snapshot_equals_merging_it(spark, a, b):
    history = compact_history(frame(spark, a))
    at = BASE + dt.timedelta(days=30)
    snapshot = frame(spark, b).select("bill_id", "leg_id", "description")
    reconciled = reconcile_snapshot(history, snapshot, F.lit(at)).drop("change")
    merged = merge_history(history, stamp_observations(snapshot, F.lit(at)))
    assert rows_of(reconciled) == rows_of(merged)
