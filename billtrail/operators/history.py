"""Observation histories: stamping, merging and current-state picks.

A history table holds one row per distinct content with the first and last
time it was observed.  Merging a batch is an append followed by a grouping on
every content column; it is idempotent and ignores order, so replays and late
batches need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FIRST, LAST = "first_seen_at", "last_seen_at"


def minute_of(ts: Column | str) -> Column:
    """A zone-less timestamp truncated to its minute, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.lit(0))


def stamp_observations(batch: DataFrame, at: Column) -> DataFrame:
    """Give every row of a batch the run's observation time as first and last sighting."""
    return batch.withColumn(FIRST, at).withColumn(LAST, at)


def content_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (FIRST, LAST)]


def compact_history(history: DataFrame, content: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct content with the earliest first and latest last sighting.

    NULLs group together and text compares exactly.  The grouping is
    partially aggregated before the shuffle, so repeated sightings of the same
    content collapse on the map side.
    """
    content = list(content or content_columns(history))
    return (history.groupBy(*content)
            .agg(F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST))
            .select(*content, FIRST, LAST))


def merge_history(history: DataFrame, batch: DataFrame, content: Sequence[str] | None = None,
                  scope: str | None = None) -> DataFrame:
    """Append a stamped batch to a history and compact; nothing is deleted.

    With ``scope`` (a content column such as ``leg_id``) the history must
    already be compacted: only its rows whose scope value occurs in the
    batch are regrouped with the batch, and every other row is copied as it
    is, so a batch for one session never reshuffles the others.  Scope
    values compare NULL-safely.
    """
    content = list(content or content_columns(history))
    history = history.select(*content, FIRST, LAST)
    batch = batch.select(*content, FIRST, LAST)
    if scope is None:
        return compact_history(history.unionByName(batch), content)
    touched = batch.select(F.col(scope).alias("_scope")).distinct()
    same = history[scope].eqNullSafe(touched["_scope"])
    regrouped = compact_history(history.join(touched, same, "left_semi").unionByName(batch), content)
    return regrouped.unionByName(history.join(touched, same, "left_anti"))


def reconcile_snapshot(history: DataFrame, snapshot: DataFrame, at: Column) -> DataFrame:
    """Full-snapshot reconciliation with a ``change`` column.

    Rows of the snapshot that the history lacks are ``new`` (seen at ``at``
    only); rows in both are ``matched`` and have their last sighting moved to
    ``at``; history rows missing from the snapshot are ``absent`` and kept
    unchanged.  Columns compare NULL-safely on the snapshot's columns.
    """
    cols = [c for c in snapshot.columns if c not in (FIRST, LAST)]
    h = history.select(*cols, FIRST, LAST).withColumn("_h", F.lit(True))
    s = snapshot.select(*cols).distinct().withColumn("_s", F.lit(True))
    cond = [h[c].eqNullSafe(s[c]) for c in cols]
    joined = h.join(s, cond, "full")
    picked = [F.coalesce(h[c], s[c]).alias(c) for c in cols]
    change = (F.when(h["_h"].isNull(), "new").when(s["_s"].isNull(), "absent").otherwise("matched"))
    return joined.select(
        *picked,
        F.coalesce(h[FIRST], at).alias(FIRST),
        F.when(s["_s"].isNull(), h[LAST]).otherwise(at).alias(LAST),
        change.alias("change"))


def latest_snapshot(df: DataFrame, scope: Sequence[str], ts: str = LAST) -> DataFrame:
    """All rows at their scope's greatest timestamp.

    Children that dropped off in the newest sighting disappear; a scope that
    stops appearing keeps its last snapshot.  Rows with a NULL scope key or
    NULL timestamp never match.  Per bill, the rows are ranked by timestamp:
    each task passes on only those at its own newest one, so the table is read
    and shuffled once.  For wider scopes the maximum is partially aggregated
    and joined back, since the newest rows of one scope may be most of the table.
    """
    scope = list(scope)
    not_null = F.col(ts).isNotNull()
    for k in scope:
        not_null = not_null & F.col(k).isNotNull()
    rows = df.where(not_null)
    if "bill_id" in scope:
        newest_first = Window.partitionBy(*scope).orderBy(F.col(ts).desc())
        return rows.withColumn("_rank", F.rank().over(newest_first)).where("_rank = 1").drop("_rank")
    newest = rows.groupBy(*scope).agg(F.max(ts).alias(ts))
    return rows.join(newest, on=[*scope, ts], how="left_semi").select(df.columns)


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order`` (a full tie-break is the caller's job).

    Written as ``row_number() == 1`` so the planner adds a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards at most
    one row per key, which keeps a hot key from flooding one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# SQL stating the expected result (DuckDB): the action history compacted.
COMPACT_ACTION_HISTORY_SQL = """
SELECT bill_id, leg_id, action_number, action_date, description, comment, action_timestamp,
       min(first_seen_at) AS first_seen_at, max(last_seen_at) AS last_seen_at
FROM bill_actions GROUP BY ALL
"""
