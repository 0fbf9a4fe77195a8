"""Choosing and refreshing the bulk data set's sessions.

The catalogue lists one data set per session with a content hash.  A load
resolves the wanted sessions in the catalogue, loads only those whose hash
changed since the last load, and records the new hashes in a pull log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def session_keys(leg_ids: DataFrame) -> DataFrame:
    """``(leg_id, legislature, special)`` for session codes such as ``89R`` or ``892``.

    The legislature number is every character but the last; the last is
    ``R`` for the regular session or the special session's digit.
    """
    code = F.col("leg_id")
    last = F.substring(code, -1, 1)
    return leg_ids.select("leg_id", F.expr("substring(leg_id, 1, length(leg_id) - 1)").alias("legislature"),
                          F.when(last == "R", F.lit(None).cast("string")).otherwise(last).alias("special"))


def resolve_sessions(catalog: DataFrame, leg_ids: Sequence[str] | DataFrame) -> DataFrame:
    """Each wanted session's catalogue entry, with ``n_matches`` to flag missing or ambiguous ones.

    A catalogue entry matches a session code by legislature number (the
    ordinal at the start of ``session_name``) and by kind: ``Regular
    Session`` for ``R``, otherwise a special session whose name holds the
    digit.  Every wanted code gives at least one row; ``n_matches`` is 0 when
    nothing matched and more than 1 when several entries did, so a caller
    can insist on exactly one.
    """
    if not isinstance(leg_ids, DataFrame):
        leg_ids = catalog.sparkSession.createDataFrame([(c,) for c in leg_ids], "leg_id string")
    wanted = session_keys(leg_ids.select("leg_id").distinct())
    entries = catalog.select(
        "*", F.regexp_extract("session_name", r"^(\d+)", 1).alias("_legislature"),
        F.col("session_tag").contains("Regular").alias("_regular"),
        F.regexp_extract("session_name", r"(\d)\D* Special Session", 1).alias("_special"))
    cond = ((wanted["legislature"] == entries["_legislature"])
            & ((wanted["special"].isNull() & entries["_regular"])
               | (wanted["special"].isNotNull() & ~entries["_regular"] & (wanted["special"] == entries["_special"]))))
    joined = wanted.join(entries, cond, "left")
    counts = joined.groupBy("leg_id").agg(F.count("session_id").alias("n_matches"))
    return (joined.join(counts, "leg_id")
            .drop("legislature", "special", "_legislature", "_regular", "_special"))


def latest_pull(log: DataFrame) -> DataFrame:
    """The newest row of the pull log ``(upload_time, legiscan_hash)``; empty when the log is."""
    return log.orderBy(F.col("upload_time").desc_nulls_last(), F.col("legiscan_hash").asc_nulls_last()).limit(1)


def changed_datasets(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Catalogue entries whose hash differs from the hash of the newest pull.

    An empty log means every entry is new.  Log a data set's hash only
    after its tables loaded, so a failed load is retried on the next run.
    """
    last = latest_pull(log).select(F.col("legiscan_hash").alias("dataset_hash")).where(F.col("dataset_hash").isNotNull())
    return catalog.join(last, "dataset_hash", "left_anti")
