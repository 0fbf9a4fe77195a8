"""Observation histories kept up to date by Structured Streaming.

Snapshots land as files; every row of a snapshot is an observation of its
content at the snapshot's observation time.  Each micro-batch is reduced to
one row per distinct content with its earliest and latest sighting and folded
into the stored history, where only the buckets of the bills it holds are
rewritten (see :mod:`billtrail.sinks.history_store`).

The stream keeps no state of its own: all that is known stands in the history,
once per content.  ``min``/``max`` are order-free and idempotent, so late
snapshots, replayed batches and restarts give the batch result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtrail.operators.history import FIRST, LAST
from billtrail.sinks.history_store import BUCKETS, merge_batch, read_stored_history


def history_of(observations: DataFrame, content: Sequence[str], seen: str = "seen_at") -> DataFrame:
    """Earliest and latest sighting per distinct ``content`` (works on streams and batches)."""
    return observations.groupBy(*content).agg(F.min(seen).alias(FIRST), F.max(seen).alias(LAST))


def _merge_into(out_path: str, content: Sequence[str], seen: str, buckets: int):
    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(history_of(batch, content, seen), out_path, f"batch-{epoch_id}", buckets)
    return merge


def start_history_stream(observations: DataFrame, content: Sequence[str], out_path: str, checkpoint: str,
                         seen: str = "seen_at", available_now: bool = True, buckets: int = BUCKETS):
    """Start folding a streaming DataFrame of observations into the history at ``out_path``.

    ``observations`` holds the ``content`` columns and the observation time
    ``seen``.  With ``available_now`` the query processes everything that
    has landed and stops; otherwise it polls every minute.  ``buckets`` is
    the history's and must not change between runs.  Returns the running :class:`StreamingQuery`.
    """
    writer = (observations.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_merge_into(out_path, content, seen, buckets)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_history_stream(spark: SparkSession, out_path: str, content: Sequence[str]) -> DataFrame:
    """The history kept by a stream, one row per content."""
    return read_stored_history(spark, out_path, content)


def span_observations(rows: DataFrame, content: Sequence[str]) -> DataFrame:
    """Rows that already span a first and last sighting, as two observations each.

    Lets a stream fold an uncompacted history (or another history's rows)
    in one pass over its source.
    """
    return rows.select(*content, F.explode(F.array(FIRST, LAST)).alias("seen_at"))


def start_snapshot_stream(spark: SparkSession, landing: str, schema, content: Sequence[str], observed: str,
                          out_path: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Stream Parquet snapshots landing in ``landing`` into a history of ``content``.

    ``observed`` names the snapshot's observation-time column (a run's
    minute); every other column outside ``content`` is ignored.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    snapshots = reader.parquet(landing)
    observations = snapshots.select(*content, F.col(observed).alias("seen_at"))
    return start_history_stream(observations, content, out_path, checkpoint, available_now=available_now)
