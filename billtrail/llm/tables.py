"""Helpers for jobs that pass over a document table several times."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billtrail.session import new_output_dir

# Size of the filter in ``matching_rows``: 4 MB, whatever the number of ids.
FILTER_BITS = 1 << 25


def release_memory() -> None:
    """Give memory that this worker process has freed back to the system, as the process may idle for long."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for results that several plans use."""
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def free_name(df: DataFrame) -> str:
    """A column name that ``df`` does not have."""
    return "extra" + "_" * max(map(len, df.columns))


def unique_documents(documents: DataFrame) -> DataFrame:
    """One row per ``doc_id``: of rows that share one, the smallest, texts first.

    Rows without a ``doc_id`` all stay.  Texts are shuffled only if an id
    repeats, which a look at the ids alone tells.
    """
    repeated = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return documents
    rest = [name for name in documents.columns if name not in ("doc_id", "text")]
    single = (documents.where("doc_id is not null").groupBy("doc_id")
              .agg(F.min(F.struct("text", *rest)).alias("row")).select("doc_id", "row.*"))
    return single.unionByName(documents.where("doc_id is null")).select(documents.columns)


def _maybe_in(ids: DataFrame, bits: int) -> Column:
    """Whether a row's ``doc_id`` may stand in ``ids``: true for all that do and for a few others.

    The filter has one bit per hash value and a fixed size: with more ids more
    other rows pass, but none that matches is ever lost.
    """
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    found = (ids.select((hashed + 1).alias("h")).groupBy(F.bitmap_bucket_number("h").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("h")).alias("bits")).collect())
    flags = bytearray(max(bits // 8, 4096))
    for row in found:  # buckets count from 1 and hold 32,768 bits each
        low = 4096 * (row["bucket"] - 1)
        flags[low:low + 4096] = row["bits"]
    flags = bytes(flags)

    @F.arrow_udf("boolean")
    def present(places: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.frombuffer(flags, np.uint8)
        for place in places:
            at = place.to_numpy(zero_copy_only=False)
            yield pa.array((table[at >> 3] >> (at & 7)) & 1 == 1)

    return present(hashed)


def matching_rows(documents: DataFrame, ids: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Rows of ``documents`` whose ``doc_id`` stands in ``ids``, and a few others.

    Put before a join with ``ids``, it keeps the texts of most other rows out
    of the shuffle.
    """
    return documents.where(_maybe_in(ids, bits))


def without_rows(documents: DataFrame, ids: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Rows of ``documents`` whose ``doc_id`` does not stand in ``ids``; only likely matches are shuffled."""
    name = free_name(documents)
    suspects = documents.withColumn(name, _maybe_in(ids, bits))
    return (suspects.where(~F.col(name)).drop(name)
            .union(suspects.where(name).drop(name).join(ids, "doc_id", "left_anti").select(documents.columns)))
