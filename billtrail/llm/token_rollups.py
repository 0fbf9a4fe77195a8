"""Token totals by source, language and tokenizer, kept up to date by changes.

A change is a document with a sign: +1 when it comes in, -1 when it goes.  A
revised document is its old row with -1 and its new row with +1, so totals
only ever add up and no stored document has to be looked up.

A batch of changes is summed and appended to the store under a fresh attempt
name; a one-row commit then names the attempt.  Totals count one attempt per
batch, so a batch that is sent again, or whose first try broke off, counts
once.  Nothing in the store is ever rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billtrail.llm.tokens import library_encoder, tokenizer_path
from billtrail.session import new_output_dir

KEYS = ["source", "lang", "tokenizer"]


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of ids of each text; 0 for a null."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = library_encoder(tokenizer)
        for texts in batches:
            yield pa.array([len(encoder.text(t.as_py() or "")) // 4 for t in texts], pa.int64())

    return count(text)


def signed_totals(changes: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """Sums of the signed counts in ``changes`` (``source``, ``lang``, ``text``, ``sign``)."""
    return (changes.select("source", "lang", F.lit(version).alias("tokenizer"), "sign",
                           token_count(F.col("text"), tokenizer).alias("tokens"))
            .groupBy(*KEYS).agg(F.sum("sign").cast("bigint").alias("documents"),
                                F.sum(F.col("sign") * F.col("tokens")).alias("tokens")))


def commit_batch(changes: DataFrame, store: str, batch_id: str, tokenizer: str, version: str) -> None:
    """Add one batch to the store; the same ``batch_id`` again changes nothing."""
    attempt = uuid.uuid4().hex
    name = {"batch_id": F.lit(batch_id), "attempt": F.lit(attempt)}
    (signed_totals(changes, tokenizer, version).withColumns(name)
     .write.mode("append").parquet(f"{store}/totals"))
    (changes.sparkSession.range(1).select(*[value.alias(key) for key, value in name.items()])
     .write.mode("append").parquet(f"{store}/commits"))


def rollup(spark: SparkSession, store: str) -> DataFrame:
    """Current totals: ``source``, ``lang``, ``tokenizer``, ``documents``, ``tokens``.

    Null sources and languages form groups of their own.  Groups whose
    documents have all gone are left out.
    """
    commits = spark.read.parquet(f"{store}/commits").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return (spark.read.parquet(f"{store}/totals").join(commits, ["batch_id", "attempt"])
            .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 or tokens != 0"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all documents, committed to a new store as one batch of arrivals."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    store = new_output_dir(spark, "token-totals")
    commit_batch(documents.select("source", "lang", "text", F.lit(1).alias("sign")),
                 store, "documents", tokenizer_path(), "byte_bpe_50k")
    return rollup(spark, store)
