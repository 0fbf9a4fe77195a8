"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last returns token ids.  Every stage's result is
written as Parquet to the shared folder and read back for the next, so a lost
executor or a failed stage never costs more than that stage.

1. ``quality_rules`` drops documents that a quality rule rejects.
2. ``near_duplicates`` keeps one document of each group of near copies.
3. ``contamination`` drops documents that hold an item of the benchmark.
4. ``secrets`` masks passwords, keys and other secrets in the texts.
5. ``byte_pairs`` encodes the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billtrail.llm import byte_pairs, contamination, near_duplicates, quality_rules, secrets
from billtrail.llm.tables import stored
from billtrail.llm.tokens import tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return contamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.without_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return byte_pairs.encoded_documents(docs, tokenizer_path())


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
