"""The author-history refresh as a Structured Streaming query.

Landed bill documents arrive as files.  Each micro-batch parses its new
documents and turns their author lists into observations stamped with the
document's observation minute; :mod:`billtrail.streaming.history` folds
them into the earliest and latest sighting per ``(bill_id, leg_id, author,
author_type)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billtrail.operators.history import FIRST, LAST, minute_of
from billtrail.plans.shred import shred_authors
from billtrail.schemas import BILL_XML
from billtrail.sources.bill_xml import valid_documents
from billtrail.streaming.history import history_of, read_history_stream, start_history_stream

KEY = ["bill_id", "leg_id", "author", "author_type"]


def author_observations(docs: DataFrame) -> DataFrame:
    """Author rows of accepted documents with their observation minute (works on streams too)."""
    valid = valid_documents(docs, ["authors", "coauthors"])
    names = shred_authors(valid)
    return names.select(*KEY, minute_of("fetched_at").alias("seen_at"))


def author_history(observations: DataFrame) -> DataFrame:
    """Earliest and latest sighting per author row."""
    return history_of(observations, KEY)


def start_author_history_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                                available_now: bool = True, max_files_per_trigger: int | None = None,
                                file_glob: str | None = None):
    """Start the stream over Parquet files of landed documents in the folder ``landing``.

    ``file_glob`` limits the files picked up (for a folder shared with other
    tables).  Returns the running :class:`StreamingQuery`.  With
    ``available_now`` the query processes everything present and stops.
    """
    reader = spark.readStream.schema(BILL_XML)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    docs = reader.parquet(landing)
    return start_history_stream(author_observations(docs), KEY, out_path, checkpoint, available_now=available_now)


def landing_of(spark: SparkSession, table: str) -> tuple[str, str | None]:
    """Folder and file filter that stream one stored table.

    A table stored as a folder of files is streamed as it is; a table stored
    as a single file is streamed from its parent folder, limited to its name.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return table, None
    return str(path.getParent().toString()), path.getName()


def read_author_history(spark: SparkSession, out_path: str) -> DataFrame:
    """The author history kept by the stream."""
    return read_history_stream(spark, out_path, KEY).select(*KEY, FIRST, LAST)
