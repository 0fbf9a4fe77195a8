"""The bulk data set's whole load: session archives to stored tables.

An archive holds JSON documents of one session and a member ``hash.md5`` that
changes with its content.  A log keeps the hash of every archive loaded.  A
run unpacks only archives whose hash differs from their newest one in the log,
so loading the same archives again writes nothing.

Rows are stored in a folder of their own for each archive and hash, and the
log tells which folders count.  It is written last: if a run stops before,
readers still see the former state, and the next run replaces what was half
done.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from billtrail.session import checkpointed
from billtrail.sinks.history_store import exists
from billtrail.sources.bulk_json import BULK_CHILDREN, read_bulk_bills, read_people, read_roll_calls
from billtrail.sources.files import read_archives
from billtrail.sources.tables import read_stored_table

ARCHIVE = ["dataset", "archive", "archive_hash"]

# Tables of a load: the documents that feed each and their reader.
TABLES: dict[str, tuple[str, Callable]] = {
    "bills": ("bill", read_bulk_bills), "votes": ("vote", read_roll_calls), "people": ("people", read_people)}

LOG = "dataset string, archive string, archive_hash string, loaded_at timestamp_ntz"


def read_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The log of loaded archives; empty before the first load."""
    log = read_stored_table(spark, f"{out_dir}/load_log", optional=True)
    return spark.createDataFrame([], LOG) if log is None else log


def current_archives(log: DataFrame) -> DataFrame:
    """Each archive with the hash it was last loaded with."""
    newest = Window.partitionBy("dataset", "archive").orderBy(F.desc("loaded_at"), "archive_hash")
    return log.withColumn("_n", F.row_number().over(newest)).where("_n = 1").select(*ARCHIVE)


def changed_archives(archives: DataFrame, log: DataFrame) -> DataFrame:
    """Archives whose own hash isn't the one they were last loaded with, with that hash.

    An archive without ``hash.md5`` is told by a digest of its data.
    """
    found = read_archives(archives, only="hash.md5").select("archive", F.trim("content").alias("found"))
    hashed = archives.join(found, "archive", "left").withColumn(
        "archive_hash", F.coalesce("found", F.md5(F.col("data").cast("binary")))).drop("found")
    return hashed.join(current_archives(log), ARCHIVE, "left_anti")


def read_loaded(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The current rows of one table: those of each archive's newest load."""
    none = spark.createDataFrame([], ", ".join(f"{name} string" for name in [*ARCHIVE, "content"]))
    schema = TABLES[table][1](none, keep=ARCHIVE).schema
    if not exists(spark, f"{out_dir}/{table}"):  # no archive had any
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/{table}").join(
        current_archives(read_log(spark, out_dir)), ARCHIVE, "left_semi")


def load_archives(archives: DataFrame, out_dir: str, at: dt.datetime) -> int:
    """Load the changed ones of ``archives`` into the tables under ``out_dir``; returns their number.

    ``archives`` has ``dataset`` (the session's id), ``archive`` (a name,
    unique over all sessions) and ``data`` (bytes or base64 text).
    """
    spark = archives.sparkSession
    archives = archives.select(F.col("dataset").cast("string"), "archive", "data")
    changed = checkpointed(changed_archives(archives, read_log(spark, out_dir)))
    loaded = changed.select(*ARCHIVE, F.lit(at).cast("timestamp_ntz").alias("loaded_at"))
    count = loaded.count()
    if count:
        members = checkpointed(read_archives(changed).join(loaded.select(*ARCHIVE), "archive"))
        for name, (kind, read) in TABLES.items():
            rows = read(members.where(F.col("kind") == kind), keep=ARCHIVE)
            (rows.hint("rebalance", *ARCHIVE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*ARCHIVE).parquet(f"{out_dir}/{name}"))
        loaded.coalesce(1).write.mode("append").parquet(f"{out_dir}/load_log")
    return count


def loaded_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """How many rows each session has in each table: ``session_id``, ``table_name`` and ``n_rows``.

    People count once in a session, however many of its archives hold them.
    """
    sessions = read_log(spark, out_dir).select("dataset").distinct()
    names = sessions.select("dataset", F.explode(F.array(*map(F.lit, TABLES))).alias("table_name"))
    counts = None
    for name in TABLES:
        rows = read_loaded(spark, out_dir, name)
        if name == "people":
            rows = rows.select("dataset", "people_id").distinct()
        rows = rows.groupBy("dataset").agg(F.count("*").alias("n_rows")).withColumn("table_name", F.lit(name))
        counts = rows if counts is None else counts.unionByName(rows)
    return names.join(counts, ["dataset", "table_name"], "left").select(
        F.col("dataset").cast("bigint").alias("session_id"), "table_name",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


# Child tables by the list of a bill document that feeds each; sponsors are people and have none.
CHILD_TABLES = {("bill_votes" if name == "votes" else name): name for name in BULK_CHILDREN if name != "sponsors"}


def load_children(docs: DataFrame, out_dir: str) -> None:
    """Write the nested lists of bill documents as nine tables, replacing those of an earlier load.

    Every table has ``legiscan_bill_id`` and a text column for each field
    that any element of its list has.  The documents are parsed once.
    """
    schema = "struct<bill:struct<bill_id:bigint,{}>>".format(
        ",".join(f"{name}:array<map<string,string>>" for name in CHILD_TABLES.values()))
    bill = docs.select(F.from_json("content", schema)["bill"].alias("bill"))
    lists = F.array(*[F.struct(F.lit(table).alias("table_name"), F.col(f"bill.{name}").alias("elements"))
                      for table, name in CHILD_TABLES.items()])
    elements = checkpointed(bill.select(F.col("bill.bill_id").alias("legiscan_bill_id"), F.inline(lists))
                            .select("legiscan_bill_id", "table_name", F.explode("elements").alias("fields")))
    found = elements.select("table_name", F.explode(F.map_keys("fields")).alias("name")).distinct().collect()
    for table in CHILD_TABLES:
        names = sorted(row["name"] for row in found if row["table_name"] == table)
        (elements.where(F.col("table_name") == table)
         .select("legiscan_bill_id", *[F.col("fields")[name].alias(name) for name in names])
         .write.mode("overwrite").parquet(f"{out_dir}/{table}"))


def child_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All child tables in one: ``table_name``, ``legiscan_bill_id`` and ``fields`` as sorted ``name=value`` texts."""
    stacked = None
    for table in CHILD_TABLES:
        rows = spark.read.parquet(f"{out_dir}/{table}")
        fields = [F.concat(F.lit(f"{name}="), F.coalesce(F.col(f"`{name}`"), F.lit("")))
                  for name in sorted(rows.columns) if name != "legiscan_bill_id"]
        rows = rows.select(F.lit(table).alias("table_name"), "legiscan_bill_id",
                           (F.array(*fields) if fields else F.array().cast("array<string>")).alias("fields"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked
