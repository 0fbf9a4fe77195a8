"""Parquet scans of the stored tables, always with the declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtrail.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with its declared schema.

    Column pruning and filter pushdown reach the scan because callers only
    ever project and filter the returned DataFrame lazily.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


# How exports of data frames from other tools spell a missing text.
NULL_MARKER = "<NA>"


def read_stored_table(spark: SparkSession, path: str, optional: bool = False,
                      null_marker: str = NULL_MARKER) -> DataFrame | None:
    """Read a stored table back, with a text that is exactly ``null_marker`` as NULL.

    Every other text stays, such as ``''`` or ``<na>``.  A missing table
    raises ``FileNotFoundError`` with its path, or gives None if ``optional``.
    """
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        if optional:
            return None
        raise FileNotFoundError(f"no stored table {path}") from error
    return stored.select(*[
        F.nullif(F.col(f"`{field.name}`"), F.lit(null_marker)).alias(field.name)
        if isinstance(field.dataType, T.StringType) else F.col(f"`{field.name}`") for field in stored.schema])
