"""Landed files read whole: archives, sharded CSV exports, election returns and directory JSON.

Each reader takes paths (or a table of landed files) and returns rows; the
files are split across tasks by Spark's own file sources, never read on the
driver.
"""

from __future__ import annotations

import base64
import io
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBER_NAMES = ["archive", "member", "kind", "content"]
ARCHIVE_MEMBERS = T.StructType([T.StructField(n, T.StringType()) for n in MEMBER_NAMES])
BATCH_BYTES = 4 << 20  # unpacked text passed on at once, or one member if that is longer

# Folders of a bulk-data archive and the kind of document each holds.
ARCHIVE_KINDS = [("/bill/", "bill"), ("/people/", "people"), ("/vote/", "vote")]


def _kind(member: str) -> str | None:
    for marker, kind in ARCHIVE_KINDS:
        if marker in member:
            return kind
    return None


class Base64File(io.RawIOBase):
    """The bytes behind a base64 text, decoded only where they are read."""

    def __init__(self, text: str):
        self.text, self.at = text, 0
        self.size = len(text) // 4 * 3 - text[-2:].count("=")

    def seekable(self) -> bool:
        return True

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.at

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self.at = max(0, offset + {io.SEEK_SET: 0, io.SEEK_CUR: self.at, io.SEEK_END: self.size}[whence])
        return self.at

    def readinto(self, buffer) -> int:
        end = min(self.at + len(buffer), self.size)
        if end <= self.at:
            return 0
        first = self.at // 3
        part = base64.b64decode(self.text[4 * first:4 * -(-end // 3)])[self.at - 3 * first:end - 3 * first]
        buffer[:len(part)] = part
        self.at = end
        return len(part)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unzip archives member by member, passing them on in batches of bounded size."""
    rows, size = [], 0
    for batch in batches:
        for name, value, only in zip(*batch.columns):
            if pa.types.is_binary(value.type):
                source = pa.BufferReader(value.as_buffer())
            else:
                source = Base64File(value.as_py())
            with zipfile.ZipFile(source) as archive:
                for member in archive.namelist():
                    if member.endswith("/") or (only.is_valid and not member.endswith(only.as_py())):
                        continue
                    content = archive.read(member)
                    rows.append((name.as_py(), member, _kind(member), content.decode("utf-8", "replace")))
                    size += len(content)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], MEMBER_NAMES)
                        rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], MEMBER_NAMES)


def read_archives(archives: DataFrame, only: str | None = None) -> DataFrame:
    """Expand ZIP archives into one row per member: ``(archive, member, kind, content)``.

    ``archives`` holds ``archive`` (a name) and ``data``, either the raw
    bytes (binary) or the base64 text of the archive; rows without data are
    left out.  ``kind`` is ``bill``, ``people`` or ``vote`` by the member's
    folder, else NULL.  With ``only``, just the members whose path ends so
    are unpacked.

    Archives are spread over tasks first, by name, as dealing them in turns
    would sort each task's archives in memory.  Members are unpacked one at a time
    and passed on in batches of a few megabytes, so beside the packed archive
    a task holds no more than its largest member.
    """
    prepared = archives.where("data is not null").select("archive", "data", F.lit(only).cast("string").alias("only"))
    cores = archives.sparkSession.sparkContext.defaultParallelism
    return prepared.repartition(cores, "archive").mapInArrow(_members, ARCHIVE_MEMBERS)


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Expand the ``.zip`` files under ``path`` (see :func:`read_archives`)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true")
             .load(path))
    return read_archives(files.select(F.col("path").alias("archive"), F.col("content").alias("data")))


def read_sharded_csv(spark: SparkSession, paths: Sequence[str]) -> dict[str, DataFrame]:
    """CSV exports as tables: ``name_NN.csv`` shards form one table ``name``, other files their own.

    All shards of a table are read together, in one scan, so no shard is
    lost to another replacing it; every column is text.
    """
    tables: dict[str, list[str]] = {}
    for path in paths:
        stem = path.rstrip("/").rsplit("/", 1)[-1]
        stem = stem[:-4] if stem.lower().endswith(".csv") else stem
        base, _, suffix = stem.rpartition("_")
        name = base if base and suffix.isdigit() else stem
        tables.setdefault(name, []).append(path)
    return {name: spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
            .csv(sorted(files)) for name, files in tables.items()}


def read_precinct_returns(spark: SparkSession, folder: str, election_type: str = "General") -> DataFrame:
    """Stack ``<year>_General_Election_Returns.csv`` files, adding ``year`` and ``election_type``.

    Years whose headers differ are stacked by column name, with NULL for a
    column a year lacks.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*_{election_type}_Election_Returns.csv")
             .load(folder).select("path"))
    paths = sorted(r["path"] for r in files.collect())
    if not paths:
        raise FileNotFoundError(f"no {election_type} election returns under {folder}")
    frames = []
    for path in paths:
        year = int(path.rsplit("/", 1)[-1].split("_", 1)[0])
        frames.append(spark.read.option("header", "true").csv(path)
                      .withColumn("year", F.lit(year).cast("bigint"))
                      .withColumn("election_type", F.lit(election_type)))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


RACES_DOC = T.StructType([T.StructField("Races", T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()), T.StructField("N", T.StringType()),
    T.StructField("Candidates", T.ArrayType(T.StructType([
        T.StructField("ID", T.LongType()), T.StructField("N", T.StringType()), T.StructField("P", T.StringType()),
        T.StructField("V", T.LongType()), T.StructField("PE", T.DoubleType())])))])))])


def read_race_results(docs: DataFrame) -> DataFrame:
    """One row per race and candidate from election-result JSON documents."""
    races = docs.select(F.explode(F.from_json("content", RACES_DOC)["Races"]).alias("r"))
    return races.select(F.col("r.id").alias("id"), F.col("r.N").alias("race_name"),
                        F.explode("r.Candidates").alias("c")).select(
        "id", "race_name", F.col("c.ID").alias("candidate_id"), F.col("c.N").alias("candidate_name"),
        F.col("c.P").alias("candidate_party"), F.col("c.V").alias("candidate_votes"),
        F.col("c.PE").alias("candidate_percentage"))


OFFICIAL_COLUMNS = ["id", "name", "birth_date", "hometown", "occupation", "salary", "body", "division", "office",
                    "party", "capitol_address", "capitol_office", "district_address", "next_election_year",
                    "twitter", "website_official", "website_personal", "facebook", "capitol_email",
                    "capitol_phone", "district_phone"]


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` projected to ``columns``; an error names every column it lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def read_officials(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Stack the ``results`` arrays of directory documents into officials rows.

    Each file is one JSON document; a document without ``results`` is an
    error.  Every field is read as text and the officials columns are
    required.
    """
    docs = spark.read.option("multiLine", "true").option("primitivesAsString", "true").json(list(paths))
    if "results" not in docs.columns:
        raise ValueError("directory documents must hold a results list")
    lacking = docs.where(F.col("results").isNull()).count()
    if lacking:
        raise ValueError(f"{lacking} directory documents have no results")
    rows = docs.select(F.inline("results"))
    return require_columns(rows.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in rows.columns]),
                           OFFICIAL_COLUMNS)
