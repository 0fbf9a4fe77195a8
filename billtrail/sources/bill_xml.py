"""Landed bill-history XML documents.

A landed document row is ``(doc_url, leg_id, fetched_at, content)``.  Parsing
uses Spark's own XML reader (``from_xml``) with a declared schema, so it runs
inside the JVM on every executor with no Python worker.  Jobs ask only for
the parts of the document they need; the parser skips everything else.

Each document is classified exactly once:

- ``empty``: content is NULL or only white space;
- ``malformed``: not well-formed bill XML (for example cut off in transit);
- ``not_found``: well-formed, but its ``status`` says the bill does not exist;
- NULL: accepted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtrail.functions.ids import split_bill_attribute

S = T.StringType()
CORRUPT = "_corrupt_record"
NOT_FOUND_TEXT = "ERROR: Bill does not exist."

_VERSION = T.StructType([T.StructField(n, S) for n in
                         ("versionDescription", "WebHTMLURL", "WebPDFURL", "FTPHTMLURL", "FTPPDFURL")])
_VERSION_LIST = T.StructType([T.StructField("versions", T.StructType([
    T.StructField("version", T.ArrayType(_VERSION))]))])
_COMMITTEE = T.StructType([T.StructField(n, S) for n in
                           ("_name", "_status", "_ayeVotes", "_nayVotes",
                            "_presentNotVotingVotes", "_absentVotes")])
_ACTION = T.StructType([T.StructField(n, S) for n in
                        ("actionNumber", "date", "description", "comment", "actionTimestamp")])

# Parts of a bill-history document, by name; a job parses only what it uses.
PARTS: dict[str, T.DataType] = {
    "lastaction": S,
    "caption": T.StructType([T.StructField("_VALUE", S), T.StructField("_version", S)]),
    "authors": S,
    "coauthors": S,
    "sponsors": S,
    "cosponsors": S,
    "subjects": T.StructType([T.StructField("subject", T.ArrayType(S))]),
    "companions": S,
    "committees": T.StructType([T.StructField("house", T.ArrayType(_COMMITTEE)),
                                T.StructField("senate", T.ArrayType(_COMMITTEE)),
                                T.StructField("joint", T.ArrayType(_COMMITTEE))]),
    "actions": T.StructType([T.StructField("action", T.ArrayType(_ACTION))]),
    "billtext": T.StructType([T.StructField("docTypes", T.StructType([
        T.StructField("bill", _VERSION_LIST),
        T.StructField("analysis", _VERSION_LIST),
        T.StructField("fiscalNote", _VERSION_LIST)]))]),
}

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "ignoreSurroundingSpaces": "true"}

# The document root must be <billhistory> and the text must end with the
# closed root; white space, comments, declarations and processing instructions
# of any length may stand on either side.
_AROUND_ROOT = r"(?>\s++|<!--.*?-->|<\?.*?\?>)*+"
_ROOT_START = rf"(?s)\A{_AROUND_ROOT}(?>(?i:<!doctype)[^>]*+>{_AROUND_ROOT})?<billhistory[\s/>]"
_ROOT_END = rf"(?s)(?></billhistory\s*+>|/>){_AROUND_ROOT}\z"


def document_schema(parts: Iterable[str] = ()) -> T.StructType:
    """Schema of the root element with the requested parts."""
    fields = [T.StructField("_bill", S), T.StructField("status", S)]
    fields += [T.StructField(p, PARTS[p]) for p in parts]
    fields.append(T.StructField(CORRUPT, S))
    return T.StructType(fields)


def rejection_reason(content: Column, doc: Column) -> Column:
    """``empty``, ``malformed``, ``not_found`` or NULL for an accepted document."""
    empty = content.isNull() | content.rlike(r"^\s*$")
    well_formed = (doc[CORRUPT].isNull()
                   & content.rlike(_ROOT_START) & content.rlike(_ROOT_END))
    not_found = F.coalesce(doc["status"].contains(NOT_FOUND_TEXT), F.lit(False))
    return (F.when(empty, F.lit("empty"))
            .when(~well_formed, F.lit("malformed"))
            .when(not_found, F.lit("not_found")))


def spread_documents(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread landed documents over ``partitions`` tasks, or over every core, before parsing.

    Parsing is the costly step, and a Parquet file splits only at row-group
    boundaries, so a small landing (one file, one row group) would be parsed
    by a single task.  Documents that already lie in at least as many
    partitions stay where they are: shuffling their raw text would gain
    nothing.  Streams are returned unchanged.

    Rows are dealt out by their hash.  Dealing them in turns would first sort
    each task's documents, texts included, in memory.
    """
    if docs.isStreaming:
        return docs
    partitions = partitions or docs.sparkSession.sparkContext.defaultParallelism
    return docs if docs.rdd.getNumPartitions() >= partitions else docs.repartition(partitions, *docs.columns)


def parse_documents(docs: DataFrame, parts: Iterable[str] = ()) -> DataFrame:
    """Parse landed documents; adds ``doc`` (struct), ``reason``, ``bill_id``, ``doc_leg_id``.

    The landing ``leg_id`` column is kept as it is; ``doc_leg_id`` is the
    session taken from the document's own bill attribute.

    Documents are first spread over the cores (:func:`spread_documents`),
    and each is parsed once.  The optimizer would otherwise push a later
    filter on ``reason`` below the projection that parses, and evaluate
    ``from_xml`` in the filter and again in the projection.  Emitting the
    parsed struct from a one-element ``explode`` keeps such filters above the
    parse, since a filter on a generated column cannot move below its
    generator.
    """
    parsed_once = F.explode(F.array(F.from_xml(F.col("content"), document_schema(parts), XML_OPTIONS)))
    parsed = spread_documents(docs).select("*", parsed_once.alias("doc"))
    bill_id, leg_id = split_bill_attribute(F.col("doc._bill"))
    return (parsed
            .withColumn("reason", rejection_reason(F.col("content"), F.col("doc")))
            .withColumn("bill_id", bill_id)
            .withColumn("doc_leg_id", leg_id))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Accepted rows of :func:`parse_documents` as ``(doc_url, fetched_at, bill_id, leg_id, doc)``.

    ``leg_id`` here is the document's own session.
    """
    return (parsed.where(F.col("reason").isNull())
            .select("doc_url", "fetched_at", "bill_id", F.col("doc_leg_id").alias("leg_id"), "doc"))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rejected rows of :func:`parse_documents`: ``(doc_url, fetched_at, leg_id, reason, n_copies)``.

    One row per distinct ``(doc_url, fetched_at, reason)``; ``n_copies`` counts
    the landed rows behind it and ``leg_id`` is the landing folder's session.
    """
    return (parsed.where(F.col("reason").isNotNull())
            .groupBy("doc_url", "fetched_at", "reason")
            .agg(F.min("leg_id").alias("leg_id"), F.count(F.lit(1)).alias("n_copies"))
            .select("doc_url", "fetched_at", "leg_id", "reason", "n_copies"))


def valid_documents(docs: DataFrame, parts: Iterable[str] = ()) -> DataFrame:
    """Accepted documents as ``(doc_url, fetched_at, bill_id, leg_id, doc)``.

    ``leg_id`` here is the document's own session; the landed text is dropped
    so later shuffles carry only the parsed parts that a job asked for.
    """
    return accepted_rows(parse_documents(docs, parts))


def rejected_documents(docs: DataFrame) -> DataFrame:
    """Rejected documents with their reason and number of copies (see :func:`rejected_rows`)."""
    return rejected_rows(parse_documents(docs))


class TooManyRejectedDocuments(RuntimeError):
    """Raised when a load rejects more documents than its budget allows."""


def enforce_reject_budget(rejects: DataFrame, budget: int = 5) -> int:
    """Fail the load when more than ``budget`` documents were rejected.

    Only the count reaches the driver.  Returns the number of rejected rows.
    """
    n = rejects.agg(F.coalesce(F.sum("n_copies"), F.lit(0)).alias("n")).first()["n"]
    if n > budget:
        raise TooManyRejectedDocuments(f"{n} landed documents were rejected; the budget is {budget}")
    return int(n)


def scan_bill_files(spark, root: str, session: str | None = None) -> DataFrame:
    """Landed bill-history files under ``<root>/**/billhistory/<kind>/<range>/``.

    Returns ``(doc_url, leg_id, fetched_at, content)`` with one row per file;
    the session comes from ``session`` or, if not given, from the folder above
    ``billhistory``.  ``fetched_at`` is the file's modification time.
    """
    pattern = f"{root.rstrip('/')}/**/billhistory/*/*/*.xml" if session is None else \
        f"{root.rstrip('/')}/{session}/billhistory/*/*/*.xml"
    files = (spark.read.option("wholetext", "true").text(pattern)
             .select(F.col("value").alias("content"),
                     F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("mtime")))
    leg = F.lit(session) if session else F.regexp_extract("path", r"/([^/]+)/billhistory/", 1)
    return files.select(F.url_decode("path").alias("doc_url"), leg.alias("leg_id"),
                        F.col("mtime").cast("timestamp_ntz").alias("fetched_at"), "content")
