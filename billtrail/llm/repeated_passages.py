"""Removal of long passages that an earlier document already holds.

A document is read as a row of factors: stretches copied from reference
blocks, which are the passages of documents with a smaller ``doc_id``, and new
words between them.  A factor counts if it has at least ``WINDOW`` words; its
words are removed.  Where one factor ends and another begins, every window
across the boundary is looked up too, so a passage whose copy lies across two
references is found in a third.

The index of reference blocks stays small because most texts need not be
compared at all.  The rarest-looking run of ``GRAM`` words in a window (the one
with the lowest hash) is the window's anchor.  Equal windows have equal
anchors, and neighbouring windows mostly share theirs, so a document has about
one anchor per twenty words.  Only stretches whose anchor stands in two
documents are looked at again: first as whole stretches, then window by window
where stretches with the same anchor differ.

Common anchors and windows are reduced to their first document before the
shuffle; no group is ever gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtrail.llm.tables import matching_rows, stored, unique_documents
from billtrail.llm.words import blocks, stretch_hashes, window_hashes, word_table

WINDOW = 50
GRAM = 8


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values."""
    out, width = values, 1
    while 2 * width <= size:
        out, width = np.minimum(out[:-width], out[width:]), 2 * width
    rest = size - width
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def stretches(hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Neighbouring windows with one anchor: anchor, hash of all their words, first and last-plus-one window."""
    if len(hashes) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    anchors = sliding_minimum(window_hashes(hashes, gram), window - gram + 1)
    edges = np.flatnonzero(np.diff(anchors)) + 1
    low, high = np.append(0, edges), np.append(edges, len(anchors))
    words = stretch_hashes(hashes, low, high + window - 1)
    return anchors[low].view(np.int64), words.view(np.int64), low, high


def _lists(arrays: list[np.ndarray], kind) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, kind), *arrays]).astype(kind)))


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def sketch_passages(documents: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Word count, digest of the words and stretches of every document."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in blocks(batch.column(1)):
                texts = batch.column(1).slice(low, high - low)
                table = word_table(texts)
                found = [stretches(table.hashes[a:b], window, gram)
                         for a, b in zip(table.first[:-1], table.first[1:])]
                digests = [_digest((text.as_py() or "").encode().split()) for text in texts]
                kinds = (np.int64, np.int64, np.int32, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(np.diff(table.first)), pa.array(digests),
                     *[_lists([stretch[i] for stretch in found], kind) for i, kind in enumerate(kinds)]],
                    ["doc_id", "n_words", "words_sha256", "anchor", "words", "low", "high"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sketch, "doc_id bigint, n_words bigint, words_sha256 string, anchor array<bigint>, "
                "words array<bigint>, low array<int>, high array<int>")


def _window_rows(texts: DataFrame, window: int) -> DataFrame:
    """Hash and place of every window in the ``ranges`` of each text."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                hashes = window_hashes(word_table(batch.column(1).slice(row, 1)).hashes, window)
                ranges = batch.column(2)[row].as_py()
                places = np.concatenate([np.arange(r["low"], r["high"], dtype=np.int32) for r in ranges])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[places].view(np.int64)), pa.array(places),
                     pa.array(np.full(len(places), batch.column(0)[row].as_py(), np.int64))],
                    ["words", "low", "doc_id"])

    return texts.select("doc_id", "text", "ranges").mapInArrow(spread, "words bigint, low int, doc_id bigint")


def _cut(texts: DataFrame, window: int) -> DataFrame:
    """Texts without the words that the windows in ``ranges`` cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                words = text.as_py().encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                for r in ranges.as_py():
                    gone[r["low"]] += 1
                    gone[r["high"] + window - 1] -= 1
                stays = np.cumsum(gone[:-1]) == 0
                kept.append(b" ".join([words[i] for i in np.flatnonzero(stays).tolist()]).decode())
                removed.append(len(words) - int(stays.sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["doc_id", "n_removed", "kept_text"])

    return texts.select("doc_id", "text", "ranges").mapInArrow(cut, "doc_id bigint, n_removed bigint, kept_text string")


def repeated_passages(documents: DataFrame, window: int = WINDOW, gram: int = GRAM) -> tuple[DataFrame, DataFrame]:
    """Find the words of every document that lie in a window which an earlier document holds.

    Returns two tables.  The first has a row per document: ``doc_id``,
    ``n_words``, ``words_sha256`` and ``copied``, which tells that all its
    words repeat an earlier document's.  The second has the documents that
    lose only some words: ``doc_id``, ``n_removed`` and ``kept_text``, the
    words left, joined by single spaces.

    Null and empty texts have no words; texts shorter than a window lose none.
    Rows that share a ``doc_id`` count as one document (see
    ``unique_documents``).  A row without a ``doc_id`` is earlier than none
    and later than none, so it keeps its words.
    """
    documents = unique_documents(documents.select("doc_id", "text"))
    sketches = stored(sketch_passages(documents, window, gram), "passages")
    long = sketches.where((F.col("n_words") >= window) & F.col("doc_id").isNotNull())
    firsts = long.groupBy("words_sha256").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    rows = (long.join(firsts, "doc_id", "left_semi")
            .select("doc_id", F.inline(F.arrays_zip("anchor", "words", "low", "high"))))
    anchors = (rows.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
               .where("first < last").select("anchor"))
    shared = stored(rows.join(anchors, "anchor"), "shared-passages")

    # Whole stretches first.  What an earlier document holds word for word is
    # settled; one copy of each is compared further, if others have its anchor.
    wordings = shared.groupBy("anchor", "words").agg(F.min("doc_id").alias("first"))
    varied = wordings.groupBy("anchor").count().where("count > 1").select("anchor")
    traced = shared.join(wordings, ["anchor", "words"])
    copied = traced.where("doc_id > first").select("doc_id", "low", "high")
    open_ranges = (traced.where("doc_id = first").join(varied, "anchor", "left_semi")
                   .groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges")))
    involved = stored(matching_rows(documents, shared.select("doc_id").distinct()), "passage-texts")
    windows = stored(_window_rows(involved.join(open_ranges, "doc_id"), window), "passage-windows")
    repeated = (windows.groupBy("words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .where("first < last").select("words", "first"))
    single = (windows.join(repeated, "words").where("doc_id > first")
              .select("doc_id", "low", (F.col("low") + 1).alias("high")))
    ranges = copied.union(single).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    whole = sketches.join(firsts.withColumn("_first", F.lit(True)), "doc_id", "left").select(
        "doc_id", "n_words", "words_sha256",
        (F.col("_first").isNull() & (F.col("n_words") >= window) & F.col("doc_id").isNotNull()).alias("copied"))
    return whole, _cut(involved.join(ranges, "doc_id"), window)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of those it keeps."""
    whole, cut = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    cut = cut.select("doc_id", "n_removed", F.sha2("kept_text", 256).alias("kept"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(F.col("copied"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", "words_sha256"))
        .alias("kept_sha256"))
