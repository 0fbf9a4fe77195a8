"""Token ids of a text collection as flat binary files that can be memory-mapped.

The documents are put in ascending ``doc_id`` order over many partitions and
each partition writes three files:

``part-N.tokens``
    the ids of all its documents end to end, as unsigned little-endian
    integers of 16 bits if the vocabulary fits, else of 32 bits;
``part-N.offsets``
    signed 64-bit positions in that file, in ids: where each document begins,
    and the total at the end;
``part-N.documents``
    the documents' ids as signed 64-bit integers.

A partition's base, the number of ids in all partitions before it, is a prefix
sum over one count per partition.  Base plus offset is a document's place in
the whole collection.

Files are written under a name of their own and then renamed, so a task that
is run again or twice leaves the same files.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from billtrail.llm.tokens import tokenizer_path, word_encoder
from billtrail.llm.words import blocks
from billtrail.session import local_path, new_output_dir

# Stands for a missing doc_id in the files; such documents come first.
NO_DOCUMENT = np.iinfo(np.int64).min


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" not in folder or folder.startswith("file:"):
        return fs.LocalFileSystem(), local_path(folder)
    return fs.FileSystem.from_uri(folder)


def _mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A file's numbers; memory-mapped where the folder is mounted."""
    files, root = _files(folder)
    if files.get_file_info(f"{root}/{name}").size == 0:
        return np.zeros(0, kind)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(f"{root}/{name}", kind, "r")
    with files.open_input_file(f"{root}/{name}") as file:
        return np.frombuffer(file.read_buffer(), kind)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write every document's ids, each followed by ``end_id``; return the list of parts.

    The list has one row per partition: ``part``, ``base`` (ids in earlier
    parts), ``n_documents``, ``n_tokens`` and ``width`` (bytes per id).  Null
    texts are empty documents, repeated rows are written repeatedly and a
    missing ``doc_id`` sorts first.  Other columns are not read.
    """
    from tokenizers import Tokenizer

    spark = documents.sparkSession
    width = 2 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else 4
    files, root = _files(folder)
    files.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        files, root = _files(folder)
        part = TaskContext.get().partitionId()
        mine = f"{root}/{uuid.uuid4().hex}"
        lengths, ids = [], []
        with files.open_output_stream(f"{mine}.tokens") as out:
            for batch in batches:
                ids.append(batch.column(0).fill_null(NO_DOCUMENT).to_numpy(zero_copy_only=False))
                for low, high in blocks(batch.column(1)):
                    tokens, counts = encoder.texts(batch.column(1).slice(low, high - low))
                    out.write(np.insert(tokens, np.cumsum(counts), end_id).astype(f"<u{width}").tobytes())
                    lengths.append(counts + 1)
        lengths = np.concatenate([np.zeros(1, np.int64), *lengths])
        offsets = np.cumsum(lengths, dtype="<i8")
        for kind, numbers in (("offsets", offsets),
                              ("documents", np.concatenate([np.zeros(0, "<i8"), *ids]).astype("<i8"))):
            with files.open_output_stream(f"{mine}.{kind}") as out:
                out.write(numbers.tobytes())
        for kind in ("tokens", "offsets", "documents"):
            files.move(f"{mine}.{kind}", f"{root}/part-{part:06d}.{kind}")
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "n_documents": [len(offsets) - 1], "n_tokens": [int(offsets[-1])]},
            pa.schema([("part", pa.int64()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))

    counts = sorted((documents.selectExpr("cast(doc_id as bigint) doc_id", "text")
                     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                     .mapInArrow(write, "part bigint, n_documents bigint, n_tokens bigint")).collect())
    bases = accumulate((row.n_tokens for row in counts), initial=0)
    parts = [(row.part, base, row.n_documents, row.n_tokens, width) for row, base in zip(counts, bases)]
    return (spark.createDataFrame(
        parts, "part bigint, base bigint, n_documents bigint, n_tokens bigint, width int")
        .repartition(max(1, len(parts)), "part"))


def _stored(folder: str, parts: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part its document ids, the documents' places in the collection and its ids."""
    for part in parts.to_pylist():
        name = f"part-{part['part']:06d}"
        yield (_mapped(folder, f"{name}.documents", "<i8"),
               _mapped(folder, f"{name}.offsets", "<i8") + part["base"],
               _mapped(folder, f"{name}.tokens", f"<u{part['width']}"))


def read_token_files(parts: DataFrame, folder: str, rows: int = 1000) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, starts, tokens in _stored(folder, batch):
                for low in range(0, len(documents), rows):
                    places = starts[low:low + rows + 1]
                    flat = tokens[places[0] - starts[0]:places[-1] - starts[0]].astype(np.int32)
                    names = documents[low:low + rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, mask=names == NO_DOCUMENT), pa.array(places[:-1]),
                         pa.ListArray.from_arrays(pa.array((places - places[0]).astype(np.int32)),
                                                  pa.array(flat))], ["doc_id", "start", "ids"])

    return parts.mapInArrow(read, "doc_id bigint, start bigint, ids array<int>")


def token_file_digests(parts: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum is taken over the ids as little-endian unsigned 32-bit
    integers, whatever width the files have.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, starts, tokens in _stored(folder, batch):
                places = starts - starts[0]
                sums = np.fromiter((zlib.crc32(tokens[a:b].astype("<u4"))
                                    for a, b in zip(places[:-1], places[1:])), np.int64, len(documents))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(documents, mask=documents == NO_DOCUMENT), pa.array(starts[:-1]),
                     pa.array(np.diff(starts)), pa.array(sums)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return parts.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def write_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder and check them by reading back."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_output_dir(spark, "tokens")
    return token_file_digests(write_token_files(documents, folder, tokenizer_path()), folder)
