"""Groups of documents with nearly the same text, by MinHash and Bayesian verification.

A document is its set of distinct five-word shingles.  Documents with equal
sets are one from the start.  Two sets are linked if they share at least three
quarters of their union, and linked documents form a group.

1. Every set is reduced to the minimums of ``BANDS * ROWS`` hash functions.
   Sets that agree on all rows of a band are candidates; candidates of
   candidates join them, which gives clusters that hold every likely link.
2. Inside a cluster, signatures are compared batch by batch.  After each batch
   the posterior probability that a pair still reaches the threshold, given its
   matches so far, is held against ``MISS``; pairs below it are dropped.
3. Pairs that survive are checked on the full sets, likeliest first.  A pair
   whose members already hang together needs no check, so a group of n copies
   takes about n checks, not all pairs.

Clusters are dealt in cells of bounded size.  A large cluster is split: each
cell also gets a few pivots, through which most of the cluster hangs together;
what is still apart then meets every cell once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtrail.llm.components import components
from billtrail.llm.tables import matching_rows, release_memory, stored, unique_documents, without_rows
from billtrail.llm.words import blocks, mix, window_hashes, word_table

SHINGLE = 5
SIMILARITY = 75          # percent
BANDS, ROWS = 40, 6      # a pair at the threshold shares no band in 4 of 10,000 cases
BATCH = 48               # hash functions compared before each decision
MISS = 1e-4              # accepted probability of dropping a true pair per decision
CELL_SETS = 2000         # sets and shingles in one cell, so that a task's memory is bounded
CELL_SHINGLES = 4_000_000
PIVOTS = 50
BLOCK_BYTES = 1 << 18    # texts turned into sets at once; a longer text alone

_FACTORS = np.random.default_rng(7).integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct shingles of a document's words; a shorter text is one shingle."""
    return np.unique(window_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def signature(found: np.ndarray) -> np.ndarray:
    """Minimum of each hash function over a set."""
    lowest = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for low in range(0, len(found), 2048):
        part = found[low:low + 2048]
        np.minimum(lowest, (part * _FACTORS[:, None]).min(axis=1), out=lowest)
    return lowest


def least_matches(batch: int = BATCH, total: int = BANDS * ROWS, similarity: float = SIMILARITY / 100,
                  miss: float = MISS) -> list[int]:
    """After each batch, the fewest matches with which a pair may still reach the similarity.

    With every similarity equally likely beforehand, the posterior after m
    matches in n is a Beta distribution, and its tail above the threshold
    equals the chance of at most m successes in n + 1 trials.
    """
    out = []
    for n in range(batch, total + 1, batch):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += math.comb(n + 1, m) * similarity**m * (1 - similarity)**(n + 1 - m)
        out.append(m)
    return out


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for low, high in blocks(texts, BLOCK_BYTES):
        table = word_table(texts.slice(low, high - low), lower=True)
        for a, b in zip(table.first[:-1], table.first[1:]):
            yield shingles(table.hashes[a:b])


def sketch_documents(documents: DataFrame) -> DataFrame:
    """Size, identity (128 bits) and bands of every document's set; empty sets have no bands."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for found in _sets(batch.column(1)):
                sizes.append(len(found))
                keys.append((mix(found).sum(dtype=np.uint64), mix(found ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)))
                if len(found):
                    rows = mix(signature(found).reshape(BANDS, ROWS) + np.arange(ROWS, dtype=np.uint64))
                    bands.append(mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)))
                else:
                    bands.append(np.zeros(0, np.uint64))
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            ends = np.cumsum([0, *map(len, bands)], dtype=np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *bands]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["doc_id", "n_shingles", "key", "key2", "bands"])
        release_memory()

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, key bigint, key2 bigint, bands array<bigint>")


def _with_sets(texts: DataFrame) -> DataFrame:
    """Signature and set of each text as binary columns, in place of the text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in blocks(batch.column(2), BLOCK_BYTES):
                part = batch.slice(low, high - low)
                found = list(_sets(part.column(2)))
                signatures = [(signature(f) >> np.uint64(48)).astype(np.uint16).tobytes() for f in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(signatures, pa.binary()),
                     pa.array([f.tobytes() for f in found], pa.binary())],
                    ["node", "cluster", "signature", "shingles"])
        release_memory()

    return texts.select("node", "cluster", "text").mapInArrow(
        read, "node bigint, cluster bigint, signature binary, shingles binary")


def similar(a: np.ndarray, b: np.ndarray, similarity: int = SIMILARITY) -> bool:
    """Whether two sorted sets share ``similarity`` percent of their union."""
    if 100 * min(len(a), len(b)) < similarity * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= similarity * (len(a) + len(b) - shared)


def link_cell(cell: pa.Table) -> pa.Table:
    """Links that join the members of one cell, as few as hold them together.

    Members with ``probe`` are compared with all others; members that already
    have a common ``label`` are not compared.
    """
    nodes = cell["node"].to_numpy()
    probe = np.array(cell["probe"].to_pylist())
    _, label = np.unique(cell["label"].to_numpy(), return_inverse=True)
    signatures = np.array([np.frombuffer(s.as_py(), np.uint16) for s in cell["signature"]])
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in cell["shingles"]]
    sizes = np.array([len(s) for s in sets])
    least, links = least_matches(), []
    before = np.zeros(len(nodes), bool)  # probes that have had their turn
    for one in np.flatnonzero(probe).tolist():
        before[one] = True
        alive = np.flatnonzero(~before & (label != label[one])
                               & (100 * np.minimum(sizes, sizes[one]) >= SIMILARITY * np.maximum(sizes, sizes[one])))
        matches = np.zeros(len(alive), np.int64)
        for turn, needed in enumerate(least):
            if not len(alive):
                break
            part = slice(turn * BATCH, (turn + 1) * BATCH)
            matches += np.count_nonzero(signatures[alive, part] == signatures[one, part], axis=1)
            stays = matches >= needed
            alive, matches = alive[stays], matches[stays]
        for other in alive[np.argsort(-matches, kind="stable")].tolist():
            if label[other] != label[one] and similar(sets[one], sets[other]):
                links.append((int(nodes[one]), int(nodes[other])))
                label[label == label[other]] = label[one]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                     "b": pa.array([b for _, b in links], pa.int64())})


def _link(cells: DataFrame) -> DataFrame:
    return cells.groupBy("cluster", "cell").applyInArrow(link_cell, "a bigint, b bigint")


def verified_links(members: DataFrame, cell_sets: int = CELL_SETS, pivots: int = PIVOTS) -> DataFrame:
    """Links between the members of each cluster that join all that are similar.

    ``members`` has ``node``, ``cluster``, ``signature`` and ``shingles``.
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum(F.length("shingles") / 8).alias("shingles"))
    sizes = sizes.select("cluster", "n", F.col("shingles").alias("total"), F.greatest(
        F.ceil(F.col("n") / cell_sets), F.ceil(F.col("shingles") / CELL_SHINGLES), F.lit(1)).alias("cells"))
    home = F.pmod(F.xxhash64("node"), F.col("cells"))
    placed = members.join(sizes, "cluster").withColumn("home", home)
    everywhere = F.sequence(F.lit(0).cast("bigint"), F.col("cells") - 1)
    # Pivots are few by number, and all of them together fill a quarter of a cell at most.
    rare = F.greatest(F.floor(F.col("n") / pivots), F.ceil(4 * F.col("total") / CELL_SHINGLES), F.lit(1))
    pivot = F.pmod(F.xxhash64("node", F.lit(1)), rare) == 0
    links = stored(_link(placed.select(
        "*", F.explode(F.when((F.col("cells") > 1) & pivot, everywhere).otherwise(F.array("home"))).alias("cell"),
        F.col("node").alias("label"), F.lit(True).alias("probe"))), "near-links")
    if sizes.where("cells > 1").isEmpty():
        return links

    # Large clusters again: all members outside the cluster's largest part
    # so far meet every cell, a bounded number of them at a time.
    large = placed.where("cells > 1")
    labelled = stored(large.select("node", "cluster", (F.length("shingles") / 8).alias("size"))
                      .join(components(links), "node", "left")
                      .select("node", "cluster", F.coalesce("root", "node").alias("label"), "size"), "near-labels")
    parts = labelled.groupBy("cluster", "label").agg(F.count("*").alias("count"), F.sum("size").alias("size"))
    largest = F.struct("count", "label")
    main = parts.groupBy("cluster").agg(F.max_by("label", largest).alias("main"),
                                        (F.sum("count") - F.max("count")).alias("apart"),
                                        (F.sum("size") - F.max_by("size", largest)).alias("apart_size"))
    again = (large.join(labelled, ["cluster", "node"]).join(main.where("apart > 0"), "cluster")
             .withColumn("turns", F.greatest(F.ceil(F.col("apart") / cell_sets),
                                             F.ceil(F.col("apart_size") / CELL_SHINGLES))))
    turn = F.pmod(F.xxhash64("node", F.lit(2)), F.col("turns"))
    turns = F.sequence(F.lit(0).cast("bigint"), F.col("turns") - 1)
    columns = ["cluster", "node", "signature", "shingles", "label"]
    resident = again.select(*columns, "home", F.explode(turns).alias("turn"), F.lit(False).alias("probe"))
    visitor = again.where("label != main").select(*columns, F.explode(everywhere).alias("home"), turn.alias("turn"),
                                                  F.lit(True).alias("probe"))
    cells = resident.union(visitor).withColumn("cell", F.struct("home", "turn"))
    return links.union(_link(cells))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group of every document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included; ``kept`` marks that document.  Null and empty
    texts have no shingles and stay alone.  Rows that share a ``doc_id`` count
    as one document (see ``unique_documents``).  Rows without a ``doc_id`` join
    a group only by an equal set, and a group of such rows alone keeps them all.
    """
    documents = unique_documents(documents.select("doc_id", "text"))
    sketches = stored(sketch_documents(documents), "near-sketches")
    filled = sketches.where("n_shingles > 0")
    nodes = filled.groupBy("key", "key2").agg(F.min("doc_id").alias("node"))
    single = filled.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    bands = single.select(F.col("doc_id").alias("node"), F.explode("bands").alias("band"))
    buckets = (bands.groupBy("band").agg(F.min("node").alias("root"), F.max("node").alias("last"))
               .where("root < last").select("band", "root"))
    collisions = bands.join(buckets, "band").where("node != root").select("node", "root")
    clusters = components(collisions)
    clusters = stored(clusters.union(clusters.select("root", "root").distinct()).toDF("node", "cluster"), "clusters")
    texts = (matching_rows(documents, clusters.select(F.col("node").alias("doc_id")))
             .join(clusters, F.col("doc_id") == F.col("node")))
    roots = components(verified_links(stored(_with_sets(texts), "near-sets")))
    groups = nodes.join(roots, "node", "left").select("key", "key2", F.coalesce("root", "node").alias("component_id"))
    grouped = filled.join(groups, ["key", "key2"]).select("doc_id", "n_shingles", "component_id")
    alone = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: of every group the smallest ``doc_id``, with all its columns."""
    documents = unique_documents(documents)
    copies = stored(near_duplicates(documents).where(~F.col("kept") & F.col("doc_id").isNotNull())
                    .select("doc_id"), "near-copies")
    return without_rows(documents, copies)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
