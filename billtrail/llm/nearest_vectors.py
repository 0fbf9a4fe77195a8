"""Nearest neighbours by one-bit codes of randomly rotated vectors.

Every vector is moved to a common centre, scaled to length one and turned by a
random rotation; the signs of its coordinates are its code.  Two scalars go
with a code: the vector's distance from the centre and how well the code's
direction agrees with the vector's.  From these and the packed bits the inner
product with a query is estimated, with an error whose spread is known.  Only
vectors that may lie within the query's search radius by that bound are
compared in full, in double precision.

Vectors are searched in cells of bounded size: a cell meets a bounded block of
queries and returns at most ``k`` rows for each.  A first pass over every 64th
vector gives each query a radius that holds ``k`` neighbours for certain, so
that later cells return few rows.  Rows are dealt to cells by a hash of their
id, so many equal or close vectors don't meet in one task.

The estimate's error shrinks with the length of the code, so short vectors get
codes of more bits than they have coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billtrail.llm.tables import stored

LEAST_BITS = 256         # length of the codes; longer vectors get one bit per coordinate
LEVEL_BITS = 4           # bits to which a query's coordinates are rounded
SPREAD = 3.0             # width of the error bound in standard deviations; 1 neighbour in 700 lies beyond
CENTRE_ROWS = 4096       # rows whose mean is the centre
FIRST_PASS = 64          # every how many-th vector the first pass looks at
CELL_VECTORS = 1 << 16   # most vectors and queries in a cell, give or take the hash
CELL_QUERIES = 1 << 16
LEAST_CELL = 2048        # smaller cells aren't worth a task

FOUND = "query_id bigint, vec_id bigint, score double"


@lru_cache(maxsize=2)
def rotation(size: int) -> np.ndarray:
    """Random orthonormal rows that turn a vector of ``size`` coordinates and spread it over the code's bits."""
    bits = max(LEAST_BITS, -(-size // 64) * 64)
    return np.linalg.qr(np.random.default_rng(11).standard_normal((bits, bits)))[0][:size]


def directions(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rotated unit vectors from the centre, and their lengths before; the centre itself has no direction."""
    moved = vectors - centre
    length = np.sqrt(np.square(moved).sum(axis=1))
    return (moved / np.where(length > 0, length, 1)[:, None]) @ rotation(len(centre)), length


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of truth values as 64-bit words."""
    return np.packbits(bits, axis=1).view(np.uint64)


def estimated_products(codes: np.ndarray, agreement: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Estimated inner products of one rotated query with the unit vectors behind ``codes``.

    The query's coordinates are rounded to a few levels, whose bits are
    counted under each code's bits: one plane for each bit of the levels.
    """
    low, top = query.min(), (1 << LEVEL_BITS) - 1
    step = (query.max() - low) / top or 1.0
    levels = np.rint((query - low) / step).astype(np.uint8)
    under = np.bitwise_count(codes).sum(axis=0, dtype=np.int64) * low
    for bit in range(LEVEL_BITS):
        plane = packed((levels >> bit & 1)[None].astype(bool))[0]
        counts = np.zeros(codes.shape[1], np.uint16)
        for words, mask in zip(codes, plane):
            counts += np.bitwise_count(words & mask)
        under += counts * (step * (1 << bit))
    return (2 * under - query.sum()) / (np.sqrt(len(query)) * agreement)


def error_bound(agreement: np.ndarray, bits: int) -> np.ndarray:
    """How far an estimate may be off, from how well each code agrees with its vector."""
    return SPREAD * np.sqrt(np.maximum(0, 1 - agreement**2) / (bits - 1)) / agreement


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors.astype(np.float64) - query).sum(axis=1))


class Cell:
    """Vectors with their codes, ready to be searched."""

    def __init__(self, table: pa.Table, kind: str):
        self.ids = table["vec_id"].to_numpy()
        self.vectors = matrix(table["vector"], kind)
        self.codes = np.ascontiguousarray(matrix(table["code"], "<u8").T)
        self.length, self.agreement = table["length"].to_numpy(), table["agreement"].to_numpy()
        self.error = error_bound(self.agreement, 64 * len(self.codes))

    def nearest(self, query_id: int, query: np.ndarray, turned: np.ndarray, length: float, k: int,
                radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the ``k`` nearest within ``radius``, ties to the smaller id."""
        product = estimated_products(self.codes, self.agreement, turned)
        scale = 2 * length * self.length
        apart = self.length**2 + length**2 - scale * product
        least = apart - scale * self.error
        own = self.ids == query_id
        apart[own] = least[own] = np.inf
        # The likeliest neighbours come first: their true distances may shrink the radius for the others.
        first = np.argpartition(apart, k)[:k] if k < len(apart) else np.flatnonzero(~own)
        first = first[~own[first]]
        true = distances(self.vectors[first], query)
        if len(first) >= k:
            radius = min(radius, true.max())
        rest = least <= radius * radius * (1 + 1e-9) + 1e-12
        rest[first] = rest[own] = False
        rest = np.flatnonzero(rest)
        places = np.concatenate([first, rest])
        true = np.concatenate([true, distances(self.vectors[rest], query)])
        within = true <= radius
        places, true = places[within], true[within]
        best = np.lexsort((self.ids[places], true))[:k]
        return places[best], true[best]


def matrix(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def encode_vectors(vectors: DataFrame, kind: str, centre: np.ndarray) -> DataFrame:
    """``vec_id``, ``vector``, ``code``, ``length`` and ``agreement`` of every vector."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).astype(kind)
            turned, length = directions(rows, centre)
            agreement = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes() for row in rows], pa.binary()),
                 pa.array([row.tobytes() for row in packed(turned > 0)], pa.binary()),
                 pa.array(length), pa.array(np.where(length > 0, agreement, 1.0))],
                ["vec_id", "vector", "code", "length", "agreement"])

    return vectors.select("vec_id", "vector").mapInArrow(
        encode, "vec_id bigint, vector binary, code binary, length double, agreement double")


def _search(queries: DataFrame, vectors: DataFrame, cells: int, turns: int, k: int, kind: str,
            centre: np.ndarray) -> DataFrame:
    """The ``k`` nearest vectors of each cell for every query, within the queries' ``radius``."""
    def search(asked: pa.Table, cell: pa.Table) -> pa.Table:
        found = [], [], []
        if len(asked) and len(cell):
            inside = Cell(cell, kind)
            radius = asked["radius"].to_numpy()
            for low in range(0, len(asked), 1024):
                part = asked.slice(low, 1024)
                rows = matrix(part["vector"], kind).astype(np.float64)
                turned, length = directions(rows, centre)
                for i, query_id in enumerate(part["vec_id"].to_pylist()):
                    places, true = inside.nearest(query_id, rows[i], turned[i], length[i], k, radius[low + i])
                    found[0].append(np.full(len(places), query_id))
                    found[1].append(inside.ids[places])
                    found[2].append(true)
        names, kinds = ["query_id", "vec_id", "score"], [np.int64, np.int64, np.float64]
        return pa.table({name: pa.array(np.concatenate([np.zeros(0, of), *values]).astype(of))
                         for name, of, values in zip(names, kinds, found)})

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = queries.withColumn("turn", F.pmod(F.xxhash64("vec_id"), F.lit(turns)).cast("int"))
    dealt = vectors.withColumn("cell", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(cells)).cast("int"))
    return (asked.withColumn("cell", every(cells)).groupBy("cell", "turn")
            .cogroup(dealt.withColumn("turn", every(turns)).groupBy("cell", "turn"))
            .applyInArrow(search, FOUND))


def nearest_vectors(vectors: DataFrame, queries: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read.
    ``queries`` is the condition on ``vec_id`` that tells which rows are
    queries.  ``score`` is the Euclidean distance in double precision; ties go
    to the smaller ``vec_id``.  A query with fewer than ``k`` others gets them
    all.

    Vectors that are null, zero or hold null or non-finite numbers take no
    part, nor do rows without ``vec_id`` or of another length than most.  Of
    rows that share a ``vec_id`` only the smallest vector counts.
    """
    spark = vectors.sparkSession
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"
    usable = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector")).where(
        "vec_id is not null and exists(vector, x -> x != 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    if not usable.groupBy("vec_id").count().where("count > 1").isEmpty():
        usable = usable.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = usable.where(F.size("vector") == sizes["size"])
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CENTRE_ROWS).toPandas()
    centre = np.stack(sample["vector"].to_numpy()).astype(np.float64).mean(axis=0)

    index = stored(encode_vectors(usable, kind, centre), "vector-codes")
    asked = index.where(queries).select("vec_id", "vector")
    turns = -(-asked.count() // CELL_QUERIES) or 1

    def cells(count: int) -> int:
        spread = min(-(-count // LEAST_CELL), 2 * spark.sparkContext.defaultParallelism)
        return max(1, spread, -(-count // CELL_VECTORS))

    part = index.where(F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(FIRST_PASS)) == 0)
    near = _search(asked.withColumn("radius", F.lit(float("inf"))), part, cells(sizes["count"] // FIRST_PASS), turns,
                   k, kind, centre)
    # A radius needs k neighbours; queries that met fewer start without one.
    radius = (_ranked(near, k).where(F.col("rank") == k)
              .select(F.col("query_id").alias("vec_id"), F.col("score").alias("radius")))
    asked = stored(asked.join(radius, "vec_id", "left").fillna(float("inf"), "radius"), "vector-queries")
    return _ranked(_search(asked, index, cells(sizes["count"]), turns, k, kind, centre), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    ranked = found.selectExpr(
        "query_id", "row_number() over (partition by query_id order by score, vec_id) as rank", "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 100 = 0")
