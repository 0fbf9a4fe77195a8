"""Co-authorship counts and two-dimensional ideology scores.

Counts: bills with an identical author set are first collapsed into one row
with a bill count (map-side partial aggregation), and only then are the
author pairs of each distinct set emitted and summed, each unordered pair
once; the symmetric half is added after the sum.  A set holds distinct
legislator names of one bill, so its pair count is bounded by the square of
a chamber's roster, whatever the number of bills.

Scores: the author-by-author count matrix of one session and chamber (its
side is the chamber's roster) goes through Spark ML's PCA; the first two
components are sign-fixed and min-max scaled to 0..100.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtrail.functions.ids import chamber_of_bill


def coauthor_counts(current_authors: DataFrame) -> DataFrame:
    """Bills shared by each ordered pair of current authors, per session and chamber.

    ``current_authors`` has ``bill_id, leg_id, author`` (any author type).
    Includes the diagonal, which counts each author's bills; symmetric.
    Returns ``(leg_id, chamber, row_author, col_author, coauthored_bills)``.
    """
    # One grouping per bill gives its distinct names (the set is partly built map-side).
    per_bill = (current_authors.where(F.col("author").isNotNull())
                .groupBy("bill_id", "leg_id")
                .agg(F.array_sort(F.collect_set("author")).alias("names"))
                .withColumn("chamber", chamber_of_bill("bill_id")))
    per_set = per_bill.groupBy("leg_id", "chamber", "names").agg(F.count(F.lit(1)).alias("n_bills"))
    # The names of a set are sorted and distinct, so each unordered pair is emitted once, as
    # (earlier, later) or a name with itself; counts are summed on that half and then mirrored.
    rows = per_set.select("leg_id", "chamber", "n_bills", "names", F.posexplode("names").alias("i", "row_author"))
    partners = F.slice(F.col("names"), F.col("i") + 1, F.size("names") - F.col("i"))
    pairs = rows.select("leg_id", "chamber", "n_bills", "row_author", F.explode(partners).alias("col_author"))
    half = (pairs.groupBy("leg_id", "chamber", "row_author", "col_author")
            .agg(F.sum("n_bills").cast("bigint").alias("coauthored_bills")))
    both = F.filter(F.array(F.struct(F.col("row_author").alias("a"), F.col("col_author").alias("b")),
                            F.when(F.col("row_author") != F.col("col_author"),
                                   F.struct(F.col("col_author").alias("a"), F.col("row_author").alias("b")))),
                    lambda x: x.isNotNull())
    return (half.select("leg_id", "chamber", "coauthored_bills", F.explode(both).alias("p"))
            .select("leg_id", "chamber", F.col("p.a").alias("row_author"), F.col("p.b").alias("col_author"),
                    "coauthored_bills"))


def coauthor_matrix(counts: DataFrame, authors: list[str]) -> DataFrame:
    """The author-by-author matrix of ``counts``: a row per ``row_author``, columns ``c0``, ``c1``, ...

    Column ``ci`` stands for the author at place i of ``authors``, so names
    that differ only in case stay apart.  A cell repeated in ``counts`` is
    averaged and a missing cell is 0.
    """
    places = counts.sparkSession.createDataFrame(list(enumerate(authors)), "place int, col_author string")
    wide = (counts.join(places, "col_author").groupBy("row_author")
            .pivot("place", list(range(len(authors)))).agg(F.avg("coauthored_bills")))
    return wide.select("row_author", *[F.coalesce(F.col(f"`{i}`"), F.lit(0.0)).cast("double").alias(f"c{i}")
                                       for i in range(len(authors))])


def roster_parties(contacts: DataFrame, leg_id: str, chamber: str) -> DataFrame:
    """``(author, party)`` of contacts of the session's legislature and chamber, party D or R."""
    district_type = "HD" if chamber == "House" else "SD"
    return (contacts.where((F.col("district_type") == district_type)
                           & (F.col("leg_id") == leg_id[:2])
                           & F.col("party").isin("D", "R"))
            .groupBy(F.col("author_id").alias("author"))
            .agg(F.min("party").alias("party")))


def ideology_scores(current_authors: DataFrame, contacts: DataFrame,
                    leg_id: str = "89R", chamber: str = "House") -> DataFrame:
    """``(Author, party, Influence, Ideology)`` from the co-authorship matrix.

    Only authors matching a D or R contact are kept.  Missing matrix cells
    are 0.  Each component is flipped so that its largest-magnitude loading
    is positive, then scaled to 0..100 over authors (NULL for a zero range).
    """
    spark = current_authors.sparkSession
    scoped = current_authors.where((F.col("leg_id") == leg_id) & (chamber_of_bill("bill_id") == chamber))
    parties = roster_parties(contacts, leg_id, chamber)
    counts = coauthor_counts(scoped).where(F.col("chamber") == chamber)
    kept = parties.select("author")
    counts = (counts.join(kept.withColumnRenamed("author", "row_author"), "row_author", "left_semi")
              .join(kept.withColumnRenamed("author", "col_author"), "col_author", "left_semi"))
    # The matrix side is the set of kept authors that wrote at least one bill.
    members = counts.select(F.col("row_author").alias("author")).distinct()
    schema = "Author string, party string, Influence double, Ideology double"
    names = sorted(r["author"] for r in members.collect())
    if not names:
        return spark.createDataFrame([], schema)
    columns = [f"c{i}" for i in range(len(names))]
    wide = coauthor_matrix(counts, names)
    vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(wide).select("row_author", "features")
    k = min(2, len(names))
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(vectors)
    loadings = model.pc.toArray()
    signs = []
    for j in range(k):
        col = loadings[:, j]
        biggest = col[abs(col).argmax()]
        signs.append(-1.0 if biggest < 0 else 1.0)
    comps = vector_to_array(F.col("pcs"))
    scored = model.transform(vectors).select(
        F.col("row_author").alias("Author"),
        *[(comps[j] * signs[j]).alias(f"p{j}") for j in range(k)],
        *[F.lit(None).cast("double").alias(f"p{j}") for j in range(k, 2)])
    stats = scored.agg(*[F.min(f"p{j}").alias(f"lo{j}") for j in range(2)],
                       *[F.max(f"p{j}").alias(f"hi{j}") for j in range(2)]).withColumn("_one", F.lit(1))
    joined = scored.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one")

    def scaled(j: int):
        rng = F.col(f"hi{j}") - F.col(f"lo{j}")
        return F.when(rng != 0, (F.col(f"p{j}") - F.col(f"lo{j}")) / rng * 100.0)

    return (joined.join(parties.withColumnRenamed("author", "Author"), "Author", "left")
            .select("Author", "party", scaled(0).alias("Influence"), scaled(1).alias("Ideology")))


# SQL stating the expected result (DuckDB) for the pair counts.
COAUTHOR_COUNTS_SQL = """
WITH cur AS (
  SELECT DISTINCT a.bill_id, a.leg_id, a.author
  FROM bill_authors a
  JOIN (SELECT bill_id, leg_id, max(last_seen_at) AS ts FROM bill_authors GROUP BY bill_id, leg_id) m
    ON a.bill_id = m.bill_id AND a.leg_id = m.leg_id AND a.last_seen_at = m.ts)
SELECT x.leg_id, CASE WHEN x.bill_id LIKE 'H%' THEN 'House' ELSE 'Senate' END AS chamber,
       x.author AS row_author, y.author AS col_author, count(DISTINCT x.bill_id) AS coauthored_bills
FROM cur x JOIN cur y ON x.bill_id = y.bill_id AND x.leg_id = y.leg_id
GROUP BY ALL
"""
