"""Data-quality checks.  Each returns the offending rows: an empty result passes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billtrail.functions.ids import BILL_ID_SHAPE


def check_not_null(df: DataFrame, required: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """Rows with a NULL in a required column, plus ``missing``.

    ``missing`` names the NULL required columns in the given order, joined
    with ``','``.  Repeated rows are kept.
    """
    any_null = None
    for c in required:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return df.where(any_null).select(*(keep or df.columns), missing.alias("missing"))


def check_accepted_values(df: DataFrame, accepted: Mapping[str, tuple[Column, Sequence[str]]]) -> DataFrame:
    """Values outside their accepted list, with the number of rows carrying each.

    ``accepted`` maps a column name to ``(tested expression, allowed values)``;
    the reported value is the column's own text.  NULL always passes.
    Returns ``(column_name, value, n_rows)``.
    """
    tested = [F.when(~expr.isin(*allowed), F.struct(F.lit(name).alias("column_name"),
                                                    F.col(name).cast("string").alias("value")))
              for name, (expr, allowed) in accepted.items()]
    return (df.select(F.inline(F.filter(F.array(*tested), lambda found: found.isNotNull())))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once (NULL equals NULL), with ``n_rows``."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def well_shaped_ids(ids: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(bill_id, leg_id, prefix, number)`` of ids shaped letters-then-positive-number.

    ``keep`` names further columns to carry along.
    """
    prefix = F.regexp_extract("bill_id", BILL_ID_SHAPE, 1)
    number = F.regexp_extract("bill_id", BILL_ID_SHAPE, 2).try_cast("bigint")
    return (ids.select("bill_id", "leg_id", *keep).distinct()
            .where(F.col("bill_id").rlike(BILL_ID_SHAPE))
            .select("bill_id", "leg_id", *keep, prefix.alias("prefix"), number.alias("number"))
            .where(F.col("number") > 0))


def check_contiguous(ids: DataFrame) -> DataFrame:
    """Sessions and prefixes whose numbers are not gap-free from 1.

    ``ids`` has ``bill_id, leg_id``; ill-shaped ids are ignored and repeats
    count once.  Returns ``(leg_id, prefix, n_ids, min_number, max_number)``
    for each failing group.
    """
    shaped = well_shaped_ids(ids)
    groups = (shaped.groupBy("leg_id", "prefix")
              .agg(F.count_distinct("number").alias("n_ids"),
                   F.min("number").alias("min_number"),
                   F.max("number").alias("max_number")))
    return groups.where((F.col("n_ids") != F.col("max_number")) | (F.col("min_number") != 1))


# SQL stating the expected result (DuckDB) for the checks over the stored tables.

CHECK_REQUIRED_ACTIONS_SQL = """
SELECT bill_id, leg_id, action_number, action_date, description, first_seen_at, last_seen_at,
       concat_ws(',', CASE WHEN bill_id IS NULL THEN 'bill_id' END, CASE WHEN leg_id IS NULL THEN 'leg_id' END,
                 CASE WHEN action_number IS NULL THEN 'action_number' END,
                 CASE WHEN action_date IS NULL THEN 'action_date' END,
                 CASE WHEN description IS NULL THEN 'description' END,
                 CASE WHEN first_seen_at IS NULL THEN 'first_seen_at' END,
                 CASE WHEN last_seen_at IS NULL THEN 'last_seen_at' END) AS missing
FROM bill_actions
WHERE bill_id IS NULL OR leg_id IS NULL OR action_number IS NULL OR action_date IS NULL
   OR description IS NULL OR first_seen_at IS NULL OR last_seen_at IS NULL
"""

CHECK_STAGE_VALUES_SQL = """
SELECT 'stage' AS column_name, stage AS value, count(*) AS n_rows FROM bill_stages
WHERE stage IS NOT NULL AND stage NOT IN ('Stage 1','Stage 2','Stage 3','Stage 4','Stage 5','Stage 6','Stage 7')
GROUP BY ALL
UNION ALL
SELECT 'after_status', after_status, count(*) FROM bill_stages
WHERE after_status IS NOT NULL AND after_status NOT IN ('pass', 'fail') GROUP BY ALL
UNION ALL
SELECT 'div_class', div_class, count(*) FROM bill_stages
WHERE div_class IS NOT NULL AND string_split(div_class, ' ')[-1] NOT IN ('complete', 'failed', 'pending')
GROUP BY ALL
"""

CHECK_SPINE_CONTIGUOUS_SQL = """
WITH ids AS (
  SELECT DISTINCT leg_id, regexp_extract(bill_id, '^([A-Za-z]+)([0-9]+)$', 1) AS prefix,
         TRY_CAST(regexp_extract(bill_id, '^([A-Za-z]+)([0-9]+)$', 2) AS BIGINT) AS number
  FROM (SELECT DISTINCT bill_id, leg_id FROM bill_actions)
  WHERE regexp_matches(bill_id, '^([A-Za-z]+)([0-9]+)$'))
SELECT leg_id, prefix, count(DISTINCT number) AS n_ids, min(number) AS min_number, max(number) AS max_number
FROM ids WHERE number > 0 GROUP BY leg_id, prefix
HAVING count(DISTINCT number) <> max(number) OR min(number) <> 1
"""

CHECK_UNIQUE_CONTACTS_SQL = """
SELECT leg_id, district_type, author_id, count(*) AS n_rows
FROM member_contacts GROUP BY leg_id, district_type, author_id HAVING count(*) > 1
"""
