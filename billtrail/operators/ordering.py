"""Natural bill order and report positions without a single-partition window.

A global ``rank() OVER (ORDER BY …)`` would move every row into one task.
:func:`global_position` range-partitions on the sort keys instead, numbers the
rows of each sorted partition and adds the number of rows in all earlier
partitions.  Equal keys always land in the same range partition, so ties never
straddle a boundary, and the window that gives them their first row's number
needs no shuffle of its own: rows cross the network once.  The numbered
partitions are checkpointed once so that the offsets are computed from exactly
the rows that were numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from billtrail.functions.ids import bill_number, bill_prefix
from billtrail.session import shared_dir


def natural_keys(id_col: Column | str) -> tuple[Column, Column]:
    """``(prefix, number)`` sort keys so that HB2 precedes HB10."""
    return bill_prefix(id_col), bill_number(id_col)


def global_position(df: DataFrame, order: Sequence[tuple[Column, bool]], name: str = "position",
                    ties: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based global position under ``order``.

    ``order`` lists ``(expression, descending)`` pairs; NULLs sort last in
    either direction.  ``ties='rank'`` gives equal keys the position of their
    first row (1, 1, 3); ``ties='row_number'`` expects a total order.  The
    partition offsets are a tiny table (one row per range partition), joined
    back with a broadcast whose size is bounded by the partition count.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [f"_k{i}" for i in range(len(order))]
    keyed = df.select("*", *[expr.alias(k) for (expr, _), k in zip(order, names)])
    directed = [F.col(k).desc_nulls_last() if desc else F.col(k).asc_nulls_last()
                for (_, desc), k in zip(order, names)]
    # The id holds the partition in its upper bits and the row's place, from 0, in the lower 33.
    ranged = (keyed.repartitionByRange(n, *directed).sortWithinPartitions(*directed)
              .withColumn("_row", F.monotonically_increasing_id()))
    first = F.min("_row").over(Window.partitionBy(*names)) if ties == "rank" else F.col("_row")
    # Range bounds come from sampling, so the ranked partitions are written
    # once to reliable storage; the partition sizes are then read from the
    # same rows, never from a second (possibly differently bounded) shuffle.
    shared_dir(spark)
    place = first.bitwiseAND(F.lit((1 << 33) - 1)) + 1
    local = (ranged.withColumn("_local", place).withColumn("_part", F.shiftright("_row", 33)).drop("_row")
             .checkpoint(eager=True))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_part")
    return (out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_offset", "_local", *names))
