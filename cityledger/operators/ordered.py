"""Order-dependent values that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityledger.session import cut_lineage


def with_neighbours(df: DataFrame, key: str, order: Sequence[Column], value: str) -> DataFrame:
    """Add ``previous`` and ``next``: ``value`` of the rows before and after each row of its key.

    The same result as ``lag`` and ``lead`` over all rows of a key, but no task
    orders them all: the rows are dealt out in ranges of about equal size, with
    bounds that Spark draws from a sample, so a very common key takes up many
    ranges.  Each range hands its outermost values of a key to the ranges before
    and after it.  Rows that are equal in ``order`` stay in one range: end it with
    a column that tells them apart.  The ordered rows are written to the
    checkpoint folder, as ranges drawn anew could differ.
    """
    ordered = cut_lineage(df.repartitionByRange(key, *order).sortWithinPartitions(key, *order))
    rows = ordered.withColumns({"__range": F.spark_partition_id(), "__row": F.monotonically_increasing_id()})
    ends = rows.groupBy(key, "__range").agg(F.min_by(value, "__row").alias("__first"), F.max_by(value, "__row").alias("__last"))
    ranges = Window.partitionBy(key).orderBy("__range")  # one row for each range that holds the key
    before = ends.select(key, F.lead("__range").over(ranges).alias("__range"), F.col("__last").alias(value),
                         F.lit(-1).cast("long").alias("__row"))
    after = ends.select(key, F.lag("__range").over(ranges).alias("__range"), F.col("__first").alias(value),
                        F.lit(2**63 - 1).alias("__row"))
    guests = before.union(after).where("__range IS NOT NULL").withColumn("__guest", F.lit(True))
    within = Window.partitionBy(key, "__range").orderBy("__row")
    return rows.unionByName(guests, allowMissingColumns=True).withColumns(
        {"previous": F.lag(value).over(within), "next": F.lead(value).over(within)}).where(
        "__guest IS NULL").drop("__guest", "__range", "__row")


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows from 0 in the given order, without gaps, and add the numbers as a column.

    Every task orders one range of rows; a range starts at the number of rows in
    those before it, so no task sees them all.  Rows that are equal in ``order``
    stay in one range: end it with a column that tells them apart.  The ordered
    rows are written to the checkpoint folder, as ranges drawn anew could differ.
    """
    ordered = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order))
    part, row = F.spark_partition_id(), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    sizes = dict(ordered.groupBy(part.alias("part")).count().collect())  # one row for each range
    before, starts = 0, []
    for k in range(max(sizes, default=-1) + 1):
        starts.append(before)
        before += sizes.get(k, 0)
    return ordered.withColumn(name, row + F.get(F.lit(starts or [0]).cast("array<long>"), part))
