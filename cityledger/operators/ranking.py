"""Top-k and extrema with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityledger.session import stored

BUCKETS = 1000


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their 1-based rank.

    ``order`` must end in a unique tie-breaker for the result to be stable.
    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge (no full sort); the rank is numbered over those at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` within each group of ``keys``, with rank.

    Meant for pre-aggregated input, where each group is already small.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= k))


def arg_extrema(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys with the largest and the smallest value, ties to the smaller key.

    One global aggregate with partial aggregation; returns rows
    (extreme 'most' | 'least', key, value), none on empty input.
    """
    most = F.max_by(F.struct(F.col(value).alias("v"), F.col(key).alias("k")),
                    F.struct(F.col(value), -F.col(key)))
    least = F.min_by(F.struct(F.col(value).alias("v"), F.col(key).alias("k")),
                     F.struct(F.col(value), F.col(key)))
    one = df.filter(F.col(key).isNotNull() & F.col(value).isNotNull()).agg(
        most.alias("most"), least.alias("least"))
    return (one.select(F.explode(F.array(
        F.struct(F.lit("most").alias("extreme"), F.col("most.k").alias(key), F.col("most.v").alias(value)),
        F.struct(F.lit("least").alias("extreme"), F.col("least.k").alias(key), F.col("least.v").alias(value)),
    )).alias("e")).select("e.*").filter(F.col(key).isNotNull()))


def median_by(df: DataFrame, key: str, value: str, most_values: int = 1_000_000) -> DataFrame:
    """The exact median of a number for each key, the mean of the two middle values if there are two.

    Returns (key, median); nulls are left out, and a key without values has a
    null median.  Keys with up to most_values distinct values are solved in one
    aggregate, which keeps a key's values in one task.  For larger keys the middle
    is searched with histograms instead, see ``_middle_values``.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("__n"))
    large = counts.groupBy(key).agg(F.count("*").alias("__distinct")).where(F.col("__distinct") > most_values)
    large = large.select(F.col(key).alias("__key"))
    if not large.take(1):
        return df.groupBy(key).agg(F.percentile(value, 0.5).alias("median"))
    large = stored(large, "large-keys")
    is_large = F.col(key).eqNullSafe(F.col("__key"))
    small = df.join(large, is_large, "left_anti").groupBy(key).agg(F.percentile(value, 0.5).alias("median"))
    return small.union(_middle_values(stored(counts.join(large, is_large, "left_semi"), "value-counts"), key, value))


def _middle_values(counts: DataFrame, key: str, value: str) -> DataFrame:
    """The median of each key from the number of times (__n) that each of its values occurs.

    Every round counts the values of the current range in equal buckets and goes
    on with the bucket that holds the middle rank, from its smallest to its
    largest value, until that is a single one.  Only bucket counts are brought
    together, at most BUCKETS for each key and rank.
    """
    total = F.sum("__n")
    ranges = counts.groupBy(F.col(key).alias("__key")).agg(
        F.min(value).alias("low"), F.max(value).alias("high"), F.array(F.floor((total - 1) / 2), F.floor(total / 2)).alias("ranks"))
    ranges = stored(ranges.select("__key", "low", "high", F.posexplode("ranks").alias("side", "rank")), "median-ranges")
    while ranges.where("low < high").take(1):
        inside = F.col(key).eqNullSafe(F.col("__key")) & F.col(value).between(F.col("low"), F.col("high"))
        bucket = F.least(F.floor((F.col(value) - F.col("low")) / (F.col("high") - F.col("low")) * BUCKETS), F.lit(BUCKETS - 1))
        histogram = counts.join(ranges.where("low < high"), inside).groupBy(
            "__key", "side", "rank", bucket.alias("bucket")).agg(
            F.min(value).alias("low"), F.max(value).alias("high"), F.sum("__n").alias("n"))
        up_to = F.sum("n").over(Window.partitionBy("__key", "side").orderBy("bucket"))
        narrowed = histogram.withColumn("before", up_to - F.col("n")).where(
            (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("n")))
        ranges = stored(narrowed.select("__key", "low", "high", "side", (F.col("rank") - F.col("before")).alias("rank")).union(
            ranges.where("low = high").select("__key", "low", "high", "side", "rank")), "median-ranges")
    return ranges.groupBy(F.col("__key").alias(key)).agg(F.avg("low").alias("median"))
