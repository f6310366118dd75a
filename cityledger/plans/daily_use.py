"""Distinct bikes and routes of any period, from exact bitmaps that are kept for each day.

A bitmap has one bit for each bike, or for each station at the far end of a route,
so the bitmaps of several days or deliveries merge into one without counting a
bike twice.  A delivery of rentals adds its own bitmaps as new files; those of
earlier rentals are neither read nor written again, also when some arrive late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityledger.plans.rentals import route_pair, start_date

# What the bits of a bitmap stand for: `other` is null for bikes, else the larger station id of the routes.
KEYS = ["kind", "other", "bucket"]


def daily_bitmaps(rentals: DataFrame) -> DataFrame:
    """The bikes and routes used on each date: date, kind (`bike`, `route`), other, bucket, bits.

    Rentals without a readable start time count nowhere; those without a bike or
    without both stations do not count for that kind.
    """
    larger, smaller = route_pair()
    uses = F.array(F.struct(F.lit("bike").alias("kind"), F.lit(None).cast("long").alias("other"), F.col("bike_id").cast("long").alias("id")),
                   F.struct(F.lit("route").alias("kind"), larger.cast("long").alias("other"), smaller.cast("long").alias("id")))
    rows = rentals.select(start_date(rentals).alias("date"), F.inline(uses)).where("date IS NOT NULL AND id IS NOT NULL")
    return rows.groupBy("date", "kind", "other", F.bitmap_bucket_number("id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits"))


def add_rentals(folder: str, rentals: DataFrame) -> None:
    """Add the bitmaps of a delivery of rentals to those in the folder."""
    daily_bitmaps(rentals).repartition("date").write.partitionBy("date").mode("append").parquet(folder)


def read_bitmaps(spark: SparkSession, folder: str) -> DataFrame:
    """The bitmaps of all deliveries; a date may have several of one kind."""
    return spark.read.schema("kind string, other long, bucket long, bits binary, date date").parquet(folder)


def distinct_use(bitmaps: DataFrame, period: Column) -> DataFrame:
    """Distinct bikes and routes for each value of ``period``, an expression over ``date`` such as its week."""
    merged = bitmaps.groupBy(period.alias("period"), *KEYS).agg(F.bitmap_or_agg("bits").alias("bits"))
    used = merged.select("period", "kind", F.bitmap_count("bits").alias("n"))
    return used.groupBy("period").agg(*(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(f"n_{kind}s")
                                        for kind in ("bike", "route")))


def distinct_use_between(bitmaps: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """One row with the distinct bikes and routes from ``first`` to ``last``, both included; none if there was no use."""
    days = F.col("date").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))
    return distinct_use(bitmaps.where(days), F.lit(1)).drop("period")
