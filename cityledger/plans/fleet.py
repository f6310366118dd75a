"""Growth of the bike fleet and its routes, kept current as rentals arrive.

Each update merges the new rentals into a small table: trips per date, and for
every bike and route the first date it was used on.  Rentals that came before
are not read again, and late ones correct earlier dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityledger.plans.rentals import route_pair, start_date

KEYS = ["kind", "a", "b", "day"]


def _facts(rentals: DataFrame) -> DataFrame:
    """Trips per date (kind 'trips') and the first date of each bike and route, from typed rentals."""
    larger, smaller = route_pair()
    none, nothing, date = F.lit(None).cast("date"), F.lit(None).cast("long"), F.col("date")

    def fact(kind: str, a, b, day):
        return F.struct(F.lit(kind).alias("kind"), a.cast("long").alias("a"), b.cast("long").alias("b"), day.alias("day"))

    facts = F.array(fact("trips", nothing, nothing, date), fact("bike", F.col("bike_id"), nothing, none),
                    fact("route", F.col("larger"), F.col("smaller"), none))
    rows = rentals.select(start_date(rentals).alias("date"), "bike_id", larger.alias("larger"), smaller.alias("smaller"))
    return rows.where("date IS NOT NULL").select("date", F.lit(1).cast("long").alias("n"), F.inline(facts)).where(
        "kind = 'trips' OR a IS NOT NULL")


def add_rentals(spark: SparkSession, folder: str, version: int, rentals: DataFrame) -> int:
    """Add typed rentals to the table in a folder and return its new version; version 0 is the empty table.

    Earlier versions stay readable, and a version that exists is never replaced.
    """
    facts = _facts(rentals)
    if version:
        facts = facts.unionByName(spark.read.parquet(f"{folder}/version={version}"))
    facts.groupBy(*KEYS).agg(F.min("date").alias("date"), F.sum("n").alias("n")).write.parquet(
        f"{folder}/version={version + 1}")
    return version + 1


def fleet_growth(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """Per date with a rental: trips, and bikes and routes that are new or were used up to then."""
    of_kind = {kind: F.col("kind") == kind for kind in ("trips", "bike", "route")}
    days = spark.read.parquet(f"{folder}/version={version}").groupBy("date").agg(
        F.sum(F.when(of_kind["trips"], F.col("n"))).alias("n_trips"), F.count_if(of_kind["bike"]).alias("new_bikes"),
        F.count_if(of_kind["route"]).alias("new_routes"))
    so_far = Window.orderBy("date")  # one row for each date
    return days.select("date", "n_trips", "new_bikes", F.sum("new_bikes").over(so_far).alias("bikes_to_date"),
                       "new_routes", F.sum("new_routes").over(so_far).alias("routes_to_date"))
