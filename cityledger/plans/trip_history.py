"""One history of taxi trips over both layouts, and what it says about years, boroughs and shared rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityledger.functions.time import nearest_bucket
from cityledger.plans.taxi import DISTANCE, DROPOFF_ZONE, GROUPABLE_SHARE, LONG_TRIP_MILES, PICKUP_TS, PICKUP_ZONE
from cityledger.session import shared_dir
from cityledger.sources.files import read_table, require_columns, write_parquet

# History column -> column of the older and of the current layout.
HISTORY_COLUMNS = {
    "vendor": ("vendor_id", "VendorID"),
    "pickup_time": ("pickup_datetime", "tpep_pickup_datetime"),
    "dropoff_time": ("dropoff_datetime", "tpep_dropoff_datetime"),
    "passenger_count": ("passenger_count", "passenger_count"),
    "trip_distance": ("trip_distance", "trip_distance"),
    "pickup_zone": ("pickup_taxizone_id", "PULocationID"),
    "dropoff_zone": ("dropoff_taxizone_id", "DOLocationID"),
    "payment_type": ("payment_type", "payment_type"),
    "fare_amount": ("fare_amount", "fare_amount"),
    "tip_amount": ("tip_amount", "tip_amount"),
    "tolls_amount": ("tolls_amount", "tolls_amount"),
    "total_amount": ("total_amount", "total_amount"),
}
HISTORY_TYPES = {"vendor": "string", "pickup_time": "timestamp_ntz", "dropoff_time": "timestamp_ntz",
                 "passenger_count": "int", "pickup_zone": "int", "dropoff_zone": "int", "payment_type": "int"}
# Spellings of the older layout -> payment codes of the current one; any other text is 5, unknown.
PAYMENT_CODES = {"CRD": 1, "CREDIT": 1, "CSH": 2, "CASH": 2, "NO CHARGE": 3, "DISPUTE": 4}


def _payment_code(text: Column) -> Column:
    word, code = F.upper(F.trim(text)), F.lit(5)
    for spelling, number in PAYMENT_CODES.items():
        code = F.when(word == spelling, number).otherwise(code)
    return F.when(text.isNotNull(), code)


def trip_history(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """All trips of both layouts under common names and payment codes; no row is dropped or changed otherwise."""
    parts = []
    for side, (layout, trips) in enumerate((("legacy", legacy), ("current", current))):
        names = {new: old[side] for new, old in HISTORY_COLUMNS.items()}
        require_columns(trips, tuple(names.values()), f"{layout} trips")
        values = {new: F.col(old) for new, old in names.items()}
        if layout == "legacy":
            values["payment_type"] = _payment_code(values["payment_type"])
        parts.append(trips.select(F.lit(layout).alias("layout"), *(
            value.cast(HISTORY_TYPES.get(new, "double")).alias(new) for new, value in values.items())))
    return parts[0].unionByName(parts[1])


def yearly_taxi_report(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Per calendar year: trips, days, payment shares, mean total, and the ride-sharing estimate per year and day."""
    known = zones.select(F.col("LocationID").alias("known_id")).distinct()
    days = (history.groupBy(F.to_date("pickup_time").alias("date"), "pickup_zone")
            .agg(F.count("*").alias("trips"), F.count_if(F.col("payment_type") == 1).alias("card"),
                 F.count_if(F.col("payment_type") == 2).alias("cash"), F.sum("total_amount").alias("amount"),
                 F.count("total_amount").alias("amounts"))
            .join(known, F.col("pickup_zone") == F.col("known_id"), "left"))
    years = days.groupBy(F.year("date").alias("year")).agg(
        F.sum("trips").alias("trips"), F.count_distinct("date").alias("days"), F.sum("card").alias("card"),
        F.sum("cash").alias("cash"), F.try_divide(F.sum("amount"), F.sum("amounts")).alias("mean_total"),
        F.sum(F.when(F.col("known_id").isNotNull(), F.col("trips"))).alias("known"))
    per_trip = 0.05 * (0.3 * (0.6 * F.col("mean_total") - 5) + 0.7 * 2)
    impact = F.col("known") * GROUPABLE_SHARE * per_trip
    return years.select("year", "trips", "days", (F.col("card") / F.col("trips")).alias("card_share"),
                        (F.col("cash") / F.col("trips")).alias("cash_share"), "mean_total", impact.alias("impact"),
                        (impact / F.col("days")).alias("impact_per_day"))


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Short and long trips between boroughs, and the long ones that touch an airport.

    Trips are counted per pair of zones first, so only those counts are joined.
    """
    long_trip = F.col(DISTANCE) > LONG_TRIP_MILES
    pairs = trips.groupBy(PICKUP_ZONE, DROPOFF_ZONE).agg(
        F.count_if(~long_trip).alias("short"), F.count_if(long_trip).alias("long"))
    for side, zone in (("pickup", PICKUP_ZONE), ("dropoff", DROPOFF_ZONE)):
        ends = zones.select(F.col("LocationID").alias(f"{side}_id"), F.col("Borough").alias(f"{side}_borough"),
                            F.coalesce(F.col("service_zone") == "Airports", F.lit(False)).alias(f"{side}_airport"))
        pairs = pairs.join(ends, F.col(zone) == F.col(f"{side}_id"))
    airport = F.col("pickup_airport") | F.col("dropoff_airport")
    return pairs.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("short").alias("short_trips"), F.sum("long").alias("long_trips"),
        F.sum(F.when(airport, F.col("long")).otherwise(0)).alias("long_airport_trips"))


def shareable_trips(trips: DataFrame, zones: DataFrame, seconds: int = 300) -> DataFrame:
    """Per known pickup zone, the short trips that start close in time to another, and those also going the same way.

    Repeated rows are one trip.
    """
    short = trips.filter(F.col(DISTANCE) <= LONG_TRIP_MILES).distinct()
    same_way = short.groupBy(PICKUP_ZONE, nearest_bucket(PICKUP_TS, seconds).alias("bucket"), DROPOFF_ZONE).agg(
        F.count("*").alias("n"))

    def in_company(column: str) -> Column:
        return F.sum(F.when(F.col(column) > 1, F.col(column)).otherwise(0))

    together = same_way.groupBy(PICKUP_ZONE, "bucket").agg(F.sum("n").alias("n"), in_company("n").alias("same_way"))
    per_zone = together.groupBy(PICKUP_ZONE).agg(
        F.sum("n").alias("short_trips"), in_company("n").alias("close_trips"), F.sum("same_way").alias("same_way_trips"))
    return per_zone.join(zones, F.col(PICKUP_ZONE) == F.col("LocationID")).select(
        F.col(PICKUP_ZONE).alias("pickup_zone"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone"),
        "short_trips", "close_trips", "same_way_trips", (F.col("close_trips") / F.col("short_trips")).alias("close_share"))


def run_trip_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trip history of legacy_trips and taxi_trips as a table and return it."""
    path = shared_dir(spark, "trip-history")
    write_parquet(trip_history(read_table(spark, tables_dir, "legacy_trips"), read_table(spark, tables_dir, "taxi_trips")), path)
    return spark.read.parquet(path)


def run_yearly_taxi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly report over legacy_trips and taxi_trips."""
    history = trip_history(read_table(spark, tables_dir, "legacy_trips"), read_table(spark, tables_dir, "taxi_trips"))
    return yearly_taxi_report(history, read_table(spark, tables_dir, "taxi_zones"))


def run_borough_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between boroughs. Reads taxi_trips and taxi_zones."""
    return borough_flows(read_table(spark, tables_dir, "taxi_trips"), read_table(spark, tables_dir, "taxi_zones"))


def run_shareable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short trips that could share a ride. Reads taxi_trips and taxi_zones."""
    return shareable_trips(read_table(spark, tables_dir, "taxi_trips"), read_table(spark, tables_dir, "taxi_zones"))


BOROUGH_FLOWS_SQL = """
SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough,
       count(*) FILTER (trip_distance <= 20) AS short_trips, count(*) FILTER (trip_distance > 20) AS long_trips,
       count(*) FILTER (trip_distance > 20 AND (p.service_zone = 'Airports' OR d.service_zone = 'Airports')) AS long_airport_trips
FROM taxi_trips JOIN taxi_zones p ON PULocationID = p.LocationID JOIN taxi_zones d ON DOLocationID = d.LocationID
GROUP BY ALL
"""

SHAREABLE_TRIPS_SQL = """
WITH short AS (SELECT *, CAST(floor(epoch(tpep_pickup_datetime) / 300 + 0.5) AS BIGINT) AS bucket
               FROM (SELECT DISTINCT * FROM taxi_trips) WHERE trip_distance <= 20),
company AS (SELECT PULocationID, count(*) OVER (PARTITION BY PULocationID, bucket) AS near,
                   count(*) OVER (PARTITION BY PULocationID, bucket, DOLocationID) AS same FROM short)
SELECT PULocationID AS pickup_zone, any_value(Borough) AS borough, any_value(Zone) AS zone, count(*) AS short_trips,
       count(*) FILTER (near > 1) AS close_trips, count(*) FILTER (same > 1) AS same_way_trips,
       count(*) FILTER (near > 1) / count(*) AS close_share
FROM company JOIN taxi_zones ON PULocationID = LocationID GROUP BY PULocationID
"""

YEARLY_TAXI_REPORT_SQL = """
WITH trips AS (
  SELECT pickup_datetime AS t, pickup_taxizone_id AS zone, total_amount,
         upper(trim(payment_type, ' ')) IN ('CRD', 'CREDIT') AS card, upper(trim(payment_type, ' ')) IN ('CSH', 'CASH') AS cash
  FROM legacy_trips
  UNION ALL
  SELECT tpep_pickup_datetime, PULocationID, total_amount, payment_type = 1, payment_type = 2 FROM taxi_trips),
years AS (
  SELECT CAST(year(t) AS INT) AS year, count(*) AS trips, count(DISTINCT CAST(t AS DATE)) AS days,
         count(*) FILTER (card) / count(*) AS card_share, count(*) FILTER (cash) / count(*) AS cash_share,
         avg(total_amount) AS mean_total,
         nullif(count(*) FILTER (zone IN (SELECT LocationID FROM taxi_zones)), 0)
         * (289623.0::DOUBLE / 331893) * 0.05 * (0.3 * (0.6 * avg(total_amount) - 5) + 0.7 * 2) AS impact
  FROM trips GROUP BY 1)
SELECT *, impact / days AS impact_per_day FROM years
"""
