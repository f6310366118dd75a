"""Taxi demand and the ride-sharing impact estimate.

Trips use the current layout's column names; ``to_current_layout`` renames the
older multi-year layout.  A trip is long when its distance is above 20 miles,
short when at most 20; a null distance is neither.  Zone ids are matched to the
zone lookup by id, never by name, because names repeat across ids.

The impact estimate asks what offering grouped rides would earn.  Trips are
grouped per pickup zone and five-minute bucket; a share of them is assumed to
be offered a grouped ride.  Riders who accept save a discount off the cost
reduction; those who decline pay an extra charge:

    reduction = saving * mean(total_amount)      over all trips, any zone
    grouped   = trips * groupable * attempt_share
    accepted  = grouped * acceptance * (reduction - discount)
    rejected  = grouped * (1 - acceptance) * extra_charge
    total     = sum(accepted + rejected)         over groups in known zones
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityledger.functions.time import bucket_label, nearest_bucket
from cityledger.operators.ranking import top_k_per_group
from cityledger.sources.files import read_table, require_columns

PICKUP_TS = "tpep_pickup_datetime"
PICKUP_ZONE = "PULocationID"
DROPOFF_ZONE = "DOLocationID"
DISTANCE = "trip_distance"
PAYMENT = "payment_type"
AMOUNT = "total_amount"

LONG_TRIP_MILES = 20

# Payment type codes of the current layout: 1 card, 2 cash.
PAYMENT_CARD = 1
PAYMENT_CASH = 2

# Older layout column -> current layout column.
LEGACY_TO_CURRENT = {
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "pickup_taxizone_id": "PULocationID",
    "dropoff_taxizone_id": "DOLocationID",
}

# Share of trips that could be grouped, as used by the multi-year batch job.
GROUPABLE_SHARE = 289623 / 331893


@dataclass(frozen=True)
class ImpactParams:
    """Assumptions of the ride-sharing estimate."""
    attempt_share: float = 0.05   # share of trips offered a grouped ride
    acceptance: float = 0.3       # share of offers accepted
    discount: float = 5.0         # discount given to riders who accept
    extra_charge: float = 2.0     # charge paid by riders who decline
    saving: float = 0.6           # cost reduction as a share of the mean fare
    groupable: float = 1.0        # share of trips that can be grouped at all


def to_current_layout(trips: DataFrame) -> DataFrame:
    """Rename the older layout's columns to the current names (no-op otherwise)."""
    present = {k: v for k, v in LEGACY_TO_CURRENT.items() if k in trips.columns}
    return trips.withColumnsRenamed(present) if present else trips


def zone_names(zones: DataFrame) -> DataFrame:
    """Zone lookup as (zone_id, borough, zone)."""
    return zones.select(F.col("LocationID").alias("zone_id"),
                        F.col("Borough").alias("borough"), F.col("Zone").alias("zone"))


def _with_zone_names(df: DataFrame, zone_col: str, zones: DataFrame) -> DataFrame:
    z = zone_names(zones)
    return df.join(z, df[zone_col] == z["zone_id"], "inner").drop(z["zone_id"])


def length_class(distance: Column | str = DISTANCE, threshold: float = LONG_TRIP_MILES) -> Column:
    """'long' above the threshold, 'short' at or below it, null for a null distance."""
    d = F.col(distance) if isinstance(distance, str) else distance
    return F.when(d > threshold, F.lit("long")).when(d <= threshold, F.lit("short"))


def _both_sides(trips: DataFrame, **extra: Column) -> DataFrame:
    """One row per trip end: (side, zone_id, **extra), from a single scan."""
    sides = F.array(
        F.struct(F.lit("pickup").alias("side"), F.col(PICKUP_ZONE).alias("zone_id")),
        F.struct(F.lit("dropoff").alias("side"), F.col(DROPOFF_ZONE).alias("zone_id")),
    )
    return (trips.select(F.explode(sides).alias("s"), *[c.alias(n) for n, c in extra.items()])
            .select("s.*", *extra.keys()))


# ---------------------------------------------------------------- demand

def zone_popularity(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per known zone for each side (pickup, dropoff), with borough and name."""
    counts = (_both_sides(trips).groupBy("side", "zone_id")
              .agg(F.count(F.lit(1)).alias("total_trips")))
    return _with_zone_names(counts, "zone_id", zones).select(
        "side", F.col("zone_id").cast("int").alias("zone_id"), "borough", "zone", "total_trips")


def peak_hours(trips: DataFrame, ts: str = PICKUP_TS) -> DataFrame:
    """Trips per hour of day of the pickup time."""
    return (trips.groupBy(F.hour(ts).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("total_trips")))


def distance_profile(trips: DataFrame, threshold: int = LONG_TRIP_MILES) -> DataFrame:
    """One row: trip count, mean distance, sample standard deviation, threshold."""
    return trips.agg(F.count(F.lit(1)).alias("n_trips"),
                     F.avg(DISTANCE).alias("mean_distance"),
                     F.stddev_samp(DISTANCE).alias("sd_distance"),
                     F.lit(threshold).cast("int").alias("threshold"))


def peak_hours_by_length(trips: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Trips per pickup hour within each length class (long, short)."""
    return (trips.select(length_class(DISTANCE, threshold).alias("length"),
                         F.hour(PICKUP_TS).cast("int").alias("hour"))
            .filter(F.col("length").isNotNull())
            .groupBy("length", "hour").agg(F.count(F.lit(1)).alias("total_trips")))


def top_zones(trips: DataFrame, zones: DataFrame, k: int = 3,
              threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """The k busiest known zones per (side, length class), ties to the smaller id."""
    counts = (_both_sides(trips, length=length_class(DISTANCE, threshold))
              .filter(F.col("length").isNotNull())
              .groupBy("side", "length", "zone_id").agg(F.count(F.lit(1)).alias("total_trips")))
    known = _with_zone_names(counts, "zone_id", zones)
    ranked = top_k_per_group(known, ["side", "length"],
                             [F.col("total_trips").desc(), F.col("zone_id").asc()], k)
    return ranked.select("side", "length", "rank", F.col("zone_id").cast("int").alias("zone_id"),
                         "borough", "zone", "total_trips")


def payment_mix(trips: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Trips per payment type for all trips and within each length class."""
    lengths = F.array(F.lit("all"), length_class(DISTANCE, threshold))
    return (trips.select(F.explode(lengths).alias("length"), F.col(PAYMENT).alias("payment_type"))
            .filter(F.col("length").isNotNull())
            .groupBy("length", "payment_type").agg(F.count(F.lit(1)).alias("total_trips")))


def payment_trend(trips: DataFrame, grain: str = "day") -> DataFrame:
    """Trips per calendar period (default day) and payment type."""
    period = F.to_date(PICKUP_TS) if grain == "day" else F.to_date(F.date_trunc(grain, PICKUP_TS))
    return (trips.groupBy(period.alias(grain), F.col(PAYMENT).alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("total_trips")))


def card_cash_ratio(trips: DataFrame) -> DataFrame:
    """Card trips against cash trips per pickup day, to see how far card payment leads.

    One aggregate pass with map-side partial counts, so only one row per day
    and task reaches the shuffle.  The ratio is null on days without a cash
    trip.  Trips without a pickup time form the null day, as in
    ``payment_trend``.
    """
    p = F.col(PAYMENT)
    counts = (trips.groupBy(F.to_date(PICKUP_TS).alias("day"))
              .agg(F.count_if(p == PAYMENT_CARD).alias("card_trips"),
                   F.count_if(p == PAYMENT_CASH).alias("cash_trips")))
    return counts.select("day", "card_trips", "cash_trips",
                         F.when(F.col("cash_trips") > 0, F.col("card_trips") / F.col("cash_trips"))
                         .alias("card_cash_ratio"))


def zone_length_mix(trips: DataFrame, zones: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Short and long pickups per known zone and the long share."""
    d = F.col(DISTANCE)
    counts = (trips.groupBy(F.col(PICKUP_ZONE).alias("zone_id"))
              .agg(F.count_if(d <= threshold).alias("short_trips"),
                   F.count_if(d > threshold).alias("long_trips")))
    both = F.col("short_trips") + F.col("long_trips")
    return _with_zone_names(counts, "zone_id", zones).select(
        F.col("zone_id").cast("int").alias("zone_id"), "borough", "zone", "short_trips", "long_trips",
        F.when(both > 0, F.col("long_trips") / both).alias("long_share"))


def hourly_demand_change(trips: DataFrame) -> DataFrame:
    """Pickups per hour 0-23 against the hour before (hour 0 follows 23)."""
    spark = trips.sparkSession
    counts = peak_hours(trips)
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    full = (hours.join(F.broadcast(counts), "hour", "left")
            .select("hour", F.coalesce("total_trips", F.lit(0)).cast("long").alias("total_trips")))
    prev = full.select(((F.col("hour") + 1) % 24).alias("hour"), F.col("total_trips").alias("previous_trips"))
    return (full.join(F.broadcast(prev), "hour", "inner")
            .select("hour", "total_trips", "previous_trips",
                    F.when(F.col("previous_trips") != 0,
                           F.col("total_trips") / F.col("previous_trips") - 1).alias("change")))


# ---------------------------------------------------------------- ride sharing

def ride_groups(trips: DataFrame, zones: DataFrame, seconds: int = 300,
                groupable: float | None = None) -> DataFrame:
    """Trips and fare sum per pickup zone and nearest five-minute bucket, known zones only.

    With ``groupable`` the trip count is scaled by that share (a double).
    Grouping runs before the zone join, so the join sees one row per group.
    """
    grouped = (trips.select(F.col(PICKUP_ZONE).alias("pickup_zone"),
                            nearest_bucket(PICKUP_TS, seconds).alias("bucket"),
                            F.col(AMOUNT).alias("amount"))
               .groupBy("pickup_zone", "bucket")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total_amount")))
    trips_col = F.col("n") if groupable is None else F.col("n") * F.lit(float(groupable))
    return _with_zone_names(grouped, "pickup_zone", zones).select(
        F.col("pickup_zone").cast("int").alias("pickup_zone"),
        bucket_label("bucket", seconds).alias("bucket_label"), "borough", "zone",
        trips_col.alias("total_trips"), "total_amount")


def groupable_rides(legacy_trips: DataFrame, zones: DataFrame, seconds: int = 300,
                    groupable: float = GROUPABLE_SHARE) -> DataFrame:
    """Ride groups over the older layout with trip counts scaled by the groupable share."""
    return ride_groups(to_current_layout(legacy_trips), zones, seconds, groupable)


def mean_fare(trips: DataFrame) -> Column:
    """Mean total_amount over every trip as a scalar subquery (one-column scan, one-row result)."""
    return trips.agg(F.avg(AMOUNT)).scalar()


def cost_reduction(trips: DataFrame, saving: float = 0.6) -> DataFrame:
    """One row: mean trip total over all trips and the saving per grouped ride."""
    return (trips.agg(F.avg(AMOUNT).alias("mean_total_amount"))
            .select("mean_total_amount", (F.col("mean_total_amount") * saving).alias("cost_reduction")))


def _impact_columns(trips_col: Column, reduction: Column, p: ImpactParams) -> list[Column]:
    grouped = trips_col * F.lit(p.attempt_share)
    accepted = grouped * F.lit(p.acceptance) * (reduction - F.lit(p.discount))
    rejected = grouped * F.lit(1 - p.acceptance) * F.lit(p.extra_charge)
    return [grouped.alias("grouped_rides"), accepted.alias("accepted_impact"),
            rejected.alias("rejected_impact"), (accepted + rejected).alias("total_impact")]


def impact_by_group(trips: DataFrame, zones: DataFrame, params: ImpactParams = ImpactParams(),
                    seconds: int = 300) -> DataFrame:
    """Per pickup zone and bucket: trips, fares, grouped rides and the impact of grouping."""
    groups = ride_groups(trips, zones, seconds)
    trips_col = F.col("total_trips").cast("double") * F.lit(params.groupable)
    # The mean is projected once so its subquery is planned once.
    with_reduction = groups.select("*", (mean_fare(trips) * F.lit(params.saving)).alias("__reduction"))
    return with_reduction.select("pickup_zone", "bucket_label", "borough", "zone",
                                 trips_col.alias("total_trips"), "total_amount",
                                 *_impact_columns(trips_col, F.col("__reduction"), params))


def total_impact(trips: DataFrame, zones: DataFrame, params: ImpactParams = ImpactParams()) -> DataFrame:
    """One row: the estimated income change summed over all groups in known zones.

    The total is linear in the trip count, so it equals the sum of
    ``impact_by_group`` without building the buckets: one scan counts trips per
    pickup zone (map-side partial counts, so a hot zone costs nothing extra)
    and sums amounts for the mean; the per-zone result is tiny and is matched
    against the zone ids by broadcast.  Null when no trip has a known zone.
    """
    per_zone = (trips.groupBy(F.col(PICKUP_ZONE).alias("zone_id"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum(AMOUNT).alias("s"),
                     F.count(AMOUNT).alias("c")))
    known = zones.select(F.col("LocationID").alias("known_id")).distinct()
    flagged = per_zone.join(known, per_zone["zone_id"] == known["known_id"], "left")
    summary = flagged.agg(
        F.sum(F.when(F.col("known_id").isNotNull(), F.col("n"))).alias("matched"),
        (F.sum("s") / F.sum("c")).alias("mean"))
    trips_col = F.col("matched").cast("double") * F.lit(params.groupable)
    total = _impact_columns(trips_col, F.col("mean") * F.lit(params.saving), params)[-1]
    return summary.select(F.when(F.col("matched") > 0, total).alias("total"))


def taxi_app_report(trips: DataFrame, zones: DataFrame, params: ImpactParams = ImpactParams()) -> DataFrame:
    """Answers of the interactive taxi application as (question, answer) text rows.

    Covers all pickup and drop-off zones, peak hours, the distance profile, then
    peak hours, busiest zones and payment for long and for short trips, payment
    over time and the ride-sharing estimate.  Each answer is a small aggregate,
    rendered as text.
    """
    def rows(question: str, df: DataFrame, cols: list[str]) -> DataFrame:
        text = F.concat_ws(", ", *[F.concat(F.lit(c + "="), F.coalesce(F.col(c).cast("string"), F.lit("null")))
                                    for c in cols])
        return df.select(F.lit(question).alias("question"), text.alias("answer"))

    popular, top = zone_popularity(trips, zones), top_zones(trips, zones, k=3)
    hours, payments = peak_hours_by_length(trips), payment_mix(trips)
    parts = [
        *(rows(f"{side} zones", popular.filter(F.col("side") == side), ["zone_id", "borough", "zone", "total_trips"])
          for side in ("pickup", "dropoff")),
        rows("peak hours", peak_hours(trips), ["hour", "total_trips"]),
        rows("trip distance", distance_profile(trips), ["n_trips", "mean_distance", "sd_distance", "threshold"]),
        *(part for length in ("long", "short") for part in (
            rows(f"peak hours of {length} trips", hours.filter(F.col("length") == length), ["hour", "total_trips"]),
            rows(f"busiest zones of {length} trips", top.filter(F.col("length") == length),
                 ["side", "rank", "zone_id", "zone", "total_trips"]),
            rows(f"payment mix of {length} trips", payments.filter(F.col("length") == length),
                 ["payment_type", "total_trips"]))),
        rows("payment over time", payment_trend(trips), payment_trend(trips).columns),
        rows("cost reduction per grouped ride", cost_reduction(trips, params.saving),
             ["mean_total_amount", "cost_reduction"]),
        rows("ride-sharing total impact", total_impact(trips, zones, params), ["total"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- batch job

TRIP_COLUMNS = (PICKUP_TS, PICKUP_ZONE, AMOUNT)


def impact_job(spark: SparkSession, trips_path: str, zones_path: str, output_dir: str,
               params: ImpactParams = ImpactParams(groupable=GROUPABLE_SHARE)) -> DataFrame:
    """Batch job: trips Parquet (either layout) + zone CSV -> one-row total impact CSV.

    Reads the trips with their stored schema, renames the older layout, checks
    the needed columns, reads the zones CSV with a header and inferred types,
    and writes the total with a header, replacing ``output_dir``.  Returns
    (layout, total) read back from the written file.
    """
    for name, value in (("trips path", trips_path), ("zones path", zones_path), ("output folder", output_dir)):
        if not value:
            raise ValueError(f"impact job needs a {name}")
    raw = spark.read.parquet(trips_path)
    layout = "legacy" if "pickup_datetime" in raw.columns else "current"
    trips = require_columns(to_current_layout(raw), TRIP_COLUMNS, "trips")
    zones = require_columns(spark.read.option("header", True).option("inferSchema", True).csv(zones_path),
                            ("LocationID", "Borough", "Zone"), "zones")
    total = total_impact(trips.select(*TRIP_COLUMNS), zones, params)
    # A visible null: the reader would skip the empty line that a single null column leaves.
    total.coalesce(1).write.mode("overwrite").option("header", True).option("nullValue", "null").csv(output_dir)
    written = spark.read.option("header", True).option("nullValue", "null").schema("total double").csv(output_dir)
    return written.select(F.lit(layout).alias("layout"), "total")


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m cityledger.plans.taxi TRIPS ZONES_CSV OUTPUT``."""
    import sys
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        print("usage: python -m cityledger.plans.taxi TRIPS_PARQUET ZONES_CSV OUTPUT_DIR", file=sys.stderr)
        return 2
    from cityledger.session import build_session
    spark = build_session()
    impact_job(spark, *args).show(truncate=False)
    return 0


# ---------------------------------------------------------------- runners

def _tz(spark, d):
    return read_table(spark, d, "taxi_trips"), read_table(spark, d, "taxi_zones")


def run_total_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the estimated income change summed over all groups in known zones. Reads taxi_trips and
    taxi_zones from ``tables_dir``.
    """
    return total_impact(*_tz(spark, tables_dir))


def run_impact_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone and bucket: trips, fares, grouped rides and the impact of grouping. Reads taxi_trips
    and taxi_zones from ``tables_dir``.
    """
    return impact_by_group(*_tz(spark, tables_dir))


def run_ride_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and fare sum per pickup zone and nearest five-minute bucket, known zones only. Reads taxi_trips
    and taxi_zones from ``tables_dir``.
    """
    return ride_groups(*_tz(spark, tables_dir))


def run_groupable_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older-layout ride groups with trip counts scaled by the groupable share. Reads legacy_trips and
    taxi_zones from ``tables_dir``.
    """
    return groupable_rides(read_table(spark, tables_dir, "legacy_trips"), read_table(spark, tables_dir, "taxi_zones"))


def run_cost_reduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: mean trip total over all trips and the saving per grouped ride. Reads taxi_trips from
    ``tables_dir``.
    """
    return cost_reduction(read_table(spark, tables_dir, "taxi_trips"))


def run_zone_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per known zone for each side (pickup, dropoff), with borough and name. Reads taxi_trips and
    taxi_zones from ``tables_dir``.
    """
    return zone_popularity(*_tz(spark, tables_dir))


def run_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per hour of day of the pickup time. Reads taxi_trips from ``tables_dir``."""
    return peak_hours(read_table(spark, tables_dir, "taxi_trips"))


def run_distance_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: trip count, mean distance, sample standard deviation, threshold. Reads taxi_trips from
    ``tables_dir``.
    """
    return distance_profile(read_table(spark, tables_dir, "taxi_trips"))


def run_peak_hours_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup hour within each length class (long, short). Reads taxi_trips from ``tables_dir``."""
    return peak_hours_by_length(read_table(spark, tables_dir, "taxi_trips"))


def run_top_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three busiest known zones per side and length class. Reads taxi_trips and taxi_zones from
    ``tables_dir``.
    """
    return top_zones(*_tz(spark, tables_dir))


def run_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per payment type for all trips and within each length class. Reads taxi_trips from
    ``tables_dir``.
    """
    return payment_mix(read_table(spark, tables_dir, "taxi_trips"))


def run_payment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per calendar period (default day) and payment type. Reads taxi_trips from ``tables_dir``."""
    return payment_trend(read_table(spark, tables_dir, "taxi_trips"))


def run_card_cash_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card trips, cash trips and their ratio per pickup day. Reads taxi_trips from ``tables_dir``."""
    return card_cash_ratio(read_table(spark, tables_dir, "taxi_trips"))


def run_zone_length_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short and long pickups per known zone and the long share. Reads taxi_trips and taxi_zones from
    ``tables_dir``.
    """
    return zone_length_mix(*_tz(spark, tables_dir))


def run_hourly_demand_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per hour 0-23 against the hour before (hour 0 follows 23). Reads taxi_trips from
    ``tables_dir``.
    """
    return hourly_demand_change(read_table(spark, tables_dir, "taxi_trips"))


def run_taxi_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers of the interactive taxi application as (question, answer) text rows. Reads taxi_trips and
    taxi_zones from ``tables_dir``.
    """
    return taxi_app_report(*_tz(spark, tables_dir))


# ---------------------------------------------------------------- SQL statement
# The same results in plain SQL (DuckDB dialect) over views named like the tables.

_BUCKET_SQL = "floor((floor(epoch({ts})) * 2 + 300) / 600)"
_LABEL_SQL = "strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST({b} AS BIGINT) * 300), '%Y-%m-%d %H:%M:%S')"

TOTAL_IMPACT_SQL = """
WITH m AS (SELECT avg(total_amount) AS mean FROM taxi_trips),
     n AS (SELECT count(*) AS n FROM taxi_trips
           WHERE PULocationID IN (SELECT LocationID FROM taxi_zones))
SELECT CASE WHEN n.n = 0 THEN NULL
            ELSE CAST(n.n AS DOUBLE) * 0.05 * (0.3 * (0.6 * m.mean - 5) + 0.7 * 2) END AS total
FROM m, n
"""

RIDE_GROUPS_SQL = """
WITH g AS (
  SELECT PULocationID AS pickup_zone, """ + _BUCKET_SQL.format(ts="tpep_pickup_datetime") + """ AS bucket,
         count(*) AS total_trips, sum(total_amount) AS total_amount
  FROM taxi_trips GROUP BY 1, 2)
SELECT CAST(g.pickup_zone AS INTEGER) AS pickup_zone, """ + _LABEL_SQL.format(b="g.bucket") + """ AS bucket_label,
       z.Borough AS borough, z.Zone AS zone, g.total_trips, g.total_amount
FROM g JOIN taxi_zones z ON g.pickup_zone = z.LocationID
"""

IMPACT_BY_GROUP_SQL = """
WITH g AS (
  SELECT PULocationID AS pickup_zone, """ + _BUCKET_SQL.format(ts="tpep_pickup_datetime") + """ AS bucket,
         CAST(count(*) AS DOUBLE) AS total_trips, sum(total_amount) AS total_amount
  FROM taxi_trips GROUP BY 1, 2),
r AS (SELECT 0.6 * avg(total_amount) AS reduction FROM taxi_trips)
SELECT CAST(g.pickup_zone AS INTEGER) AS pickup_zone, """ + _LABEL_SQL.format(b="g.bucket") + """ AS bucket_label,
       z.Borough AS borough, z.Zone AS zone, g.total_trips, g.total_amount,
       g.total_trips * 0.05 AS grouped_rides,
       g.total_trips * 0.05 * 0.3 * (r.reduction - 5) AS accepted_impact,
       g.total_trips * 0.05 * 0.7 * 2 AS rejected_impact,
       g.total_trips * 0.05 * 0.3 * (r.reduction - 5) + g.total_trips * 0.05 * 0.7 * 2 AS total_impact
FROM g JOIN taxi_zones z ON g.pickup_zone = z.LocationID CROSS JOIN r
"""

GROUPABLE_RIDES_SQL = """
WITH g AS (
  SELECT pickup_taxizone_id AS pickup_zone, """ + _BUCKET_SQL.format(ts="pickup_datetime") + """ AS bucket,
         count(*) AS n, sum(total_amount) AS total_amount
  FROM legacy_trips WHERE pickup_taxizone_id IS NOT NULL GROUP BY 1, 2)
SELECT CAST(g.pickup_zone AS INTEGER) AS pickup_zone, """ + _LABEL_SQL.format(b="g.bucket") + """ AS bucket_label,
       z.Borough AS borough, z.Zone AS zone, g.n * 289623.0 / 331893.0 AS total_trips, g.total_amount
FROM g JOIN taxi_zones z ON g.pickup_zone = z.LocationID
"""

COST_REDUCTION_SQL = """
SELECT avg(total_amount) AS mean_total_amount, 0.6 * avg(total_amount) AS cost_reduction FROM taxi_trips
"""

ZONE_POPULARITY_SQL = """
WITH s AS (SELECT 'pickup' AS side, PULocationID AS zone_id FROM taxi_trips
           UNION ALL SELECT 'dropoff', DOLocationID FROM taxi_trips),
c AS (SELECT side, zone_id, count(*) AS total_trips FROM s GROUP BY 1, 2)
SELECT c.side, CAST(c.zone_id AS INTEGER) AS zone_id, z.Borough AS borough, z.Zone AS zone, c.total_trips
FROM c JOIN taxi_zones z ON c.zone_id = z.LocationID
"""

PEAK_HOURS_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS total_trips FROM taxi_trips GROUP BY 1
"""

DISTANCE_PROFILE_SQL = """
SELECT count(*) AS n_trips, avg(trip_distance) AS mean_distance, stddev_samp(trip_distance) AS sd_distance,
       20 AS threshold
FROM taxi_trips
"""

PEAK_HOURS_BY_LENGTH_SQL = """
SELECT CASE WHEN trip_distance > 20 THEN 'long' ELSE 'short' END AS length,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS total_trips
FROM taxi_trips WHERE trip_distance IS NOT NULL GROUP BY 1, 2
"""

TOP_ZONES_SQL = """
WITH s AS (SELECT 'pickup' AS side, PULocationID AS zone_id, trip_distance FROM taxi_trips
           UNION ALL SELECT 'dropoff', DOLocationID, trip_distance FROM taxi_trips),
c AS (SELECT side, CASE WHEN trip_distance > 20 THEN 'long' ELSE 'short' END AS length, zone_id,
             count(*) AS total_trips
      FROM s WHERE trip_distance IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT c.*, z.Borough AS borough, z.Zone AS zone,
             row_number() OVER (PARTITION BY side, length ORDER BY total_trips DESC, zone_id) AS rank
      FROM c JOIN taxi_zones z ON c.zone_id = z.LocationID)
SELECT side, length, CAST(rank AS INTEGER) AS rank, CAST(zone_id AS INTEGER) AS zone_id, borough, zone, total_trips
FROM k WHERE rank <= 3
"""

PAYMENT_MIX_SQL = """
WITH l AS (SELECT 'all' AS length, payment_type FROM taxi_trips
           UNION ALL
           SELECT CASE WHEN trip_distance > 20 THEN 'long' ELSE 'short' END, payment_type
           FROM taxi_trips WHERE trip_distance IS NOT NULL)
SELECT length, payment_type, count(*) AS total_trips FROM l GROUP BY 1, 2
"""

PAYMENT_TREND_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, payment_type, count(*) AS total_trips FROM taxi_trips GROUP BY 1, 2
"""

CARD_CASH_RATIO_SQL = """
WITH c AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS day,
                  count(*) FILTER (WHERE payment_type = 1) AS card_trips,
                  count(*) FILTER (WHERE payment_type = 2) AS cash_trips
           FROM taxi_trips GROUP BY 1)
SELECT day, card_trips, cash_trips, CASE WHEN cash_trips > 0 THEN card_trips / cash_trips END AS card_cash_ratio
FROM c
"""

ZONE_LENGTH_MIX_SQL = """
WITH c AS (SELECT PULocationID AS zone_id, count(*) FILTER (WHERE trip_distance <= 20) AS short_trips,
                  count(*) FILTER (WHERE trip_distance > 20) AS long_trips
           FROM taxi_trips GROUP BY 1)
SELECT CAST(c.zone_id AS INTEGER) AS zone_id, z.Borough AS borough, z.Zone AS zone, c.short_trips, c.long_trips,
       CASE WHEN c.short_trips + c.long_trips > 0
            THEN c.long_trips / (c.short_trips + c.long_trips) END AS long_share
FROM c JOIN taxi_zones z ON c.zone_id = z.LocationID
"""

HOURLY_DEMAND_CHANGE_SQL = """
WITH h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
c AS (SELECT hour(tpep_pickup_datetime) AS hour, count(*) AS n FROM taxi_trips GROUP BY 1),
f AS (SELECT h.hour, coalesce(c.n, 0) AS total_trips FROM h LEFT JOIN c ON h.hour = c.hour)
SELECT f.hour, f.total_trips, p.total_trips AS previous_trips,
       CASE WHEN p.total_trips <> 0 THEN f.total_trips / p.total_trips - 1 END AS change
FROM f JOIN f p ON p.hour = (f.hour + 23) % 24
"""


if __name__ == "__main__":
    raise SystemExit(main())
