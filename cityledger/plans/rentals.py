"""Bike-share usage: ingestion, data quality, fleet and station figures, daily series.

Rental times arrive as text 'yyyy-MM-dd HH:mm:ss.SSSS'.  Every analysis reads
them as zone-less wall-clock times; rows whose start time is missing or
unreadable drop out of the time-based figures.  Each rental is booked wholly
to the date it started.  A route is the unordered pair of its two station ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cityledger.functions.numeric import truncating_mean
from cityledger.functions.time import RENTAL_TIME_FORMAT, iso_weekday, parse_wallclock
from cityledger.operators.ranking import arg_extrema, top_k
from cityledger.session import shared_dir
from cityledger.sources.files import read_table, require_columns, table_path, write_parquet
from cityledger.sources.quoted_csv import read_quoted_csv

# The 15 columns of a rental export, in order, with their types.
RENTAL_SCHEMA = ("duration_sec int, start_time string, end_time string, start_station_id int, "
                 "start_station_name string, start_station_latitude float, start_station_longitude float, "
                 "end_station_id int, end_station_name string, end_station_latitude float, "
                 "end_station_longitude float, bike_id bigint, user_type string, member_birth_year int, "
                 "member_gender string")
RENTAL_COLUMNS = [part.strip().split(" ")[0] for part in RENTAL_SCHEMA.split(",")]


def _time(df: DataFrame, name: str) -> Column:
    """A rental time as a zone-less timestamp, parsing it when it is still text."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_wallclock(F.col(name), RENTAL_TIME_FORMAT)
    return F.col(name)


def start_date(df: DataFrame) -> Column:
    """Calendar date of a rental's start time (null when the time is missing or unreadable)."""
    return F.to_date(_time(df, "start_time"))


def route_pair(start: str = "start_station_id", end: str = "end_station_id") -> tuple[Column, Column]:
    """(larger id, smaller id) of a route; both null unless both ends are known."""
    s, e = F.col(start), F.col(end)
    known = s.isNotNull() & e.isNotNull()
    return F.when(known, F.greatest(s, e)), F.when(known, F.least(s, e))


# ---------------------------------------------------------------- ingestion

def parse_rentals(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rentals into (typed, quarantine).

    typed: rows whose start and end times both parse, times as zone-less
    timestamps, other columns unchanged.  quarantine: the other rows as given.
    Both come from one lazy plan over the same input.
    """
    require_columns(raw, RENTAL_COLUMNS, "rentals")
    start, end = _time(raw, "start_time"), _time(raw, "end_time")
    marked = raw.select(*RENTAL_COLUMNS, start.alias("__start"), end.alias("__end"))
    ok = F.col("__start").isNotNull() & F.col("__end").isNotNull()
    typed = marked.filter(ok).select(
        *[F.col("__start").alias(c) if c == "start_time" else F.col("__end").alias(c) if c == "end_time"
          else F.col(c) for c in RENTAL_COLUMNS])
    quarantine = marked.filter(~ok).select(*RENTAL_COLUMNS)
    return typed, quarantine


def load_rentals(raw: DataFrame) -> DataFrame:
    """Typed rentals: rows with readable start and end times."""
    return parse_rentals(raw)[0]


def read_rental_export(spark: SparkSession, path: str) -> DataFrame:
    """A rental export as quoted CSV with a header, read with the declared 15-column schema.

    Quoted commas and line breaks stay inside fields; empty fields are null; times
    stay text for ``parse_rentals``.
    """
    return read_quoted_csv(spark, path, RENTAL_SCHEMA)


def ingest_rentals(spark: SparkSession, source_path: str, output_path: str, quarantine_path: str,
                   source_format: str = "parquet") -> None:
    """Job: read raw rentals (Parquet, or a CSV export), write the typed table and the quarantined rows."""
    raw = read_rental_export(spark, source_path) if source_format == "csv" else spark.read.parquet(source_path)
    typed, quarantine = parse_rentals(raw)
    write_parquet(typed, output_path)
    write_parquet(quarantine, quarantine_path)


def missing_profile(rentals: DataFrame) -> DataFrame:
    """Missing values per column and the number of rows missing anything.

    Missing is null, or for text empty or white space only.  One scan; the
    per-column counts are one aggregate, then unpivoted to rows.
    """
    def missing(c: str) -> Column:
        col = F.col(c)
        if isinstance(rentals.schema[c].dataType, StringType):
            return col.isNull() | col.rlike(r"^\s*$")
        return col.isNull()

    flags = [missing(c) for c in rentals.columns]
    any_missing = flags[0]
    for f in flags[1:]:
        any_missing = any_missing | f
    counts = rentals.agg(*[F.count_if(f).alias(f"m{i}") for i, f in enumerate(flags)],
                         F.count_if(any_missing).alias("all"))
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
             for i, c in enumerate(rentals.columns)]
    cells.append(F.struct(F.lit("*").alias("column_name"), F.col("all").alias("missing")))
    return counts.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


# ---------------------------------------------------------------- whole-table figures

def gender_distribution(rentals: DataFrame) -> DataFrame:
    """Rentals per member gender, exact as stored, with null as its own group."""
    return rentals.groupBy("member_gender").agg(F.count(F.lit(1)).alias("rentals"))


def rider_age_stats(rentals: DataFrame, year: int = 2020) -> DataFrame:
    """Age (year minus birth year) statistics per rental with a known birth year."""
    ages = rentals.filter(F.col("member_birth_year").isNotNull()).select(
        (F.lit(year) - F.col("member_birth_year")).cast("int").alias("age"))
    return ages.agg(F.count(F.lit(1)).alias("n"), F.avg("age").alias("mean_age"),
                    F.stddev_pop("age").alias("sd_age"), F.min("age").alias("min_age"),
                    F.max("age").alias("max_age"))


def fleet_size(rentals: DataFrame) -> DataFrame:
    """One row: the number of distinct bikes."""
    return rentals.agg(F.count_distinct("bike_id").alias("n_bikes"))


def station_count(rentals: DataFrame) -> DataFrame:
    """Distinct stations at either end, from one scan."""
    ends = rentals.select(F.explode(F.array("start_station_id", "end_station_id")).alias("station"))
    return ends.agg(F.count_distinct("station").alias("n_stations"))


def usage_extremes(rentals: DataFrame) -> DataFrame:
    """Bikes with the largest and smallest summed duration (ties to the smaller id)."""
    totals = (rentals.filter(F.col("bike_id").isNotNull()).groupBy("bike_id")
              .agg(F.sum("duration_sec").cast("long").alias("total_sec")))
    return arg_extrema(totals, "bike_id", "total_sec").select("extreme", "bike_id", "total_sec")


def mean_duration(rentals: DataFrame) -> DataFrame:
    """One row: mean rental duration in seconds over rentals with a duration."""
    return rentals.agg(F.avg("duration_sec").alias("mean_duration_sec"))


def top_routes(rentals: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest undirected routes labelled 'larger-smaller'."""
    larger, smaller = route_pair()
    counts = (rentals.select(larger.alias("larger"), smaller.alias("smaller"))
              .filter(F.col("larger").isNotNull())
              .groupBy("larger", "smaller").agg(F.count(F.lit(1)).alias("n_trips")))
    ranked = top_k(counts, [F.col("n_trips").desc(), F.col("larger"), F.col("smaller")], k)
    return ranked.select("rank", F.concat_ws("-", F.col("larger").cast("string"),
                                             F.col("smaller").cast("string")).alias("route"), "n_trips")


def rentals_by_hour(rentals: DataFrame) -> DataFrame:
    """Rentals per hour of day of the start time; unreadable times are left out."""
    hour = F.hour(_time(rentals, "start_time")).cast("int")
    return (rentals.select(hour.alias("hour")).filter(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias("rentals")))


# ---------------------------------------------------------------- daily figures

def daily_summary(rentals: DataFrame, on_date: dt.date | str | None = None,
                  require_subscriber: bool = False) -> DataFrame:
    """One row per rental date: truncated mean duration, trips, bikes, routes, subscribers.

    All five figures come from a single aggregate over one scan (the distinct
    counts share one expand), instead of separate aggregates joined by date.
    Days without subscribers stay, with 0, unless ``require_subscriber``.
    ``on_date`` keeps only that date; the filter is applied before the aggregate.
    """
    larger, smaller = route_pair()
    if on_date is not None and isinstance(rentals.schema["start_time"].dataType, StringType):
        rentals = rentals.filter(F.col("start_time").startswith(str(on_date)))  # a test that the Parquet scan can apply
    rows = rentals.select(start_date(rentals).alias("date"), "duration_sec", "bike_id", "user_type",
                          F.struct(larger.alias("a"), smaller.alias("b")).alias("route"),
                          larger.alias("larger"))
    rows = rows.filter(F.col("date").isNotNull())
    if on_date is not None:
        rows = rows.filter(F.col("date") == F.lit(on_date).cast("date"))
    route = F.when(F.col("larger").isNotNull(), F.col("route"))
    summary = rows.groupBy("date").agg(
        truncating_mean(F.sum("duration_sec"), F.count(F.lit(1))).alias("avg_duration_sec"),
        F.count(F.lit(1)).alias("n_trips"),
        F.count_distinct("bike_id").alias("n_bikes"),
        F.count_distinct(route).alias("n_routes"),
        F.count_if(F.col("user_type") == "Subscriber").alias("n_subscribers"))
    return summary.filter(F.col("n_subscribers") > 0) if require_subscriber else summary


def station_bikes_needed(rentals: DataFrame) -> DataFrame:
    """Per station and date, the bikes that it must hold in the morning never to run out (typed rentals in).

    A rental takes a bike at its start and brings one at its end, each on its own
    date.  Movements are summed per moment first; bikes brought at a moment are
    there for those who leave at it.
    """
    moves = [rentals.select(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_time").alias("time"),
                            F.lit(taken).alias("taken")) for end, taken in (("start", 1), ("end", 0))]
    moments = (moves[0].union(moves[1]).filter("station_id IS NOT NULL")
               .groupBy("station_id", F.to_date("time").alias("date"), "time")
               .agg(F.sum("taken").alias("taken"), F.sum(1 - F.col("taken")).alias("brought")))
    so_far = Window.partitionBy("station_id", "date").orderBy("time")
    return (moments.withColumn("missing", F.sum(F.col("taken") - F.col("brought")).over(so_far))
            .groupBy("station_id", "date")
            .agg(F.sum("taken").alias("departures"), F.sum("brought").alias("arrivals"),
                 F.greatest(F.max("missing"), F.lit(0)).alias("bikes_needed")))


def daily_duration_by_user_type(rentals: DataFrame) -> DataFrame:
    """Per rental date and user type: truncated mean duration and trips.

    Compares member (Subscriber) and casual (Customer) use day by day; a null
    user type is its own group.
    """
    rows = (rentals.select(start_date(rentals).alias("date"), "user_type", "duration_sec")
            .filter(F.col("date").isNotNull()))
    return rows.groupBy("date", "user_type").agg(
        truncating_mean(F.sum("duration_sec"), F.count(F.lit(1))).alias("avg_duration_sec"),
        F.count(F.lit(1)).alias("n_trips"))


def weekday_demand(rentals: DataFrame) -> DataFrame:
    """Truncated mean of daily rental counts per ISO weekday, over dates with rentals."""
    per_date = (rentals.select(start_date(rentals).alias("date")).filter(F.col("date").isNotNull())
                .groupBy("date").agg(F.count(F.lit(1)).alias("n")))
    return (per_date.groupBy(iso_weekday("date").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("n").alias("total"))
            .select("weekday", "n_days", truncating_mean("total", "n_days").alias("mean_daily_rentals")))


def bike_daily_usage(rentals: DataFrame) -> DataFrame:
    """Seconds of use per (bike, start date)."""
    return (rentals.select("bike_id", start_date(rentals).alias("date"), "duration_sec")
            .filter(F.col("date").isNotNull() & F.col("bike_id").isNotNull())
            .groupBy("bike_id", "date").agg(F.sum("duration_sec").cast("long").alias("seconds")))


def bike_usage_series(rentals: DataFrame) -> DataFrame:
    """Zero-filled daily series per bike over the whole date span of the rentals.

    The span's ends come from one scalar subquery (a one-row aggregate), so no
    bike-by-calendar cross join is built: each bike's active days are gathered
    into a map (at most one entry per day of the span, the size of the output
    row itself) and the series is generated from the span inside that row.
    """
    usage = bike_daily_usage(rentals)
    dated = rentals.select(start_date(rentals).alias("date")).filter(
        F.col("date").isNotNull() & rentals["bike_id"].isNotNull())
    span = dated.agg(F.struct(F.min("date").alias("lo"), F.max("date").alias("hi"))).scalar()
    per_bike = usage.groupBy("bike_id").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "seconds"))).alias("m"))
    with_span = per_bike.select("bike_id", "m", span.alias("span"))
    spanned = with_span.select("bike_id", "m", F.sequence(F.col("span.lo"), F.col("span.hi"),
                                                          F.expr("INTERVAL 1 DAY")).alias("days"))
    series = F.transform("days", lambda d: F.struct(
        d.alias("day"), F.coalesce(F.element_at(F.col("m"), d), F.lit(0).cast("long")).alias("seconds")))
    return spanned.select("bike_id", series.alias("series"))


def bike_usage_by_month(rentals: DataFrame) -> DataFrame:
    """Daily usage in blocks of one month: bike_id, month (its first day), seconds (one number for each of its days).

    Months in which a bike was not used have no block, so a rental with a wrong
    date adds one block and leaves all others as they are.
    """
    usage = bike_daily_usage(rentals).withColumn("month", F.trunc("date", "month").cast("date"))
    days = F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("date"), "seconds")))  # 31 entries at most
    blocks = usage.groupBy("bike_id", "month").agg(days.alias("used"))
    numbers = F.sequence(F.lit(1), F.dayofmonth(F.last_day("month")))
    return blocks.select("bike_id", "month", F.transform(
        numbers, lambda day: F.coalesce(F.element_at("used", day), F.lit(0).cast("long"))).alias("seconds"))


def usage_between(blocks: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Each bike's daily series from ``first`` to ``last``, both included, from monthly blocks.

    Returns bike_id and series (day, seconds) in order, zero on days without use.
    Only blocks of these months are read; bikes without one are left out.
    """
    first, last = (F.lit(str(day)).cast("date") for day in (first, last))
    days = F.arrays_zip(F.sequence("month", F.last_day("month"), F.expr("INTERVAL 1 DAY")).alias("day"), "seconds")
    used = blocks.where(F.col("month").between(F.trunc(first, "month"), last)).select("bike_id", F.inline(days)).where("seconds > 0")
    known = used.where(F.col("day").between(first, last)).groupBy("bike_id").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "seconds"))).alias("used"))
    return known.select("bike_id", F.transform(F.sequence(first, last, F.expr("INTERVAL 1 DAY")), lambda day: F.struct(
        day.alias("day"), F.coalesce(F.element_at("used", day), F.lit(0).cast("long")).alias("seconds"))).alias("series"))


# ---------------------------------------------------------------- runners

def _r(spark, d):
    return read_table(spark, d, "bike_rentals")


def run_weekday_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean of daily rental counts per ISO weekday, over dates with rentals. Reads bike_rentals from
    ``tables_dir``.
    """
    return weekday_demand(_r(spark, tables_dir))


def run_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per rental date: truncated mean duration, trips, bikes, routes, subscribers. Reads bike_rentals
    from ``tables_dir``.
    """
    return daily_summary(_r(spark, tables_dir))


def run_daily_duration_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rental date and user type: truncated mean duration and trips. Reads bike_rentals from
    ``tables_dir``.
    """
    return daily_duration_by_user_type(_r(spark, tables_dir))


def run_station_bikes_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes needed per station and day. Reads bike_rentals from ``tables_dir``."""
    return station_bikes_needed(load_rentals(_r(spark, tables_dir)))


def run_day_summary_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary row of 2019-02-14 (no row when that day has no rentals). Reads bike_rentals from
    ``tables_dir``.
    """
    return daily_summary(_r(spark, tables_dir), on_date="2019-02-14")


def run_bike_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds of use per (bike, start date). Reads bike_rentals from ``tables_dir``."""
    return bike_daily_usage(_r(spark, tables_dir))


def run_bike_usage_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled daily series per bike over the whole date span of the rentals. Reads bike_rentals from
    ``tables_dir``.
    """
    return bike_usage_series(_r(spark, tables_dir))


def run_bike_usage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each bike's daily usage in monthly blocks, stored by month, and return them. Reads bike_rentals
    from ``tables_dir``.
    """
    path = shared_dir(spark, "bike-usage")
    bike_usage_by_month(_r(spark, tables_dir)).write.partitionBy("month").parquet(path)
    return spark.read.schema("bike_id long, seconds array<long>, month date").parquet(path).select("bike_id", "month", "seconds")


def run_load_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed rentals and, apart, the rows with unreadable times; return the typed table.

    Reads bike_rentals from ``tables_dir``.
    """
    folder = shared_dir(spark, "rentals")
    ingest_rentals(spark, table_path(tables_dir, "bike_rentals"), f"{folder}/typed", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/typed")


def run_rental_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column and the number of rows missing anything. Reads bike_rentals from
    ``tables_dir``.
    """
    return missing_profile(_r(spark, tables_dir))


def run_gender_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals per member gender, exact as stored, with null as its own group. Reads bike_rentals from
    ``tables_dir``.
    """
    return gender_distribution(_r(spark, tables_dir))


def run_rider_age_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rider age (2020 minus birth year) statistics per rental. Reads bike_rentals from ``tables_dir``."""
    return rider_age_stats(_r(spark, tables_dir))


def run_fleet_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of distinct bikes. Reads bike_rentals from ``tables_dir``."""
    return fleet_size(_r(spark, tables_dir))


def run_station_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stations at either end, from one scan. Reads bike_rentals from ``tables_dir``."""
    return station_count(_r(spark, tables_dir))


def run_usage_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes with the largest and smallest summed duration (ties to the smaller id). Reads bike_rentals from
    ``tables_dir``.
    """
    return usage_extremes(_r(spark, tables_dir))


def run_mean_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: mean rental duration in seconds over rentals with a duration. Reads bike_rentals from
    ``tables_dir``.
    """
    return mean_duration(_r(spark, tables_dir))


def run_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k busiest undirected routes labelled 'larger-smaller'. Reads bike_rentals from ``tables_dir``."""
    return top_routes(_r(spark, tables_dir))


def run_rentals_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals per hour of day of the start time; unreadable times are left out. Reads bike_rentals from
    ``tables_dir``.
    """
    return rentals_by_hour(_r(spark, tables_dir))


# ---------------------------------------------------------------- SQL statement
# The same results in plain SQL (DuckDB dialect) over views named like the tables.

_START = "try_strptime(start_time, '%Y-%m-%d %H:%M:%S.%f')"
_END = "try_strptime(end_time, '%Y-%m-%d %H:%M:%S.%f')"
_DAY = f"CAST({_START} AS DATE)"

DAILY_SUMMARY_SQL = f"""
SELECT {_DAY} AS date,
       CAST(trunc(sum(duration_sec) / count(*)) AS BIGINT) AS avg_duration_sec,
       count(*) AS n_trips, count(DISTINCT bike_id) AS n_bikes,
       count(DISTINCT CASE WHEN start_station_id IS NOT NULL AND end_station_id IS NOT NULL
             THEN greatest(start_station_id, end_station_id) || '-' || least(start_station_id, end_station_id) END)
         AS n_routes,
       count(*) FILTER (WHERE user_type = 'Subscriber') AS n_subscribers
FROM bike_rentals WHERE {_START} IS NOT NULL GROUP BY 1
"""

DAILY_DURATION_BY_USER_TYPE_SQL = f"""
SELECT {_DAY} AS date, user_type, CAST(trunc(sum(duration_sec) / count(*)) AS BIGINT) AS avg_duration_sec,
       count(*) AS n_trips
FROM bike_rentals WHERE {_START} IS NOT NULL GROUP BY 1, 2
"""

DAY_SUMMARY_LOOKUP_SQL = f"SELECT * FROM ({DAILY_SUMMARY_SQL}) WHERE date = DATE '2019-02-14'"

WEEKDAY_DEMAND_SQL = f"""
WITH d AS (SELECT {_DAY} AS date, count(*) AS n FROM bike_rentals WHERE {_START} IS NOT NULL GROUP BY 1)
SELECT CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS n_days,
       CAST(sum(n) // count(*) AS BIGINT) AS mean_daily_rentals
FROM d GROUP BY 1
"""

BIKE_DAILY_USAGE_SQL = f"""
SELECT bike_id, {_DAY} AS date, CAST(sum(duration_sec) AS BIGINT) AS seconds
FROM bike_rentals WHERE {_START} IS NOT NULL AND bike_id IS NOT NULL GROUP BY 1, 2
"""

BIKE_USAGE_SERIES_SQL = f"""
WITH u AS ({BIKE_DAILY_USAGE_SQL}),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM u),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
b AS (SELECT DISTINCT bike_id FROM u)
SELECT b.bike_id, list({{'day': cal.day, 'seconds': coalesce(u.seconds, 0)}} ORDER BY cal.day) AS series
FROM b CROSS JOIN cal LEFT JOIN u ON u.bike_id = b.bike_id AND u.date = cal.day
GROUP BY b.bike_id
"""

BIKE_USAGE_BY_MONTH_SQL = f"""
WITH u AS ({BIKE_DAILY_USAGE_SQL}),
months AS (SELECT DISTINCT bike_id, CAST(date_trunc('month', date) AS DATE) AS month FROM u),
days AS (SELECT *, CAST(unnest(generate_series(month, last_day(month), INTERVAL 1 DAY)) AS DATE) AS day FROM months)
SELECT days.bike_id, month, list(CAST(coalesce(u.seconds, 0) AS BIGINT) ORDER BY day) AS seconds
FROM days LEFT JOIN u ON u.bike_id = days.bike_id AND u.date = days.day GROUP BY ALL
"""

LOAD_RENTALS_SQL = f"""
SELECT duration_sec, {_START} AS start_time, {_END} AS end_time, start_station_id, start_station_name,
       start_station_latitude, start_station_longitude, end_station_id, end_station_name,
       end_station_latitude, end_station_longitude, bike_id, user_type, member_birth_year, member_gender
FROM bike_rentals WHERE {_START} IS NOT NULL AND {_END} IS NOT NULL
"""


def _missing_sql() -> str:
    text = {"start_time", "end_time", "start_station_name", "end_station_name", "user_type", "member_gender"}
    conds = [(c, f"({c} IS NULL OR regexp_matches({c}, '^\\s*$'))" if c in text else f"({c} IS NULL)")
             for c in RENTAL_COLUMNS]
    parts = [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing FROM bike_rentals"
             for c, cond in conds]
    parts.append("SELECT '*', count(*) FILTER (WHERE " + " OR ".join(cond for _, cond in conds) + ") FROM bike_rentals")
    return "\nUNION ALL\n".join(parts)


RENTAL_MISSING_PROFILE_SQL = _missing_sql()

GENDER_DISTRIBUTION_SQL = "SELECT member_gender, count(*) AS rentals FROM bike_rentals GROUP BY 1"

RIDER_AGE_STATS_SQL = """
SELECT count(*) AS n, avg(2020 - member_birth_year) AS mean_age, stddev_pop(2020 - member_birth_year) AS sd_age,
       CAST(min(2020 - member_birth_year) AS INTEGER) AS min_age,
       CAST(max(2020 - member_birth_year) AS INTEGER) AS max_age
FROM bike_rentals WHERE member_birth_year IS NOT NULL
"""

FLEET_SIZE_SQL = "SELECT count(DISTINCT bike_id) AS n_bikes FROM bike_rentals"

STATION_COUNT_SQL = """
SELECT count(DISTINCT s) AS n_stations FROM (
  SELECT start_station_id AS s FROM bike_rentals UNION ALL SELECT end_station_id FROM bike_rentals)
"""

USAGE_EXTREMES_SQL = """
WITH t AS (SELECT bike_id, CAST(sum(duration_sec) AS BIGINT) AS total_sec FROM bike_rentals
           WHERE bike_id IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT 'most' AS extreme, bike_id, total_sec FROM t ORDER BY total_sec DESC, bike_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'least', bike_id, total_sec FROM t ORDER BY total_sec, bike_id LIMIT 1)
"""

MEAN_DURATION_SQL = "SELECT avg(duration_sec) AS mean_duration_sec FROM bike_rentals WHERE duration_sec IS NOT NULL"

TOP_ROUTES_SQL = """
WITH c AS (SELECT greatest(start_station_id, end_station_id) AS a, least(start_station_id, end_station_id) AS b,
                  count(*) AS n_trips
           FROM bike_rentals WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, a, b) AS INTEGER) AS rank,
       CAST(a AS VARCHAR) || '-' || CAST(b AS VARCHAR) AS route, n_trips
FROM c ORDER BY rank LIMIT 3
"""

RENTALS_BY_HOUR_SQL = f"""
SELECT CAST(hour({_START}) AS INTEGER) AS hour, count(*) AS rentals
FROM bike_rentals WHERE {_START} IS NOT NULL GROUP BY 1
"""
