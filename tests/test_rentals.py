import datetime as dt

from pyspark.sql import functions as F

from cityledger.plans import rentals
from cityledger.sources.files import read_table
from tests.compare import data_dir

COLS = rentals.RENTAL_SCHEMA


def _row(start, end, dur=60, s=1, e=2, bike=7, user="Customer", year=1980, gender="Male"):
    return (dur, start, end, s, f"S{s}" if s is not None else None, 1.0, 2.0, e,
            f"S{e}" if e is not None else None, 1.0, 2.0, bike, user, year, gender)


def test_quarantine_and_midnight_crossing(spark):
    raw = spark.createDataFrame([
        _row("2019-02-01 23:59:00.0000", "2019-02-02 00:10:00.0000", dur=660),
        _row("2/14/2019 8:05", "2019-02-14 08:20:00.0000"),
        _row("", "2019-02-14 08:20:00.0000"),
        _row("2019-02-03 10:00:00.1234", None),
    ], COLS)
    typed, quarantine = rentals.parse_rentals(raw)
    assert typed.count() == 1 and quarantine.count() == 3
    assert typed.schema["start_time"].dataType.typeName() == "timestamp_ntz"
    usage = rentals.bike_daily_usage(raw).collect()
    assert [(r["date"], r["seconds"]) for r in usage] == [(dt.date(2019, 2, 1), 660), (dt.date(2019, 2, 3), 60)]


def test_daily_summary_keeps_days_without_subscribers(spark):
    raw = spark.createDataFrame([
        _row("2019-02-01 08:00:00.0000", "2019-02-01 08:10:00.0000", dur=61, s=3, e=1, user="Subscriber"),
        _row("2019-02-01 09:00:00.0000", "2019-02-01 09:10:00.0000", dur=60, s=1, e=3, bike=8),
        _row("2019-02-01 09:00:00.0000", "2019-02-01 09:10:00.0000", dur=60, s=None, e=3, bike=8),
        _row("2019-02-02 09:00:00.0000", "2019-02-02 09:10:00.0000", s=4, e=4),
    ], COLS)
    got = {r["date"]: tuple(r)[1:] for r in rentals.daily_summary(raw).collect()}
    assert got == {dt.date(2019, 2, 1): (60, 3, 2, 1, 1), dt.date(2019, 2, 2): (60, 1, 1, 1, 0)}
    one = rentals.daily_summary(raw, on_date="2019-02-02").collect()
    assert rentals.daily_summary(raw, on_date=dt.date(2019, 2, 2)).collect() == one
    assert len(one) == 1 and one[0]["n_routes"] == 1


def test_top_routes_labels_larger_first(spark):
    raw = spark.createDataFrame([_row("2019-02-01 08:00:00.0000", "2019-02-01 08:10:00.0000", s=12, e=3),
                                 _row("2019-02-01 08:00:00.0000", "2019-02-01 08:10:00.0000", s=3, e=12),
                                 _row("2019-02-01 08:00:00.0000", "2019-02-01 08:10:00.0000", s=12, e=12)], COLS)
    assert [tuple(r) for r in rentals.top_routes(raw).collect()] == [(1, "12-3", 2), (2, "12-12", 1)]


def test_usage_series_laws(spark):
    raw = read_table(spark, data_dir("sf0.01"), "bike_rentals")
    series = rentals.bike_usage_series(raw)
    usage = rentals.bike_daily_usage(raw)
    lengths = {r[0] for r in series.select(F.size("series")).distinct().collect()}
    span = usage.agg(F.datediff(F.max("date"), F.min("date")) + 1).first()[0]
    assert lengths == {span}
    totals = series.select("bike_id", F.aggregate(F.col("series.seconds"), F.lit(0).cast("long"),
                                                  lambda a, x: a + x).alias("t"))
    expected = usage.groupBy("bike_id").agg(F.sum("seconds").alias("t"))
    assert totals.exceptAll(expected).count() == 0 and expected.exceptAll(totals).count() == 0
    distinct_days = series.select("bike_id", F.size(F.array_distinct("series.day")).alias("n"))
    assert distinct_days.filter(F.col("n") != span).count() == 0


def test_missing_profile_counts_blank_text(spark):
    raw = spark.createDataFrame([_row("2019-02-01 08:00:00.0000", "  ", gender=None, year=None),
                                 _row("2019-02-01 08:00:00.0000", "2019-02-01 08:10:00.0000")], COLS)
    got = {r["column_name"]: r["missing"] for r in rentals.missing_profile(raw).collect()}
    assert got["end_time"] == 1 and got["member_gender"] == 1 and got["member_birth_year"] == 1
    assert got["*"] == 1 and got["duration_sec"] == 0 and len(got) == 16


def test_daily_summary_can_require_subscribers(spark):
    raw = spark.createDataFrame([
        _row("2019-02-01 08:00:00.0000", "2019-02-01 08:10:00.0000", user="Subscriber"),
        _row("2019-02-02 09:00:00.0000", "2019-02-02 09:10:00.0000"),
    ], COLS)
    assert [r["date"] for r in rentals.daily_summary(raw, require_subscriber=True).collect()] == [dt.date(2019, 2, 1)]
    assert rentals.daily_summary(raw).count() == 2


def test_usage_extremes_with_ties_nulls_and_repeats(spark):
    rows = [(7, 100), (7, 100), (5, 200), (9, 10), (8, 10), (None, 1000), (4, None)]
    got = {tuple(r) for r in rentals.usage_extremes(spark.createDataFrame(rows, "bike_id int, duration_sec int")).collect()}
    assert got == {("most", 5, 200), ("least", 8, 10)}
