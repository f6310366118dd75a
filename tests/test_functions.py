import datetime as dt

from pyspark.sql import functions as F

from cityledger.functions.numeric import round_ratio, truncating_mean
from cityledger.functions.time import (bucket_label, nearest_bucket, parse_wallclock, pivot_year_date,
                                       strict_two_digit_date)


def test_nearest_bucket_rounds_halves_up(spark):
    df = spark.createDataFrame([(149,), (150,), (449,), (450,), (-151,), (-150,)], "s long").select(
        F.timestamp_add("SECOND", F.col("s"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("ts"))
    got = [r[0] for r in df.select(nearest_bucket("ts")).collect()]
    assert got == [0, 1, 1, 2, -1, 0]


def test_bucket_label_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(5206608,)], "b long")  # 2019-07-01 12:00:00
        ts = spark.sql("SELECT timestamp_ntz'2019-03-10 02:31:00' AS ts")
        assert df.select(bucket_label("b")).first()[0] == "2019-07-01 12:00:00"
        assert ts.select(bucket_label(nearest_bucket("ts"))).first()[0] == "2019-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_wallclock_keeps_daylight_saving_gap(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2019-03-10 02:30:06.0738",), ("2/14/2019 8:05",), ("",), (None,),
                                    ("2019-02-30 01:00:00.0000",)], "s string")
        got = [r[0] for r in df.select(parse_wallclock("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == dt.datetime(2019, 3, 10, 2, 30, 6, 73800)
    assert got[1:] == [None, None, None, None]


def test_strict_two_digit_date(spark):
    df = spark.createDataFrame([("12-Jun-98",), ("7-Aug-98",), ("12-jun-98",), ("1963-01-01",), ("31-Feb-98",),
                                (None,), ("",)], "s string")
    got = [r[0] for r in df.select(strict_two_digit_date("s")).collect()]
    assert got == [dt.date(2098, 6, 12), None, None, None, None, None, None]


def test_pivot_year_date(spark):
    df = spark.createDataFrame([("7-Aug-98",), ("01-Jan-19",), ("01-Jan-20",), ("1963-01-01",), ("TBD",),
                                ("31-Feb-98",), (None,)], "s string")
    got = [r[0] for r in df.select(pivot_year_date("s")).collect()]
    assert got == [dt.date(1998, 8, 7), dt.date(2019, 1, 1), dt.date(1920, 1, 1), None, None, None, None]


def test_round_ratio_is_exact_on_ties(spark):
    df = spark.createDataFrame([(1, 8, 2), (-1, 8, 2), (1, 200, 2), (29, 200, 2), (5, 2, 0), (-5, 2, 0),
                                (1, 3, 2), (1, 0, 2), (None, 3, 2)], "a long, b long, s int")
    got = [r[0] for r in df.select(
        F.when(F.col("s") == 2, round_ratio("a", "b", 2)).otherwise(round_ratio("a", "b", 0))).collect()]
    assert got == [0.13, -0.13, 0.01, 0.15, 3.0, -3.0, 0.33, None, None]


def test_truncating_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (5, 0)], "t long, c long")
    assert [r[0] for r in df.select(truncating_mean("t", "c")).collect()] == [3, -3, None]
