"""Bitmaps of daily use: counts of any period, whatever the order and grouping of deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from cityledger.plans import daily_use, rentals

SCHEMA = "start_time timestamp_ntz, bike_id long, start_station_id int, end_station_id int"


def _at(day):
    return dt.datetime(2019, 2, day, 12)


def test_deliveries_merge_without_reading_earlier_ones(spark, tmp_path):
    folder = str(tmp_path / "use")
    rows = [(_at(1), 7, 1, 2), (_at(1), 100_000, 2, 1), (_at(2), 7, 3, 3), (_at(3), -4, 40_000, 1), (None, 5, 1, 1)]
    late = [(_at(1), 7, 1, 2), (_at(2), 9, None, 1), (_at(3), None, 1, 40_000), (_at(3), 0, 1, 2)]
    daily_use.add_rentals(folder, spark.createDataFrame(rows, SCHEMA))
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "use").rglob("*.parquet")}
    daily_use.add_rentals(folder, spark.createDataFrame(late, SCHEMA))
    assert all(f.stat().st_mtime_ns == changed for f, changed in before.items())
    bitmaps = daily_use.read_bitmaps(spark, folder)
    assert sorted(map(tuple, daily_use.distinct_use(bitmaps, F.dayofmonth("date")).collect())) == [(1, 2, 1), (2, 2, 1), (3, 2, 2)]
    for first in (1, 2, 3):
        for last in range(first, 4):
            used = [r for r in rows + late if r[0] and first <= r[0].day <= last]
            bikes = {r[1] for r in used} - {None}
            routes = {frozenset(r[2:]) for r in used if None not in r[2:]}
            found = daily_use.distinct_use_between(bitmaps, dt.date(2019, 2, first), f"2019-02-{last:02}").collect()
            assert [tuple(row) for row in found] == [(len(bikes), len(routes))]
    assert daily_use.distinct_use_between(bitmaps, "2020-01-01", "2020-12-31").collect() == []


def test_an_odd_date_adds_one_monthly_block(spark):
    schema = "start_time timestamp_ntz, bike_id long, duration_sec int"
    rows = [(dt.datetime(2019, 2, 27), 1, 10), (dt.datetime(2019, 2, 27), 1, 5), (dt.datetime(2019, 3, 1), 1, 7),
            (dt.datetime(2019, 2, 3), 2, 4), (None, 3, 1)]
    blocks = rentals.bike_usage_by_month(spark.createDataFrame(rows, schema))
    with_odd = rentals.bike_usage_by_month(spark.createDataFrame([*rows, (dt.datetime(1970, 1, 31), 2, 9)], schema))
    assert with_odd.exceptAll(blocks).collect() == [(2, dt.date(1970, 1, 1), [0] * 30 + [9])]
    assert blocks.exceptAll(with_odd).count() == 0 and blocks.count() == 3
    series = {row.bike_id: [tuple(s) for s in row.series] for row in rentals.usage_between(with_odd, "2019-02-26", dt.date(2019, 3, 1)).collect()}
    days = [dt.date(2019, 2, 26), dt.date(2019, 2, 27), dt.date(2019, 2, 28), dt.date(2019, 3, 1)]
    assert series == {1: list(zip(days, [0, 15, 0, 7]))}
