"""Trip history codes and station needs on rows made for the test."""

import datetime as dt

import pytest

from cityledger.plans import rentals, trip_history
from tests.compare import data_dir


def test_history_keeps_every_row_and_maps_payment_spellings(spark):
    d = data_dir("odd")
    legacy, current = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("legacy_trips", "taxi_trips"))
    history = trip_history.run_trip_history(spark, d)
    assert history.count() == legacy.count() + current.count()
    one = legacy.limit(1).drop("payment_type")
    words = {" crd ": 1, "Credit": 1, "CASH": 2, "csh": 2, "No Charge": 3, "dispute": 4, "": 5, "barter": 5, None: None}
    spelled = spark.createDataFrame([(w,) for w in words], "payment_type string")
    mapped = trip_history.trip_history(one.join(spelled, one["vendor_id"].isNotNull()), current.limit(0))
    assert sorted(str(r[0]) for r in mapped.select("payment_type").collect()) == sorted(map(str, words.values()))
    with pytest.raises(ValueError):
        trip_history.trip_history(one, current)


def test_only_rows_equal_in_every_column_are_one_shareable_trip(spark):
    at, nan = dt.datetime(2019, 2, 1, 8), float("nan")
    rows = [(at, 1, 7, 2.0, 1, None, 0.0, "N"), (at, 1, 7, 2.0, 1, None, -0.0, "N"),  # one trip: the zeros are equal
            (at, 1, 7, 2.0, None, 1, 0.0, "N"), (at, 1, 7, 2.0, None, 1, 0.01, "N"),
            (at, 1, 8, 2.0, None, None, nan, None), (at, 1, 8, 2.0, None, None, nan, None),  # one trip
            (at, 1, None, 2.0, None, None, None, None), (at, 1, None, 2.0, None, None, None, ""),
            (None, 1, 7, 2.0, 1, 1, 0.0, "N"), (at, None, 7, 2.0, 1, 1, 0.0, "N"), (at, 1, 7, 21.0, 1, 1, 0.0, "N"), (at, 2, 7, 2.0, 1, 1, 0.0, "N")]
    trips = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_distance double, "
                                        "passenger_count int, RatecodeID int, tip_amount double, store_and_fwd_flag string")
    zones = spark.createDataFrame([(1, "A", "a")], "LocationID int, Borough string, Zone string")
    found = trip_history.shareable_trips(trips.union(trips), zones)
    assert [tuple(r) for r in found.collect()] == [(1, "A", "a", 7, 6, 5, 6 / 7)]
    assert trip_history.shareable_trips(trips.limit(0), zones).count() == 0


def test_bikes_needed_follow_the_day(spark):
    at = lambda day, hour: dt.datetime(2019, 2, day, hour)
    rows = [(1, at(1, 8), 2, at(1, 9)), (1, at(1, 8), 2, at(1, 9)), (2, at(1, 9), 1, at(1, 10)), (1, at(1, 10), None, at(1, 11)),
            (1, at(1, 23), 3, at(2, 1))]
    frame = spark.createDataFrame(rows, "start_station_id int, start_time timestamp_ntz, end_station_id int, end_time timestamp_ntz")
    got = {(r.station_id, r.date.day): (r.departures, r.arrivals, r.bikes_needed)
           for r in rentals.station_bikes_needed(frame).collect()}
    assert got == {(1, 1): (4, 1, 3), (2, 1): (1, 2, 0), (3, 2): (0, 1, 0)}
