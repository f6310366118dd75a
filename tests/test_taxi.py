import os

import pytest
from pyspark.sql import functions as F

from cityledger.plans import taxi
from cityledger.sources.files import read_table, table_path
from tests.compare import data_dir, duckdb_rows


def _zones(spark, ids):
    return spark.createDataFrame([(i, "B", f"Z{i}", "S") for i in ids],
                                 "LocationID bigint, Borough string, Zone string, service_zone string")


def _trips(spark, rows):
    return spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int, "
                                       "trip_distance double, payment_type int, total_amount double")


def test_total_impact_known_answer(spark):
    # 289,623 matched trips with a mean fare of 15.89647142297534 give 39987.738686.
    n = 289623
    trips = spark.range(n).select(F.lit("2018-01-25 10:00:00").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
                                  F.lit(1).alias("PULocationID"),
                                  F.lit(15.89647142297534).alias("total_amount"))
    total = taxi.total_impact(trips, _zones(spark, [1])).first()["total"]
    assert total == pytest.approx(39987.738686, abs=1e-6)


def test_total_impact_counts_unknown_zones_in_mean_only(spark):
    import datetime as dt
    t0 = dt.datetime(2019, 1, 1)
    trips = _trips(spark, [(t0, 1, 1, 1.0, 1, 10.0), (t0, 999, 1, 1.0, 1, 30.0)])
    total = taxi.total_impact(trips, _zones(spark, [1])).first()["total"]
    assert total == pytest.approx(1 * 0.05 * (0.3 * (0.6 * 20.0 - 5) + 0.7 * 2))
    assert taxi.total_impact(trips, _zones(spark, [5])).first()["total"] is None


def test_total_impact_equals_sum_over_groups(spark):
    d = data_dir("sf0.01")
    trips, zones = read_table(spark, d, "taxi_trips"), read_table(spark, d, "taxi_zones")
    by_group = taxi.impact_by_group(trips, zones).agg(F.sum("total_impact")).first()[0]
    assert taxi.total_impact(trips, zones).first()["total"] == pytest.approx(by_group, rel=1e-9)


def test_bucket_edges_through_ride_groups(spark):
    import datetime as dt
    base = dt.datetime(2019, 1, 1, 0, 0, 0)
    rows = [(base + dt.timedelta(seconds=s), 1, 1, 1.0, 1, 1.0) for s in (149, 150, 449, 450, 451)]
    got = {r["bucket_label"]: r["total_trips"] for r in taxi.ride_groups(_trips(spark, rows), _zones(spark, [1])).collect()}
    assert got == {"2019-01-01 00:00:00": 1, "2019-01-01 00:05:00": 2, "2019-01-01 00:10:00": 2}


def test_length_classes_leave_null_distance_out(spark):
    import datetime as dt
    t0 = dt.datetime(2019, 1, 1, 18)
    trips = _trips(spark, [(t0, 1, 2, 20.0, 1, 1.0), (t0, 1, 2, 20.5, 2, 1.0), (t0, 1, 2, None, None, 1.0)])
    got = {(r["length"], r["payment_type"]): r["total_trips"] for r in taxi.payment_mix(trips).collect()}
    assert got == {("all", 1): 1, ("all", 2): 1, ("all", None): 1, ("short", 1): 1, ("long", 2): 1}


def test_card_cash_ratio_counts_and_cashless_days(spark):
    import datetime as dt
    d1, d2 = dt.datetime(2019, 1, 1, 23, 59), dt.datetime(2019, 1, 2, 0, 0)
    trips = _trips(spark, [(d1, 1, 1, 1.0, 1, 1.0), (d1, 1, 1, 1.0, 1, 1.0), (d1, 1, 1, 1.0, 1, 1.0),
                           (d1, 1, 1, 1.0, 2, 1.0), (d1, 1, 1, 1.0, 2, 1.0), (d1, 1, 1, 1.0, 3, 1.0),
                           (d1, 1, 1, 1.0, None, 1.0), (d2, 1, 1, 1.0, 1, 1.0), (None, 1, 1, 1.0, 2, 1.0)])
    got = {r["day"]: (r["card_trips"], r["cash_trips"], r["card_cash_ratio"])
           for r in taxi.card_cash_ratio(trips).collect()}
    assert got == {dt.date(2019, 1, 1): (3, 2, 1.5), dt.date(2019, 1, 2): (1, 0, None), None: (0, 1, 0.0)}


def test_impact_job_both_layouts_and_refusals(spark, tmp_path):
    d = data_dir("sf0.01")
    zones_csv = str(tmp_path / "zones")
    read_table(spark, d, "taxi_zones").coalesce(1).write.option("header", True).csv(zones_csv)
    for table in ("taxi_trips", "legacy_trips"):
        out = str(tmp_path / f"out_{table}")
        row = taxi.impact_job(spark, table_path(d, table), zones_csv, out).first()
        ids = "PULocationID" if table == "taxi_trips" else "pickup_taxizone_id"
        _, want = duckdb_rows(f"""
            SELECT count(*) * (289623.0 / 331893.0) * 0.05 * (0.3 * (0.6 * (SELECT avg(total_amount) FROM {table}) - 5)
                   + 0.7 * 2) FROM {table} WHERE {ids} IN (SELECT LocationID FROM taxi_zones)""", d)
        assert row["layout"] == ("current" if table == "taxi_trips" else "legacy")
        assert row["total"] == pytest.approx(float(want[0][0]), rel=1e-9)
        assert any(f.endswith(".csv") for f in os.listdir(out))
    with pytest.raises(ValueError):
        taxi.impact_job(spark, "", zones_csv, str(tmp_path / "x"))
    assert taxi.main([]) == 2


def test_taxi_app_answers_every_question(spark):
    zones = spark.createDataFrame([(1, "B1", "Z1", "x"), (2, "B2", None, "Airports")],
                                  "LocationID long, Borough string, Zone string, service_zone string")
    trips = spark.createDataFrame(
        [(1, 2, 30.0, 1, 10.0, "2020-01-01 08:00:00"), (1, 2, 1.0, 2, 20.0, "2020-01-01 08:01:00"),
         (2, 1, 1.0, None, 30.0, "2020-01-02 09:00:00")],
        "PULocationID int, DOLocationID int, trip_distance double, payment_type int, total_amount double, t string",
    ).selectExpr("*", "to_timestamp_ntz(t) AS tpep_pickup_datetime").drop("t")
    answers = {}
    for question, answer in taxi.taxi_app_report(trips, zones).collect():
        answers.setdefault(question, set()).add(answer)
    assert answers["pickup zones"] == {"zone_id=1, borough=B1, zone=Z1, total_trips=2",
                                       "zone_id=2, borough=B2, zone=null, total_trips=1"}
    assert "zone_id=2, borough=B2, zone=null, total_trips=2" in answers["dropoff zones"]
    assert answers["peak hours of long trips"] == {"hour=8, total_trips=1"}
    assert answers["peak hours of short trips"] == {"hour=8, total_trips=1", "hour=9, total_trips=1"}
    assert answers["payment mix of short trips"] == {"payment_type=2, total_trips=1", "payment_type=null, total_trips=1"}
    assert len(answers["payment over time"]) == 3 and len(answers["ride-sharing total impact"]) == 1


def test_impact_job_without_known_zones_writes_a_null_total(spark, tmp_path):
    zones, trips = str(tmp_path / "zones"), str(tmp_path / "trips")
    spark.createDataFrame([(1, "B", "Z")], "LocationID int, Borough string, Zone string").write.option("header", True).csv(zones)
    spark.createDataFrame([(9, 5.0)], "PULocationID int, total_amount double").selectExpr(
        "*", "timestamp_ntz'2020-01-01 00:00:00' AS tpep_pickup_datetime").write.parquet(trips)
    assert [tuple(r) for r in taxi.impact_job(spark, trips, zones, str(tmp_path / "out")).collect()] == [("current", None)]


def test_zone_and_hour_figures_with_ties_nulls_and_repeats(spark):
    import datetime as dt
    t8, t9 = dt.datetime(2019, 1, 1, 8), dt.datetime(2019, 1, 1, 9)
    trips = _trips(spark, [(t8, 1, 3, 5.0, 1, 1.0), (t8, 1, 3, 5.0, 1, 1.0), (t8, 2, 3, 20.0, 1, 1.0),
                           (t9, 2, 1, 1.0, 1, 1.0), (t9, 2, None, 30.0, 1, 1.0), (t9, 99, 1, 2.0, 1, 1.0),
                           (t9, 3, 1, None, 1, 1.0), (None, None, 2, 3.0, 1, 1.0)])
    zones = _zones(spark, [1, 2, 3])
    top = {tuple(r) for r in taxi.top_zones(trips, zones).select("side", "length", "rank", "zone_id", "total_trips").collect()}
    assert top == {("pickup", "short", 1, 1, 2), ("pickup", "short", 2, 2, 2), ("pickup", "long", 1, 2, 1),
                   ("dropoff", "short", 1, 3, 3), ("dropoff", "short", 2, 1, 2), ("dropoff", "short", 3, 2, 1)}
    mix = {tuple(r) for r in taxi.zone_length_mix(trips, zones).drop("borough", "zone").collect()}
    assert mix == {(1, 2, 0, 0.0), (2, 2, 1, 1 / 3), (3, 0, 0, None)}
    hours = {r.hour: tuple(r)[1:] for r in taxi.hourly_demand_change(trips).collect()}
    assert len(hours) == 24 and hours[0] == (0, 0, None) and hours[8] == (3, 0, None)
    assert hours[9] == (4, 3, pytest.approx(1 / 3)) and hours[10] == (0, 4, -1.0)
