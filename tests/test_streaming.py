from fnmatch import fnmatch

import pytest
from pyspark.sql import functions as F

from cityledger.plans import taxi
from cityledger.sources.files import read_table
from cityledger.streaming.ride_groups import (_numbers_from, current_ride_groups, run_live_ride_groups,
                                              start_live_ride_groups)
from tests.compare import data_dir


def _same(a, b):
    cols = ["pickup_zone", "bucket_label", "borough", "zone", "total_trips", "total_amount"]
    a = a.select(*cols).withColumn("total_amount", F.round("total_amount", 6))
    b = b.select(*cols).withColumn("total_amount", F.round("total_amount", 6))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_resumes_without_double_counting(spark, tmp_path):
    d = data_dir("sf0.001")
    trips = read_table(spark, d, "taxi_trips")
    zones = read_table(spark, d, "taxi_zones")
    parts = trips.randomSplit([1.0, 1.0, 1.0], seed=7)
    source = tmp_path / "incoming"
    for i, part in enumerate(parts[:2]):
        part.write.parquet(str(source / f"batch{i}"))
    glob = str(source / "*" / "*.parquet")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    first = start_live_ride_groups(spark, glob, zones, ck, out, available_now=True, max_files_per_trigger=1)
    first.awaitTermination()
    parts[2].write.parquet(str(source / "batch2"))
    # same checkpoint: only the new file is read, earlier groups keep their counts
    result = run_live_ride_groups(spark, glob, zones, ck, out, max_files_per_trigger=1)
    assert _same(result, taxi.ride_groups(trips, zones))
    # a rerun with nothing new changes nothing
    again = run_live_ride_groups(spark, glob, zones, ck, out)
    assert _same(again, current_ride_groups(spark, out))


def test_snapshot_then_newer_batches(spark, tmp_path):
    d = data_dir("sf0.001")
    trips = read_table(spark, d, "taxi_trips")
    zones = read_table(spark, d, "taxi_zones")
    from cityledger.streaming.ride_groups import snapshot_ride_groups
    parts = trips.randomSplit([1.0, 1.0], seed=3)
    source = tmp_path / "incoming"
    parts[0].write.parquet(str(source / "batch0"))
    glob = str(source / "*" / "*.parquet")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    run_live_ride_groups(spark, glob, zones, ck, out)
    through = snapshot_ride_groups(spark, out, str(tmp_path / "snap1"))
    assert through is not None
    parts[1].write.parquet(str(source / "batch1"))
    run_live_ride_groups(spark, glob, zones, ck, out)
    merged = current_ride_groups(spark, out, str(tmp_path / "snap1"))
    assert _same(merged, taxi.ride_groups(trips, zones))
    batches = {part for file in merged.inputFiles() for part in file.split("/") if part.startswith("batch_id=")}
    assert min(int(b.split("=")[1]) for b in batches) == through
    snapshot_ride_groups(spark, out, str(tmp_path / "snap2"), previous_snapshot=str(tmp_path / "snap1"))
    assert _same(current_ride_groups(spark, out, str(tmp_path / "snap2")), taxi.ride_groups(trips, zones))


@pytest.mark.parametrize("first", [0, 8, 9, 10, 99, 109, 123])
def test_patterns_match_the_numbers_from_the_first_on(first):
    matched = [n for n in range(1200) if any(fnmatch(str(n), pattern) for pattern in _numbers_from(first))]
    assert matched == list(range(first, 1200))


def test_stop_mid_stream_and_restart(spark, tmp_path):
    import time
    d = data_dir("sf0.001")
    trips = read_table(spark, d, "taxi_trips")
    zones = read_table(spark, d, "taxi_zones")
    source = tmp_path / "incoming"
    for i, part in enumerate(trips.randomSplit([1.0] * 4, seed=11)):
        part.coalesce(1).write.parquet(str(source / f"batch{i}"))
    glob = str(source / "*" / "*.parquet")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    query = start_live_ride_groups(spark, glob, zones, ck, out, max_files_per_trigger=1,
                                   processing_time="2 seconds")
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 0):
        time.sleep(0.5)
    query.stop()
    written = spark.read.parquet(out).select("batch_id").distinct().count()
    assert 1 <= written < 4
    result = run_live_ride_groups(spark, glob, zones, ck, out)
    assert _same(result, taxi.ride_groups(trips, zones))


def test_late_trips_update_old_buckets(spark, tmp_path):
    import datetime as dt
    schema = ("tpep_pickup_datetime timestamp_ntz, PULocationID int, total_amount double")
    zones = spark.createDataFrame([(1, "B", "Z1", "S")], "LocationID bigint, Borough string, Zone string, "
                                                           "service_zone string")
    on_time = [(dt.datetime(2019, 1, 10, 8, 0), 1, 10.0), (dt.datetime(2019, 1, 10, 8, 1), 1, 5.0)]
    late = [(dt.datetime(2019, 1, 10, 8, 2), 1, 1.0), (dt.datetime(2019, 1, 3, 23, 58), 1, 7.0)]
    full = ("VendorID int, tpep_dropoff_datetime timestamp_ntz, passenger_count int, trip_distance double, "
            "RatecodeID int, store_and_fwd_flag string, DOLocationID int, payment_type int, fare_amount double, "
            "extra double, mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double")
    from pyspark.sql import functions as F

    def write(rows, name):
        df = spark.createDataFrame(rows, schema)
        for field in full.split(", "):
            col, typ = field.split(" ")
            df = df.withColumn(col, F.lit(None).cast(typ))
        df.coalesce(1).write.parquet(str(tmp_path / "in" / name))

    write(on_time, "a")
    glob = str(tmp_path / "in" / "*" / "*.parquet")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    run_live_ride_groups(spark, glob, zones, ck, out)
    write(late, "b")
    result = {r["bucket_label"]: (r["total_trips"], r["total_amount"])
              for r in run_live_ride_groups(spark, glob, zones, ck, out).collect()}
    assert result == {"2019-01-10 08:00:00": (3, 16.0), "2019-01-04 00:00:00": (1, 7.0)}
