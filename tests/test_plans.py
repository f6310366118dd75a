"""Plan checks: what Spark will execute for each analysis, not only what it returns."""

import pytest

from cityledger.plans import catalog, lists, rentals, taxi, text
from tests.compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ride_groups_aggregate_before_shuffle_and_broadcast_zones(spark):
    plan = _plan(taxi.run_ride_groups(spark, data_dir("sf0.001")))
    assert "partial_count" in plan and "BroadcastHashJoin" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "taxi_trips" in line][0]
    assert "VendorID" not in scan and "tip_amount" not in scan


def test_total_impact_reads_two_columns_once(spark):
    plan = _plan(taxi.run_total_impact(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "taxi_trips" in line]
    assert len(scans) == 1
    assert "PULocationID" in scans[0] and "total_amount" in scans[0] and "tpep_pickup" not in scans[0]


def test_top_k_is_not_a_full_sort(spark):
    plan = _plan(rentals.run_top_routes(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
