import math

import pytest
from pyspark.sql import functions as F

from cityledger.plans import salaries
from cityledger.sources.files import read_table
from tests.compare import data_dir

SCHEMA = "name string, year int, salary double"


def _history(spark):
    # Five people over 2005-2010; Greg's 2006 record is missing and Ann's 2006 record is repeated.
    rows = [(n, y, 1000.0 + 10 * i + y - 2005) for i, n in enumerate(["Alice", "Bob", "Greg", "Ann", "Eve"])
            for y in range(2005, 2011)]
    rows = [r for r in rows if not (r[0] == "Greg" and r[1] == 2006)] + [("Ann", 2006, 1031.0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_patch_and_counts_known_answer(spark):
    h = _history(spark)
    add = spark.createDataFrame([("Greg", 2006, 900.0)], SCHEMA)
    patched = salaries.patch_history(h, (F.col("name") == "Eve") & (F.col("year") == 2010), add)
    got = sorted((r["n"] for r in salaries.records_per_person(patched).collect()), reverse=True)
    assert got == [7, 6, 6, 6, 5]


def test_changes_skip_gaps_and_order_duplicates(spark):
    h = spark.createDataFrame([("A", 2001, 10.0), ("A", 2003, 8.0), ("A", 2003, None), ("A", 2003, 9.0)], SCHEMA)
    got = [(r["year"], r["salary"], r["prev_salary"], r["diff"])
           for r in salaries.salary_changes(h).orderBy("year", F.col("salary").asc_nulls_first()).collect()]
    assert got == [(2001, 10.0, None, None), (2003, None, 10.0, None), (2003, 8.0, None, None),
                   (2003, 9.0, 8.0, 1.0)]
    cuts = salaries.cuts_per_year(h.union(spark.createDataFrame([("B", 2002, 1.0)], SCHEMA))).collect()
    assert {r["year"]: r["n_cases"] for r in cuts} == {2001: 0, 2002: 0, 2003: 0}


def test_exact_cent_rounding(spark):
    h = spark.createDataFrame([("A", 2000, 1.00), ("A", 2001, 1.01), ("A", 2002, 1.00), ("A", 2003, 1.01)], SCHEMA)
    stats = salaries.gap_to_own_mean(h).collect()
    assert {r["avg_salary"] for r in stats} == {1.01}
    y = spark.createDataFrame([("A", 2000, 0.5), ("B", 2000, 2.0), ("C", 2000, -0.5)], SCHEMA)
    assert salaries.career_change(y).filter("name = 'A'").first()["diff"] == 0.0
    c = spark.createDataFrame([("A", 2000, 1.0), ("A", 2001, 3.5), ("B", 2000, 3.5), ("B", 2001, 1.0)], SCHEMA)
    assert {r["name"]: r["diff"] for r in salaries.career_change(c).collect()} == {"A": 3.0, "B": -3.0}


def test_top_two_ties_and_single_record(spark):
    h = spark.createDataFrame([("A", 2000, 5.0), ("A", 2001, 5.0), ("A", 2002, 3.0), ("B", 2000, 1.0)], SCHEMA)
    rows = {(r["name"], r["year"]): r for r in salaries.gap_to_top_two(h).collect()}
    assert rows[("A", 2002)]["second_high"] == 5.0 and rows[("A", 2002)]["diff_second"] == -2.0
    assert rows[("A", 2000)]["lag1"] is None and rows[("A", 2000)]["lead1"] == 5.0
    assert rows[("B", 2000)]["second_high"] is None and rows[("B", 2000)]["highest"] == 1.0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_overall_median_within_rank_bound(spark, scale):
    h = read_table(spark, data_dir(scale), "salary_history")
    m = salaries.overall_median(h).first()["median"]
    values = sorted(r[0] for r in h.filter(F.col("salary").isNotNull()).select("salary").collect())
    n = len(values)
    target = math.ceil(0.5 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == m]
    assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n


def test_medians_agree(spark):
    h = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 2.0), ("A", 3, 3.0), ("A", 4, 4.0), ("B", 1, None)], SCHEMA)
    per = {r["name"]: r["median"] for r in salaries.median_per_person(h).collect()}
    assert per == {"A": 2.5, "B": None}
    on_rows = {(r["name"], r["median"]) for r in salaries.median_on_rows(h).collect()}
    assert on_rows == {("A", 2.5), ("B", None)}


def _brute_changes(rows):
    out = []
    by_name = {}
    for r in rows:
        by_name.setdefault(r[0], []).append(r)
    for name, rs in by_name.items():
        rs.sort(key=lambda r: (r[1], r[2] is not None, r[2] if r[2] is not None else 0))
        prev = None
        for i, r in enumerate(rs):
            p = rs[i - 1][2] if i > 0 else None
            out.append((r[0], r[1], r[2], p, None if p is None or r[2] is None else r[2] - p))
    return sorted(out, key=repr)


def _brute_top_two(rows):
    out = []
    by_name = {}
    for r in rows:
        by_name.setdefault(r[0], []).append(r)
    for name, rs in by_name.items():
        rs.sort(key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        hi = rs[0][2]
        second = rs[1][2] if len(rs) > 1 else None
        for i, r in enumerate(rs):
            lead = rs[i + 1][2] if i + 1 < len(rs) else None
            lag = rs[i - 1][2] if i > 0 else None
            sub = (lambda a, b: None if a is None or b is None else a - b)
            out.append((r[0], r[1], r[2], hi, second, sub(r[2], hi), sub(r[2], second), lead, lag))
    return sorted(out, key=repr)


def test_windows_over_copies_spread_across_splits(spark):
    # A heavily repeated row, a repeated null salary and a repeated top salary, spread over splits.
    rows = ([("A", 2001, 10.0)] * 300 + [("A", 2000, 12.0), ("A", 2002, 8.0)] + [("A", 2002, None)] * 5
            + [("B", 2001, 7.0)] * 2 + [("B", 2000, 3.0), ("C", 2005, None)])
    h = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = sorted((tuple(r) for r in salaries.salary_changes(h).collect()), key=repr)
    assert got == _brute_changes(rows)
    got2 = sorted((tuple(r) for r in salaries.gap_to_top_two(h).collect()), key=repr)
    assert got2 == _brute_top_two(rows)
    assert salaries.salary_changes(h).count() == len(rows)


def test_a_person_with_most_records_is_ordered_in_parts(spark):
    import random

    rnd = random.Random(5)
    # One person with thousands of distinct records in many salary bands, a few others, repeats and nulls.
    rows = [("H", 1000 + i % 700, rnd.choice([rnd.randint(1, 50), rnd.randint(-3000, 90_000)]) / 2) for i in range(3000)]
    rows += [("H", 1500, None)] * 3 + [("A", 2001, 5.0), ("A", 2000, 9000.0), ("B", 2000, None)] + [("A", 2001, 5.0)] * 4
    rows += [(None, 2000, 1000.0), (None, 2003, 999.99), ("C", 2000, None), ("C", 2001, 2000.0), ("C", 2003, None)]
    h = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, salaries.salary_changes(h).collect()), key=repr) == _brute_changes(rows)
    assert sorted(map(tuple, salaries.gap_to_top_two(h).collect()), key=repr) == _brute_top_two(rows)


def test_no_window_orders_all_records_of_a_person(spark):
    """Windows by name alone see one row for each range of records, never the records."""
    h = spark.createDataFrame([("A", 2000, 1.0)], SCHEMA)
    for result, part in ((salaries.salary_changes(h), "__range"), (salaries.gap_to_top_two(h), "__range")):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        windows = [line for line in plan.splitlines() if " Window [" in line or line.startswith("Window [")]
        assert windows and all(part in line for line in windows)


def test_career_change_is_exact_for_very_large_groups(spark):
    """Ten million records a year would overflow a product of longs; large amounts reach the same totals with few rows."""
    history = spark.createDataFrame([("A", 2000, 9e13), ("A", 2000, 9e13), ("A", 2001, 9.1e13)] + [("A", 2001, 9.1e13)] * 999,
                                    "name string, year int, salary double")
    assert salaries.career_change(history).first()["diff"] == 1e12


def test_yearly_stats_with_ties_nulls_and_repeats(spark):
    rows = [("A", 2001, 1.0), ("B", 2001, 1.01), ("C", 2001, None), ("A", 2002, 3.0), ("A", 2002, 3.0), ("B", 2002, 1.0),
            ("A", 2003, None)]
    stats = salaries.yearly_salary_stats(spark.createDataFrame(rows, "name string, year int, salary double"))
    assert [tuple(r) for r in stats.collect()] == [(2003, None, None, None), (2002, 1.0, 3.0, 2.33), (2001, 1.0, 1.01, 1.01)]


def test_records_of_one_person_and_year_are_ordered_by_many_tasks(spark):
    n = 20_000
    h = spark.range(n).select(F.lit("A").alias("name"), F.lit(2000).alias("year"), (F.col("id") / n).alias("salary"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for result, before in ((salaries.salary_changes(h), "prev_salary"), (salaries.gap_to_top_two(h), "lead1")):
            sizes = result.groupBy(F.spark_partition_id()).count().collect()
            assert len(sizes) >= 3 and max(row["count"] for row in sizes) < 0.7 * n
            assert result.where(F.abs(F.col("salary") - F.col(before) - 1 / n) > 1e-9).count() == 0
            assert result.where(F.col(before).isNull()).count() == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
