"""Salary histories: one row per person and year, possibly with gaps, a second
salary in some years, repeated rows and missing salaries.

Money is compared and rounded in whole cents with integer arithmetic, so
results that land on a rounding tie are exact.  Figures that need every row of
a person (mean, peak, median) are group aggregates joined back to the rows;
only order-dependent figures (previous record, neighbours in salary order)
use windows.  Those run over ranges of rows of about equal size, however many a
person has, and over copy-collapsed rows, so a row repeated many times costs one
window row per input split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityledger.functions.numeric import cents, round_ratio
from cityledger.operators.joins import attach_group_aggregate
from cityledger.operators.ordered import with_neighbours
from cityledger.operators.ranking import median_by
from cityledger.session import shared_dir
from cityledger.sources.files import read_table, write_parquet
from cityledger.sources.versions import correct_version, read_version, write_first_version


def select_history(history: DataFrame, exclude: str = "Alice", after: int = 2007) -> DataFrame:
    """Records of everyone but ``exclude`` after year ``after``, highest salary first."""
    return (history.filter((F.col("name") != exclude) & (F.col("year") > after))
            .orderBy(F.col("salary").desc_nulls_last()))


def patch_history(history: DataFrame, remove: Column, add: DataFrame) -> DataFrame:
    """Delete records matching ``remove`` and append ``add`` as given (not an upsert)."""
    kept = history.filter(~F.coalesce(remove, F.lit(False)))
    return kept.unionByName(add.select(*history.columns))


def write_history_version(history: DataFrame, table_root: str, version: int) -> str:
    """Write ``history`` as version ``version`` below ``table_root``; returns its path."""
    path = f"{table_root.rstrip('/')}/version={version}"
    write_parquet(history, path)
    return path


def records_per_person(history: DataFrame) -> DataFrame:
    """Number of salary records per person, repeats and null salaries included."""
    return history.groupBy("name").agg(F.count(F.lit(1)).alias("n"))


def yearly_salary_stats(history: DataFrame) -> DataFrame:
    """Min, max and mean (to the cent, exact) salary per year, latest year first."""
    return (history.groupBy("year")
            .agg(F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"),
                 round_ratio(F.sum(cents("salary")), F.count("salary"), 0).alias("avg_cents"))
            .select("year", "min_salary", "max_salary", (F.col("avg_cents") / 100).alias("avg_salary"))
            .orderBy(F.col("year").desc()))


def gap_to_own_mean(history: DataFrame) -> DataFrame:
    """Each record against the person's mean salary (to the cent), gap rounded to whole units."""
    with_mean = attach_group_aggregate(
        history, ["name"], [round_ratio(F.sum(cents("salary")), F.count("salary"), 0).alias("avg_cents")])
    diff = round_ratio(F.col("avg_cents").cast("long") - cents("salary"), F.lit(100), 0)
    return with_mean.select("name", "year", "salary", (F.col("avg_cents") / 100).alias("avg_salary"),
                            diff.alias("diff"))


def career_change(history: DataFrame) -> DataFrame:
    """Latest year's minus earliest year's salary per person, duplicate years averaged first.

    Exact: the difference of two means of cents is formed as one fraction and
    rounded once, half away from zero.
    """
    per_year = (history.groupBy("name", "year")
                .agg(F.sum(cents("salary")).cast("decimal(38,0)").alias("s"),
                     F.count("salary").cast("decimal(38,0)").alias("c")))
    ends = per_year.groupBy("name").agg(F.min_by(F.struct("s", "c"), "year").alias("first"),
                                        F.max_by(F.struct("s", "c"), "year").alias("last"))
    num = F.col("last.s") * F.col("first.c") - F.col("first.s") * F.col("last.c")
    den = F.col("last.c") * F.col("first.c") * 100
    return ends.select("name", round_ratio(num, den, 0).alias("diff"))


def collapse_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct ``keys`` value and input split, with its number of copies.

    Exact repeated rows are interchangeable in an ordering, so windows can run
    over the collapsed rows and the copies be re-created afterwards.  The
    split id keeps every collapsed row's copy count bounded by one input
    split, so re-creating copies never builds an unbounded array, however
    many copies a row has across the table.
    """
    return (df.select(*keys, F.spark_partition_id().alias("__split"))
            .groupBy(*keys, "__split").agg(F.count(F.lit(1)).alias("__copies")))


def _copies(count: str = "__copies") -> Column:
    return F.explode(F.sequence(F.lit(1), F.col(count))).alias("__copy")


def salary_changes(history: DataFrame) -> DataFrame:
    """Each record with the previous record's salary (by year, then salary, nulls first).

    The first copy of a repeated row takes the previous row's salary, later
    copies their own.
    """
    rows = collapse_copies(history, ["name", "year", "salary"])
    order = [F.col("year").asc_nulls_first(), F.col("salary").asc_nulls_first(), F.col("__split")]
    around = with_neighbours(rows, "name", order, "salary")
    expanded = around.select("name", "year", "salary", "previous", _copies())
    prev = F.when(F.col("__copy") == 1, F.col("previous")).otherwise(F.col("salary"))
    return expanded.select("name", "year", "salary", prev.alias("prev_salary")).withColumn(
        "diff", F.col("salary") - F.col("prev_salary"))


def salary_cuts(history: DataFrame) -> DataFrame:
    """Records lower than the person's previous record (the rows of ``salary_changes`` with diff < 0)."""
    return salary_changes(history).filter(F.col("diff") < 0)


def people_with_cuts(history: DataFrame) -> DataFrame:
    """One row: the number of people who ever had a salary cut (0 when none)."""
    return salary_cuts(history).agg(F.count_distinct("name").alias("n_people"))


def cuts_per_year(history: DataFrame) -> DataFrame:
    """Cuts per year, every year present included (0 when none)."""
    return (salary_changes(history).groupBy("year")
            .agg(F.count_if(F.col("diff") < 0).alias("n_cases")).orderBy("year"))


def gap_to_peak(history: DataFrame) -> DataFrame:
    """Each record against the person's highest salary: max_salary - salary, never negative."""
    with_max = attach_group_aggregate(history, ["name"], [F.max("salary").alias("max_salary")])
    return with_max.select("name", "year", "salary", "max_salary",
                           (F.col("max_salary") - F.col("salary")).alias("diff"))


def gap_to_top_two(history: DataFrame) -> DataFrame:
    """Each record against the person's first and second record by salary, with neighbours.

    Order: salary descending with nulls last, then year.  Copies of a row are
    each other's neighbours.  The rows that follow another row are all but the
    first, so the highest of them is the second record.
    """
    rows = collapse_copies(history, ["name", "year", "salary"])
    order = [F.col("salary").desc_nulls_last(), F.col("year"), F.col("__split")]
    around = with_neighbours(rows, "name", order, "salary")
    follower = F.when(F.col("__copies") > 1, F.col("salary")).otherwise(F.col("next"))
    ranked = attach_group_aggregate(around, ["name"], [F.max("salary").alias("highest"), F.max(follower).alias("second_high")])
    expanded = ranked.select("name", "year", "salary", "highest", "second_high", "previous", "next", "__copies", _copies())
    lead1 = F.when(F.col("__copy") == F.col("__copies"), F.col("next")).otherwise(F.col("salary"))
    lag1 = F.when(F.col("__copy") == 1, F.col("previous")).otherwise(F.col("salary"))
    return expanded.select("name", "year", "salary", "highest", "second_high",
                           (F.col("salary") - F.col("highest")).alias("diff_high"),
                           (F.col("salary") - F.col("second_high")).alias("diff_second"),
                           lead1.alias("lead1"), lag1.alias("lag1"))


def overall_median(history: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Approximate median: an input value whose rank is within ``relative_error * n`` of the middle."""
    accuracy = int(round(1 / relative_error))
    return history.agg(F.percentile_approx("salary", 0.5, accuracy).cast("double").alias("median"))


def median_per_person(history: DataFrame) -> DataFrame:
    """Exact interpolated median salary per person."""
    return median_by(history, "name", "salary")


def median_on_rows(history: DataFrame) -> DataFrame:
    """The person's exact interpolated median salary on each of their records."""
    medians = median_by(history, "name", "salary").withColumnRenamed("name", "__name")
    return history.join(medians, F.col("name").eqNullSafe(F.col("__name")), "left").select("name", "year", "salary", "median")


# ---------------------------------------------------------------- runners

def _h(spark, d):
    return read_table(spark, d, "salary_history")


def run_select_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of everyone but Alice after 2007, highest salary first. Reads salary_history from
    ``tables_dir``.
    """
    return select_history(_h(spark, tables_dir))


def run_patch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete Greg's 2006 records, append ('Alice', 2006, 3000.0) and write the result as a new table version.

    Reads salary_history from ``tables_dir``; returns the written version.
    """
    history = _h(spark, tables_dir)
    add = spark.createDataFrame([("Alice", 2006, 3000.0)], "name string, year int, salary double")
    patched = patch_history(history, (F.col("name") == "Greg") & (F.col("year") == 2006), add)
    return spark.read.parquet(write_history_version(patched, shared_dir(spark, "salary-history"), 2))


def run_correct_history_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correction of ``run_patch_history`` on a table stored by year, of which only the year 2006 is written again.

    Reads salary_history from ``tables_dir``; returns the corrected version.
    """
    root = shared_dir(spark, "salary-history-by-year")
    first = write_first_version(_h(spark, tables_dir), root, "year")
    added = spark.createDataFrame([("Alice", 2006, 3000.0)], "name string, year int, salary double")
    remove = (F.col("name") == "Greg") & (F.col("year") == 2006)
    return read_version(spark, root, correct_version(spark, root, first, "year", remove, added))


def run_records_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of salary records per person, repeats and null salaries included. Reads salary_history from
    ``tables_dir``.
    """
    return records_per_person(_h(spark, tables_dir))


def run_yearly_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max and mean (to the cent, exact) salary per year, latest year first. Reads salary_history from
    ``tables_dir``.
    """
    return yearly_salary_stats(_h(spark, tables_dir))


def run_gap_to_own_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record against the person's mean salary (to the cent), gap rounded to whole units. Reads
    salary_history from ``tables_dir``.
    """
    return gap_to_own_mean(_h(spark, tables_dir))


def run_career_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest year's minus earliest year's salary per person, duplicate years averaged first. Reads
    salary_history from ``tables_dir``.
    """
    return career_change(_h(spark, tables_dir))


def run_salary_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with the previous record's salary (by year, then salary, nulls first). Reads salary_history
    from ``tables_dir``.
    """
    return salary_changes(_h(spark, tables_dir))


def run_salary_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records lower than the person's previous record (the rows of ``salary_changes`` with diff < 0). Reads
    salary_history from ``tables_dir``.
    """
    return salary_cuts(_h(spark, tables_dir))


def run_people_with_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of people who ever had a salary cut (0 when none). Reads salary_history from
    ``tables_dir``.
    """
    return people_with_cuts(_h(spark, tables_dir))


def run_cuts_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts per year, every year present included (0 when none). Reads salary_history from ``tables_dir``."""
    return cuts_per_year(_h(spark, tables_dir))


def run_gap_to_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record against the person's highest salary: max_salary - salary, never negative. Reads
    salary_history from ``tables_dir``.
    """
    return gap_to_peak(_h(spark, tables_dir))


def run_gap_to_top_two(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record against the person's first and second record by salary, with neighbours. Reads
    salary_history from ``tables_dir``.
    """
    return gap_to_top_two(_h(spark, tables_dir))


def run_overall_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median: an input value whose rank is within ``relative_error * n`` of the middle. Reads
    salary_history from ``tables_dir``.
    """
    return overall_median(_h(spark, tables_dir))


def run_median_on_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person's exact interpolated median salary on each of their records. Reads salary_history from
    ``tables_dir``.
    """
    return median_on_rows(_h(spark, tables_dir))


def run_median_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated median salary per person. Reads salary_history from ``tables_dir``."""
    return median_per_person(_h(spark, tables_dir))


# ---------------------------------------------------------------- SQL statement
# The same results in plain SQL (DuckDB dialect) over views named like the tables.
# Cents are CAST(round(salary * 100) AS BIGINT); a ratio a / b of integers rounds
# half away from zero as sign(a * b) * ((2 * |a| + |b|) // (2 * |b|)).

def _round_sql(a: str, b: str) -> str:
    return f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"


_C = "CAST(round(salary * 100) AS BIGINT)"

SELECT_HISTORY_SQL = "SELECT * FROM salary_history WHERE name <> 'Alice' AND year > 2007"

PATCH_HISTORY_SQL = """
SELECT name, year, salary FROM salary_history WHERE NOT (name = 'Greg' AND year = 2006)
UNION ALL SELECT 'Alice', 2006, 3000.0
"""

CORRECT_HISTORY_BY_YEAR_SQL = PATCH_HISTORY_SQL

RECORDS_PER_PERSON_SQL = "SELECT name, count(*) AS n FROM salary_history GROUP BY 1"

YEARLY_SALARY_STATS_SQL = f"""
SELECT year, min(salary) AS min_salary, max(salary) AS max_salary,
       CASE WHEN count(salary) > 0 THEN {_round_sql(f"sum({_C})", "count(salary)")} / 100.0 END AS avg_salary
FROM salary_history GROUP BY 1
"""

GAP_TO_OWN_MEAN_SQL = f"""
WITH m AS (SELECT name, CASE WHEN count(salary) > 0 THEN {_round_sql(f"sum({_C})", "count(salary)")} END AS ac
           FROM salary_history GROUP BY 1)
SELECT h.name, h.year, h.salary, m.ac / 100.0 AS avg_salary,
       CAST({_round_sql(f"(m.ac - CAST(round(h.salary * 100) AS BIGINT))", "100")} AS DOUBLE) AS diff
FROM salary_history h JOIN m ON h.name = m.name
"""

CAREER_CHANGE_SQL = f"""
WITH y AS (SELECT name, year, sum({_C}) AS s, count(salary) AS c FROM salary_history GROUP BY 1, 2),
e AS (SELECT name, arg_min(s, year) AS s0, arg_min(c, year) AS c0, arg_max(s, year) AS s1, arg_max(c, year) AS c1
      FROM y GROUP BY 1)
SELECT name, CASE WHEN c0 > 0 AND c1 > 0
                  THEN CAST({_round_sql("(s1 * c0 - s0 * c1)", "(c1 * c0 * 100)")} AS DOUBLE) END AS diff
FROM e
"""

SALARY_CHANGES_SQL = """
SELECT name, year, salary, lag(salary) OVER w AS prev_salary, salary - lag(salary) OVER w AS diff
FROM salary_history WINDOW w AS (PARTITION BY name ORDER BY year, salary NULLS FIRST)
"""

SALARY_CUTS_SQL = f"SELECT * FROM ({SALARY_CHANGES_SQL}) WHERE diff < 0"

PEOPLE_WITH_CUTS_SQL = f"SELECT count(DISTINCT name) AS n_people FROM ({SALARY_CUTS_SQL})"

CUTS_PER_YEAR_SQL = f"SELECT year, count(*) FILTER (WHERE diff < 0) AS n_cases FROM ({SALARY_CHANGES_SQL}) GROUP BY 1"

GAP_TO_PEAK_SQL = """
SELECT name, year, salary, max(salary) OVER (PARTITION BY name) AS max_salary,
       max(salary) OVER (PARTITION BY name) - salary AS diff
FROM salary_history
"""

GAP_TO_TOP_TWO_SQL = """
WITH w AS (
  SELECT name, year, salary,
         first_value(salary) OVER full_w AS highest, nth_value(salary, 2) OVER full_w AS second_high,
         lead(salary) OVER w AS lead1, lag(salary) OVER w AS lag1
  FROM salary_history
  WINDOW w AS (PARTITION BY name ORDER BY salary DESC NULLS LAST, year),
         full_w AS (PARTITION BY name ORDER BY salary DESC NULLS LAST, year
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT name, year, salary, highest, second_high, salary - highest AS diff_high,
       salary - second_high AS diff_second, lead1, lag1
FROM w
"""

MEDIAN_PER_PERSON_SQL = "SELECT name, quantile_cont(salary, 0.5) AS median FROM salary_history GROUP BY 1"

MEDIAN_ON_ROWS_SQL = """
SELECT h.name, h.year, h.salary, m.median FROM salary_history h
JOIN (SELECT name, quantile_cont(salary, 0.5) AS median FROM salary_history GROUP BY 1) m ON h.name = m.name
"""
