"""Census cohort comparisons.

Raw census records are positional fields whose text values keep the source's
leading blank (' Private').  ``load_census`` names the fields, strips leading
white space, drops the sampling weight and every row with a missing value;
'?' (unknown) stays an ordinary value.  The analyses take its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cityledger.functions.numeric import round_ratio
from cityledger.operators.joins import attach_group_aggregate
from cityledger.operators.ranking import top_k
from cityledger.session import shared_dir
from cityledger.sources.files import read_headerless_csv, read_table, table_path, write_parquet

# Census fields in source order.
CENSUS_COLUMNS = ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
                  "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
                  "hours_per_week", "native_country", "earnings"]
HIGH_EARNINGS = ">50K"


def load_census(raw: DataFrame) -> DataFrame:
    """Name the positional fields, strip leading blanks, drop fnlwgt and incomplete rows."""
    named = raw.toDF(*CENSUS_COLUMNS).drop("fnlwgt").na.drop(how="any")  # before cleaning, so the scan can skip rows
    return named.select(*[
        F.regexp_replace(F.col(c), r"^\s+", "").alias(c) if isinstance(named.schema[c].dataType, StringType)
        else F.col(c) for c in named.columns])


# Types of the positional census fields, in source order.
CENSUS_SCHEMA = ("age int, workclass string, fnlwgt int, education string, education_num int, "
                 "marital_status string, occupation string, relationship string, race string, sex string, "
                 "capital_gain int, capital_loss int, hours_per_week int, native_country string, earnings string")


def ingest_census(spark: SparkSession, source_path: str, output_path: str, source_format: str = "parquet") -> None:
    """Job: raw census records (Parquet, or headerless positional CSV) in, cleaned table out."""
    if source_format == "csv":
        raw = read_headerless_csv(spark, source_path, CENSUS_COLUMNS, CENSUS_SCHEMA)
    else:
        raw = spark.read.parquet(source_path)
    write_parquet(load_census(raw), output_path)


def capital_by_country(people: DataFrame) -> DataFrame:
    """Mean capital gain and capital loss per native country ('?' is a country)."""
    return people.groupBy("native_country").agg(F.avg("capital_gain").alias("avg_capital_gain"),
                                                F.avg("capital_loss").alias("avg_capital_loss"))


def high_earner_share(people: DataFrame, sex: str = "Female") -> DataFrame:
    """Share earning over 50K per education level within one sex, to 2 decimals (exact)."""
    return (people.filter(F.col("sex") == sex).groupBy("education")
            .agg(F.count_if(F.col("earnings") == HIGH_EARNINGS).alias("k"), F.count(F.lit(1)).alias("n"))
            .select("education", round_ratio("k", "n", 2).alias("share")))


# Spark SQL form; the share is rounded half away from zero on exact integer counts.
HIGH_EARNER_SHARE_QUERY = """
SELECT education, ((200 * k + n) div (2 * n)) / 100.0D AS share
FROM (SELECT education, count_if(earnings = '>50K') AS k, count(*) AS n
      FROM (SELECT * FROM {people} WHERE sex = 'Female') AS women
      GROUP BY education) AS counts
"""


def high_earner_share_sql(people: DataFrame) -> DataFrame:
    """The same share written in Spark SQL over ``people``."""
    return people.sparkSession.sql(HIGH_EARNER_SHARE_QUERY, people=people)


def hours_by_marital_status(people: DataFrame) -> DataFrame:
    """Mean weekly hours of never-married people against everyone else."""
    flag = F.when(F.col("marital_status") == "Never-married", F.lit("Never-married")).otherwise(F.lit("Rest"))
    return people.groupBy(flag.alias("flag")).agg(F.avg("hours_per_week").alias("avg_hours"))


def top_earning_ages(people: DataFrame, k: int = 3) -> DataFrame:
    """Ages with the highest rate of high earners (ties to the younger age)."""
    rates = (people.groupBy("age")
             .agg((F.count_if(F.col("earnings") == HIGH_EARNINGS) / F.count(F.lit(1))).alias("rate")))
    return top_k(rates, [F.col("rate").desc(), F.col("age")], k).select("rank", "age", "rate")


def sex_ratio(people: DataFrame, by: str = "race") -> DataFrame:
    """Women per man in each group, to 2 decimals (exact); null without men."""
    return (people.groupBy(by)
            .agg(F.count_if(F.col("sex") == "Female").alias("women"), F.count_if(F.col("sex") == "Male").alias("men"))
            .select(by, round_ratio("women", "men", 2).alias("ratio")))


def capital_gain_hours_gap(people: DataFrame) -> DataFrame:
    """Mean weekly hours with and without capital gain, and gain minus rest."""
    gain = F.col("capital_gain") > 0
    return (people.agg(F.avg(F.when(gain, F.col("hours_per_week"))).alias("avg_hours_gain"),
                       F.avg(F.when(~gain, F.col("hours_per_week"))).alias("avg_hours_rest"))
            .withColumn("gap", F.col("avg_hours_gain") - F.col("avg_hours_rest")))


def age_vs_education_mean(people: DataFrame) -> DataFrame:
    """Each person's age against the mean age at their education level.

    Education has few levels and one may hold most rows, so the means are a
    partial aggregate joined back rather than a window, which
    would put a whole level in one task.
    """
    with_mean = attach_group_aggregate(people, ["education"], [F.avg("age").alias("avg_edu_age")])
    return with_mean.select("education", "age", "avg_edu_age", (F.col("age") - F.col("avg_edu_age")).alias("diff"))


# ---------------------------------------------------------------- runners

def _people(spark, d):
    return load_census(read_table(spark, d, "census_people"))


def run_load_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned census table (leading blanks stripped, fnlwgt and incomplete rows dropped) and return it.

    Reads census_people from ``tables_dir``.
    """
    output = shared_dir(spark, "census")
    ingest_census(spark, table_path(tables_dir, "census_people"), output)
    return spark.read.parquet(output)


def run_high_earner_share_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-earner share of women per education level, computed with Spark SQL over a temporary view.
    Reads census_people from ``tables_dir``.
    """
    return high_earner_share_sql(_people(spark, tables_dir))


def run_capital_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean capital gain and capital loss per native country ('?' is a country). Reads census_people from
    ``tables_dir``.
    """
    return capital_by_country(_people(spark, tables_dir))


def run_high_earner_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of women earning over 50K per education level, to 2 decimals (exact). Reads census_people from
    ``tables_dir``.
    """
    return high_earner_share(_people(spark, tables_dir))


def run_hours_by_marital_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weekly hours of never-married people against everyone else. Reads census_people from
    ``tables_dir``.
    """
    return hours_by_marital_status(_people(spark, tables_dir))


def run_top_earning_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ages with the highest rate of high earners (ties to the younger age). Reads census_people from
    ``tables_dir``.
    """
    return top_earning_ages(_people(spark, tables_dir))


def run_sex_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Women per man in each group, to 2 decimals (exact); null without men. Reads census_people from
    ``tables_dir``.
    """
    return sex_ratio(_people(spark, tables_dir))


def run_capital_gain_hours_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weekly hours with and without capital gain, and gain minus rest. Reads census_people from
    ``tables_dir``.
    """
    return capital_gain_hours_gap(_people(spark, tables_dir))


def run_age_vs_education_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's age against the mean age at their education level. Reads census_people from
    ``tables_dir``.
    """
    return age_vs_education_mean(_people(spark, tables_dir))


# ---------------------------------------------------------------- SQL statement
# The same results in plain SQL (DuckDB dialect) over views named like the tables.

def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+', '') AS {c}"


_TEXT = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
         "native_country", "earnings"]
_KEPT = [c for c in CENSUS_COLUMNS if c != "fnlwgt"]

LOAD_CENSUS_SQL = ("SELECT " + ", ".join(_strip(c) if c in _TEXT else c for c in _KEPT)
                   + " FROM census_people WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _KEPT))

_P = f"({LOAD_CENSUS_SQL}) p"

CAPITAL_BY_COUNTRY_SQL = f"""
SELECT native_country, avg(capital_gain) AS avg_capital_gain, avg(capital_loss) AS avg_capital_loss
FROM {_P} GROUP BY 1
"""

HIGH_EARNER_SHARE_SQL = f"""
SELECT education, ((200 * count(*) FILTER (WHERE earnings = '>50K') + count(*)) // (2 * count(*))) / 100.0 AS share
FROM {_P} WHERE sex = 'Female' GROUP BY 1
"""

HIGH_EARNER_SHARE_SQL_SQL = HIGH_EARNER_SHARE_SQL

HOURS_BY_MARITAL_STATUS_SQL = f"""
SELECT CASE WHEN marital_status = 'Never-married' THEN 'Never-married' ELSE 'Rest' END AS flag,
       avg(hours_per_week) AS avg_hours
FROM {_P} GROUP BY 1
"""

TOP_EARNING_AGES_SQL = f"""
WITH r AS (SELECT age, count(*) FILTER (WHERE earnings = '>50K') / count(*) AS rate FROM {_P} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rate DESC, age) AS INTEGER) AS rank, age, rate
FROM r ORDER BY rank LIMIT 3
"""

SEX_RATIO_SQL = f"""
WITH c AS (SELECT race, count(*) FILTER (WHERE sex = 'Female') AS w, count(*) FILTER (WHERE sex = 'Male') AS m
           FROM {_P} GROUP BY 1)
SELECT race, CASE WHEN m > 0 THEN ((200 * w + m) // (2 * m)) / 100.0 END AS ratio FROM c
"""

CAPITAL_GAIN_HOURS_GAP_SQL = f"""
SELECT avg(hours_per_week) FILTER (WHERE capital_gain > 0) AS avg_hours_gain,
       avg(hours_per_week) FILTER (WHERE NOT capital_gain > 0) AS avg_hours_rest,
       avg(hours_per_week) FILTER (WHERE capital_gain > 0) - avg(hours_per_week) FILTER (WHERE NOT capital_gain > 0)
         AS gap
FROM {_P}
"""

AGE_VS_EDUCATION_MEAN_SQL = f"""
SELECT education, age, avg(age) OVER (PARTITION BY education) AS avg_edu_age,
       age - avg(age) OVER (PARTITION BY education) AS diff
FROM {_P}
"""
