"""Keyed lists: per-key arrays of integers or names, flattened, relabelled,
measured and regrouped with array expressions that run inside each row.

Lengths are in Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityledger.operators.ordered import with_positions
from cityledger.sources.files import read_table


def flatten_lists(df: DataFrame, key: str = "key", values: str = "values", add: int = 0) -> DataFrame:
    """One row per element: (key, value + add); empty lists give no rows."""
    return df.select(F.col(key).alias("key"),
                     F.explode(F.transform(values, lambda x: x + F.lit(add))).alias("value"))


def parity_labels(df: DataFrame, key: str = "key", values: str = "values") -> DataFrame:
    """Each integer replaced by 'P' (even) or 'N' (odd), list shape and order kept (null stays null)."""
    labels = F.transform(values, lambda x: F.when(x % 2 == 0, F.lit("P")).when(x % 2 != 0, F.lit("N")))
    return df.select(F.col(key).alias("key"), labels.alias("labels"))


def list_lengths(df: DataFrame, key: str = "key", names: str = "names") -> DataFrame:
    """Per list: size, each name's length, their sum and (name, length) pairs."""
    lengths = F.transform(names, lambda s: F.length(s))
    pairs = F.transform(names, lambda s: F.struct(s.alias("name"), F.length(s).alias("length")))
    total = F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return df.select(F.col(key).alias("key"), F.size(names).alias("n_names"), lengths.alias("name_lengths"),
                     total.alias("total_length"), pairs.alias("pairs"))


def elements_with_length(df: DataFrame, key: str = "key", names: str = "names") -> DataFrame:
    """One row per list element: (key, name, length in code points), repeats kept."""
    return (df.select(F.col(key).alias("key"), F.explode(names).alias("name"))
            .select("key", "name", F.length("name").alias("length")))


def elements_with_list(df: DataFrame, key: str = "key", names: str = "names") -> DataFrame:
    """Each element beside the whole list it belongs to (no self-join needed)."""
    return df.select(F.col(key).alias("key"), F.explode(names).alias("name"), F.col(names).alias("names"))


def length_product(df: DataFrame, key: str = "key", names: str = "names") -> DataFrame:
    """Product of the name lengths per list, as a double (never wraps)."""
    product = F.aggregate(F.transform(names, lambda s: F.length(s).cast("double")), F.lit(1.0),
                          lambda acc, x: acc * x)
    return df.select(F.col(key).alias("key"), product.alias("product"))


def length_total(df: DataFrame, key: str = "key", names: str = "names") -> DataFrame:
    """Sum of the name lengths (code points) per list."""
    total = F.aggregate(F.transform(names, lambda s: F.length(s).cast("long")), F.lit(0).cast("long"),
                        lambda acc, x: acc + x)
    return df.select(F.col(key).alias("key"), total.alias("total"))


def group_by_parity(df: DataFrame, value: str) -> DataFrame:
    """Gather values into an 'even' and an 'odd' list, each ascending.

    Each output row holds every value of its parity, so each list is built in
    one task; partial lists are gathered map-side first.
    """
    parity = F.when(F.col(value) % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
    return (df.filter(F.col(value).isNotNull()).groupBy(parity.alias("parity"))
            .agg(F.sort_array(F.collect_list(value)).alias("values")))


def group_by_initial(df: DataFrame, name: str) -> DataFrame:
    """Gather (name, length) pairs by first character, sorted by name then length."""
    rows = df.filter(F.col(name).isNotNull() & (F.length(name) > 0))
    return (rows.groupBy(F.substring(name, 1, 1).alias("initial"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col(name).alias("name"),
                                                      F.length(name).alias("length")))).alias("entries")))


def place_in_groups(df: DataFrame, group: Column, order: list[str]) -> DataFrame:
    """Every row's position in its group, from 0, instead of one list for each group.

    Returns (group, position, *order) with the order of the lists that the
    functions above build, but a group of any size is spread over many tasks.
    Rows without a group are left out.
    """
    rows = df.select(group.alias("group"), *order).where(F.col("group").isNotNull())
    placed = with_positions(rows, [F.col("group"), *(F.asc_nulls_first(c) for c in order)], "place")
    starts = placed.groupBy("group").agg(F.min("place").alias("first"))
    return placed.join(starts, "group").select("group", (F.col("place") - F.col("first")).alias("position"), *order)


# ---------------------------------------------------------------- runners

def run_values_by_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Even and odd part keys, each with its position in ascending order. Reads part from ``tables_dir``."""
    part = read_table(spark, tables_dir, "part").where("p_partkey IS NOT NULL")
    parity = F.when(F.col("p_partkey") % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
    return place_in_groups(part, parity, ["p_partkey"])


def run_names_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part names with their position among those with the same first character. Reads part from ``tables_dir``."""
    part = read_table(spark, tables_dir, "part").where(F.length("p_name") > 0)
    return place_in_groups(part, F.substring("p_name", 1, 1), ["p_name"])


def run_group_by_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gather values into an 'even' and an 'odd' list, each ascending. Reads part from ``tables_dir``."""
    return group_by_parity(read_table(spark, tables_dir, "part"), "p_partkey")


def run_group_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gather (name, length) pairs by first character, sorted by name then length. Reads part from
    ``tables_dir``.
    """
    return group_by_initial(read_table(spark, tables_dir, "part"), "p_name")


# ---------------------------------------------------------------- SQL statement
# The same results in plain SQL (DuckDB dialect) over views named like the tables.

GROUP_BY_PARITY_SQL = """
SELECT CASE WHEN p_partkey % 2 = 0 THEN 'even' ELSE 'odd' END AS parity, list(p_partkey ORDER BY p_partkey) AS values
FROM part WHERE p_partkey IS NOT NULL GROUP BY 1
"""

VALUES_BY_PARITY_SQL = """
SELECT CASE WHEN p_partkey % 2 = 0 THEN 'even' ELSE 'odd' END AS "group",
       row_number() OVER (PARTITION BY p_partkey % 2 ORDER BY p_partkey) - 1 AS position, p_partkey
FROM part WHERE p_partkey IS NOT NULL
"""

NAMES_BY_INITIAL_SQL = """
SELECT substr(p_name, 1, 1) AS "group",
       row_number() OVER (PARTITION BY substr(p_name, 1, 1) ORDER BY p_name) - 1 AS position, p_name
FROM part WHERE length(p_name) > 0
"""

GROUP_BY_INITIAL_SQL = """
SELECT substr(p_name, 1, 1) AS initial,
       list({'name': p_name, 'length': CAST(length(p_name) AS INTEGER)} ORDER BY p_name, length(p_name)) AS entries
FROM part WHERE p_name IS NOT NULL AND length(p_name) > 0 GROUP BY 1
"""
