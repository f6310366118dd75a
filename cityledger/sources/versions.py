"""Tables in versions that share the partitions they have in common.

Below the table's folder, ``data`` holds each version's own partitions and
``versions`` a small table for each version that lists the folder of every
partition, and ``schema`` an empty table with its columns.  A correction writes the partitions that it changes and lists the
other ones where they are, so earlier versions stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _write(rows: DataFrame, root: str, version: int, part: str, unchanged: dict[str | None, str]) -> None:
    """Write the partitions of a new version and list them with the unchanged ones; a partition is one value of ``part``."""
    data = f"{root}/data/version={version}"
    rows.withColumn("__part", F.col(part)).write.partitionBy("__part").parquet(data)
    spark = rows.sparkSession
    encoded = F.replace(F.regexp_replace("_metadata.file_path", "/[^/]*$", ""), F.lit("+"), F.lit("%2B"))
    written = spark.read.schema(rows.schema).parquet(data).select(F.col(part).cast("string").alias("part"), F.url_decode(encoded).alias("folder"))
    listed = spark.createDataFrame(list(unchanged.items()), "part string, folder string")
    written.distinct().union(listed).coalesce(1).write.parquet(f"{root}/versions/version={version}")


def _folders(spark: SparkSession, root: str, version: int) -> dict[str | None, str]:
    """The folder of each partition of a version: one entry for each value of the partition column."""
    return {row.part: row.folder for row in spark.read.parquet(f"{root}/versions/version={version}").collect()}


def write_first_version(rows: DataFrame, root: str, part: str) -> int:
    """Start a table whose partitions are the values of ``part``, a column with few of them such as a year."""
    rows.limit(0).write.parquet(f"{root}/schema")
    _write(rows, root, 1, part, {})
    return 1


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """All rows of a version."""
    schema = spark.read.parquet(f"{root}/schema").schema
    folders = _folders(spark, root, version)
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def correct_version(spark: SparkSession, root: str, version: int, part: str, remove: Column, add: DataFrame) -> int:
    """Delete the rows that match ``remove``, append ``add`` as given, and return the number of the new version.

    Only partitions with a row to delete or to append are read again and written.
    """
    rows, folders = read_version(spark, root, version), _folders(spark, root, version)
    matches = F.coalesce(remove, F.lit(False))
    touched = rows.where(matches).select(part).union(add.select(part)).distinct()  # one row for each partition at most
    names = {row.name for row in touched.select(F.col(part).cast("string").alias("name")).collect()}
    changed = [folders[name] for name in names if name in folders]
    old = spark.read.schema(rows.schema).parquet(*changed) if changed else rows.limit(0)
    _write(old.where(~matches).unionByName(add.select(*rows.columns)), root, version + 1, part,
           {name: folder for name, folder in folders.items() if name not in names})
    return version + 1
