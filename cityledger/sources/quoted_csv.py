"""Quoted CSV whose fields may hold line breaks, read by many tasks.

Spark splits a large file at line ends, also within a quoted field, or reads it
in one task.  Here the splits stay: a line with an odd number of quotes opens
or closes a field that spans lines, so the number of such lines before a line
tells whether it starts inside a field.  Where there is no such line, every line
is a record.  Otherwise they are counted per split first; only splits that such
a field touches are then looked at line by line.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_records(spark: SparkSession, path: str, escape: str = "\\") -> DataFrame:
    """One row per record, column ``value``, with the line breaks inside quotes; blank lines are left out.

    ``escape`` marks a quote that belongs to the text: a backslash, as in files
    that Spark writes, or a second quote.  The files are searched once, here, for
    a field that spans lines, so that each use of the records reads them only once
    if there is none.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    counted = F.col("value") if escape == '"' else F.regexp_replace("value", re.escape(escape) + ".", "")
    odd = (F.length(counted) - F.length(F.replace(counted, F.lit('"'), F.lit("")))) % 2
    if text.where(odd == 1).isEmpty():
        return _without_blanks(text)
    lines = text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"), "value", odd.alias("odd"))
    splits = lines.groupBy("file", "split").agg(F.sum("odd").alias("in_split"))  # one row for each split
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("in_split").over(earlier), F.lit(0)))
    placed = lines.join(splits, ["file", "split"])
    untouched = (F.col("in_split") == 0) & (F.col("before") % 2 == 0)

    so_far = F.col("before") + F.sum("odd").over(Window.partitionBy("file", "split").orderBy("line"))
    numbered = placed.where(~untouched).withColumn("so_far", so_far)
    spans_lines = (F.col("so_far") % 2 == 1) | (F.col("odd") == 1)
    parts = F.array_sort(F.collect_list(F.struct("split", "line", "value")))
    joined = numbered.where(spans_lines).groupBy("file", F.ceil(F.col("so_far") / 2)).agg(
        F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("value"))
    records = placed.where(untouched).select("value").union(numbered.where(~spans_lines).select("value")).union(
        joined.select("value"))
    return _without_blanks(records)


def _without_blanks(records: DataFrame) -> DataFrame:
    """The records without carriage returns at their ends; blank ones are left out."""
    return records.select(F.rtrim("value", F.lit("\r")).alias("value")).where(F.trim("value") != "")


def read_quoted_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, **options: str) -> DataFrame:
    """Quoted CSV with a header in every file; without a schema all columns are text, named by the header.

    With a schema, fields are taken by position; values that do not fit become
    null.  Records equal to the header are left out.  ``options`` are those of
    Spark's CSV reader, among them ``escape``.
    """
    header = spark.read.text(path).where("_metadata.file_block_start = 0").first()
    names = next(csv.reader([header.value])) if header else []
    if schema is None:
        schema = StructType([StructField(name, StringType()) for name in names])
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not header:
        return spark.createDataFrame([], schema)
    fields = F.from_csv("value", F.lit(schema.toDDL()), options)
    is_header = F.replace("value", F.lit('"'), F.lit("")) == header.value.replace('"', "")
    return read_records(spark, path, options.get("escape", "\\")).where(~is_header).select(fields.alias("record")).select("record.*")
