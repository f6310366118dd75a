"""File sources and sinks.

Each reader returns a lazy DataFrame; schemas are declared where the data has
a contract so no inference pass runs over large inputs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cityledger.sources.quoted_csv import read_quoted_csv


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet table per name."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan Parquet with its stored schema; filters and projections push down."""
    return spark.read.parquet(path)


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail early, naming the missing columns, when ``df`` lacks any of ``columns``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} is missing columns {missing}; it has {df.columns}")
    return df


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True) -> DataFrame:
    """CSV with a header line; types are inferred only when no schema is given."""
    reader = spark.read.option("header", header)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_headerless_csv(spark: SparkSession, path: str, names: Sequence[str],
                        schema: StructType | str | None = None) -> DataFrame:
    """Positional CSV without a header: names the columns, trims leading blanks."""
    reader = spark.read.option("header", False).option("ignoreLeadingWhiteSpace", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path).toDF(*names)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines, one object per line; malformed lines become null rows."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_strict(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON Lines with a declared schema that fails the whole job on any bad record.

    A line that is not an object, or holds a field of the wrong type, raises
    when the data is read instead of turning into nulls.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``value``."""
    return spark.read.text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per text file (``path``, ``text``), keeping line order inside each file."""
    from pyspark.sql import functions as F
    return (spark.read.text(path, wholetext=True)
            .select(F.input_file_name().alias("path"), F.col("value").alias("text")))


def read_typed_csv(spark: SparkSession, path: str, schema: StructType | str,
                   timestamp_ntz_format: str | None = None) -> DataFrame:
    """Quoted CSV with a header, cast to a declared schema in the reader.

    Missing fields are nulls, never sentinels; quoted commas and line breaks stay inside fields.
    """
    options = {"timestampNTZFormat": timestamp_ntz_format} if timestamp_ntz_format else {}
    return read_quoted_csv(spark, path, schema, **options)


def from_rows(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """A small table from literal rows with a declared schema."""
    return spark.createDataFrame(rows, schema)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing the output folder.

    ``single_file`` funnels the rows through one task; use it only for results
    of a known small size such as a one-row total.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet, replacing the output folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
