"""Import of raw exports: census CSV, rental CSV, film JSON Lines and bundles of texts.

Every source ends up as a typed table; records that cannot be read go to a
quarantine table in the form they came in, so nothing is lost and a repaired
export can be compared with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cityledger.plans.catalog import MOVIES_SCHEMA
from cityledger.plans.cohorts import CENSUS_COLUMNS, CENSUS_SCHEMA, load_census
from cityledger.plans.rentals import RENTAL_SCHEMA, parse_rentals
from cityledger.plans.text import lines as split_lines
from cityledger.sources.files import read_lines, write_parquet
from cityledger.sources.quoted_csv import read_quoted_csv

TEXT_END = "\x1e\n"  # between the texts of a bundle
FIRST_FIELDS = 1000  # field names to look at before a search of all films


def _fields(schema: str, skip: str = "") -> dict[str, Column]:
    """The columns cast from text to the declared types; what does not fit becomes null."""
    return {f.name: F.col(f.name) if isinstance(f.dataType, StringType) else F.col(f.name).try_cast(f.dataType)
            for f in StructType.fromDDL(schema) if f.name != skip}


def _missing(value: Column) -> Column:
    """Null, or text without anything but spaces and tabs."""
    return value.isNull() | (F.ltrim(value.cast("string"), F.lit(" \t")) == "")


def split_census(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned, rejected) census records of a positional export; a record may miss nothing but fnlwgt."""
    if len(raw.columns) != len(CENSUS_COLUMNS):
        raise ValueError(f"census records have {len(raw.columns)} fields instead of {len(CENSUS_COLUMNS)}")
    named = raw.toDF(*CENSUS_COLUMNS)
    incomplete = reduce(Column.__or__, map(_missing, _fields(CENSUS_SCHEMA, skip="fnlwgt").values()))
    return load_census(named.where(~incomplete).withColumns(_fields(CENSUS_SCHEMA))), named.where(incomplete)


def split_rentals(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed, rejected) rentals of an export; both times must be readable."""
    loaded, rejected = parse_rentals(raw)
    return loaded.withColumns(_fields(RENTAL_SCHEMA)), rejected


def split_movies(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed, rejected) films of JSON Lines; a broken line or a value of another type rejects the record.

    A field that no record names is missing from the source, which is refused.
    """
    fields = StructType.fromDDL(MOVIES_SCHEMA).names
    named = lines.select(F.explode(F.json_object_keys("value")).alias("field")).where(F.col("field").isin(fields))
    absent = set(fields) - {row.field for row in named.take(FIRST_FIELDS)}
    if absent:  # the first records do not name every field, so look through all of them
        absent = set(fields) - {row.field for row in named.distinct().collect()}  # at most one row for each expected field
    if absent:
        raise ValueError(f"films are missing columns {sorted(absent)}")
    read = lines.select("value", F.from_json("value", f"{MOVIES_SCHEMA}, broken string",
                                             {"columnNameOfCorruptRecord": "broken"}).alias("film"))
    broken = F.col("film").isNull() | F.col("film.broken").isNotNull()
    return read.where(~broken).select("film.*").drop("broken"), read.where(broken).select("value")


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Texts of bundles as (document, text): many to a file, each after a line with its document's name."""
    parts = F.split("value", "\n", 2)
    return spark.read.option("lineSep", TEXT_END).text(path).select(parts[0].alias("document"), parts[1].alias("text"))


def text_lines(documents: DataFrame) -> DataFrame:
    """Every line of every text with its document and its position from 0; a final line end starts no further line."""
    text = F.col("text")
    line_end = F.when(text.endswith("\r\n"), 2).when(text.endswith("\n") | text.endswith("\r"), 1).otherwise(0)
    body = F.left(text, F.length(text) - line_end)
    return documents.select("document", F.posexplode(F.when(text != "", split_lines(body))).alias("position", "line"))


def _write_counted(rows: DataFrame, path: str, missing: Column) -> tuple[int, int]:
    """Write the rows as Parquet; returns their number and the sum of ``missing``, counted on the way."""
    counts = Observation()
    write_parquet(rows.observe(counts, F.count(F.lit(1)).alias("rows"), F.sum(missing).alias("missing")), path)
    return counts.get["rows"], counts.get["missing"] or 0


def import_raw_files(spark: SparkSession, census_path: str, rentals_path: str, movies_path: str, texts_path: str,
                     output_path: str) -> DataFrame:
    """Write each source's typed table and rejected records below ``output_path`` and return the counts.

    One row per source: records read, loaded and rejected, and missing values in
    loaded records.  A source that lacks an expected column is refused before
    anything is written.
    """
    sources = {
        "census": split_census(spark.read.csv(census_path)),
        "rentals": split_rentals(read_quoted_csv(spark, rentals_path)),
        "movies": split_movies(read_lines(spark, movies_path)),
        "texts": (text_lines(read_texts(spark, texts_path)), None),
    }
    report = []
    for name, (loaded, rejected) in sources.items():
        missing = reduce(Column.__add__, [_missing(F.col(c)).cast("long") for c in loaded.columns if c not in ("document", "position")])
        n_loaded, n_missing = _write_counted(loaded, f"{output_path}/{name}", missing)
        n_rejected = 0
        if rejected is not None:
            n_rejected, _ = _write_counted(rejected, f"{output_path}/quarantine/{name}", F.lit(0))
        report.append((name, n_loaded + n_rejected, n_loaded, n_rejected, n_missing))
    return spark.createDataFrame(report, "source string, rows_read long, rows_loaded long, rows_rejected long, missing_values long")
