"""Versioned tables: corrections write only the partitions that they change."""

from pyspark.sql import functions as F

from cityledger.sources import versions

SCHEMA = "name string, year int, salary double"


def test_a_correction_writes_only_the_changed_years(spark, tmp_path):
    root, rows = str(tmp_path / "table"), [("Ann", 2001, 1.0), ("Bob", 2001, 2.0), ("Ann", 2002, 3.0), ("Bob", None, None), ("Cy", 2003, 5.0)]
    first = versions.write_first_version(spark.createDataFrame(rows, SCHEMA), root, "year")
    added = [("Dee", 2002, 7.0), ("Dee", 2004, 8.0)]
    second = versions.correct_version(spark, root, first, "year", F.col("name") == "Cy", spark.createDataFrame(added, SCHEMA))
    rewritten = versions.read_version(spark, root, second).select("year", F.col("_metadata.file_path").alias("file")).distinct().collect()
    assert {r.year for r in rewritten if "version=2" in r.file} == {2002, 2004}

    third = versions.correct_version(spark, root, second, "year", F.col("year").isNull() | (F.col("salary") == 1), spark.createDataFrame([], SCHEMA))
    contents = [sorted(map(tuple, versions.read_version(spark, root, v).collect()), key=repr) for v in (first, second, third)]
    assert contents[0] == sorted(rows, key=repr)
    assert contents[1] == sorted(rows[:4] + added, key=repr)
    assert contents[2] == sorted(rows[1:3] + added, key=repr)


def test_empty_table(spark, tmp_path):
    root, nothing = str(tmp_path / "table"), spark.createDataFrame([], SCHEMA)
    first = versions.write_first_version(nothing, root, "year")
    assert versions.read_version(spark, root, first).collect() == []
    second = versions.correct_version(spark, root, first, "year", F.lit(True), spark.createDataFrame([("Ann", 1, 1.0)], SCHEMA))
    assert versions.read_version(spark, root, second).count() == 1
