"""Raw exports made up for the tests: broken, incomplete and odd records."""

import pytest
from pyspark.sql import DataFrameReader

from cityledger.plans import raw_files
from cityledger.plans.catalog import MOVIES_SCHEMA
from cityledger.plans.cohorts import CENSUS_COLUMNS
from cityledger.plans.rentals import RENTAL_COLUMNS


@pytest.fixture
def exports(tmp_path):
    census = ["61, Harbour, 11, Certificate, 4, Engaged, Diver, Lodger, Green, Male, 12, 0, 9, Ethmar, <=50K",
              "61, Harbour,, Certificate, 4, Engaged, Diver, Lodger, Green, Male, 12, 0, 9, Ethmar, <=50K",
              "old, Harbour, 11, Certificate, 4, Engaged, Diver, Lodger, Green, Male, 12, 0, 9, Ethmar, <=50K",
              "61,  , 11, Certificate, 4, Engaged, Diver, Lodger, Green, Male, 12, 0, 9, Ethmar, <=50K"]
    good = '600,"2019-02-01 08:00:00.0000","2019-02-01 08:10:00.0000",3,"Main St, North",1.5,2.5,4," ",1.5,2.5,7,"Customer",,'
    rentals = [",".join(RENTAL_COLUMNS), good, good, good.replace("08:00:00.0000", "08:00:00.00"), good.replace("02-01 08:10", "02-30 08:10")]
    names = [field.split()[0] for field in MOVIES_SCHEMA.split(",")]
    movies = ["{" + ", ".join(f'"{n}": null' for n in names) + "}", '{"Title": "A"}', '{"Title":']
    texts = raw_files.TEXT_END.join(["1\na\r\n\rb\n", "2\n", "3\n\n", "4\n \nx"]) + raw_files.TEXT_END
    for name, content in {"census": census, "rentals": rentals, "movies": movies}.items():
        (tmp_path / name).write_text("\n".join(content) + "\n")
    (tmp_path / "texts").write_bytes(texts.encode())
    return tmp_path


def run(spark, folder):
    return raw_files.import_raw_files(spark, *(str(folder / n) for n in ("census", "rentals", "movies", "texts", "out")))


def test_counts_tables_and_quarantine(spark, exports):
    report = {r.source: (r.rows_read, r.rows_loaded, r.rows_rejected, r.missing_values) for r in run(spark, exports).collect()}
    assert report == {"census": (4, 2, 2, 0), "rentals": (4, 2, 2, 6), "movies": (3, 2, 1, 27), "texts": (6, 6, 0, 3)}
    table = lambda name: spark.read.parquet(str(exports / "out" / name))
    assert {r.age for r in table("quarantine/census").collect()} == {"old", "61"}
    assert table("census").schema["age"].dataType.typeName() == "integer" and table("census").first().workclass == "Harbour"
    assert table("rentals").schema["start_time"].dataType.typeName() == "timestamp_ntz"
    assert table("quarantine/movies").first().value == '{"Title":'
    assert {tuple(r) for r in table("texts").collect()} == {
        ("1", 0, "a"), ("1", 1, ""), ("1", 2, "b"), ("3", 0, ""), ("4", 0, " "), ("4", 1, "x")}


@pytest.mark.parametrize("source, content", [
    ("census", ",".join("x" * (len(CENSUS_COLUMNS) - 1))), ("rentals", ",".join(RENTAL_COLUMNS[1:])), ("movies", '{"Title": "A"}')])
def test_a_source_without_an_expected_column_is_refused(spark, exports, source, content):
    (exports / source).write_text(content + "\n")
    with pytest.raises(ValueError, match="fields instead of|missing columns"):
        run(spark, exports)
    assert not (exports / "out").exists()


def test_tables_are_counted_while_they_are_written(spark, exports, monkeypatch):
    read = []
    parquet = DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda reader, *paths, **options: read.append(paths) or parquet(reader, *paths, **options))
    assert run(spark, exports).count() == 4 and read == []


def test_sources_without_rejected_records_or_texts(spark, exports):
    names = [field.split()[0] for field in MOVIES_SCHEMA.split(",")]
    # Records made up for the test: the last field is first named after a thousand others.
    (exports / "movies").write_text('{"Title": "A"}\n' * 1001 + "{" + ", ".join(f'"{n}": null' for n in names) + "}\n")
    (exports / "texts").write_text("")
    report = {r.source: (r.rows_read, r.rows_loaded, r.rows_rejected, r.missing_values) for r in run(spark, exports).collect()}
    assert report["texts"] == (0, 0, 0, 0) and report["movies"] == (1002, 1002, 0, 1001 * (len(names) - 1) + len(names))
    assert spark.read.parquet(str(exports / "out/texts")).columns == ["document", "position", "line"]
    assert spark.read.parquet(str(exports / "out/quarantine/movies")).count() == 0
