"""Round trips through fresh temporary folders for the file sources and sinks."""

import datetime as dt

from cityledger.plans import cohorts
from cityledger.sources import files


def test_typed_csv_keeps_quoted_commas_and_parses_times(spark, tmp_path):
    path = tmp_path / "rentals.csv"
    # Made-up rental lines for the test; the station name holds a quoted comma.
    path.write_text('duration_sec,start_time,start_station_name,bike_id\n'
                    '60,2019-02-01 08:00:00.1234,"Main St, North",7\n'
                    ',2019-02-01 09:00:00.0000,,8\n')
    df = files.read_typed_csv(spark, str(path), "duration_sec int, start_time timestamp_ntz, "
                              "start_station_name string, bike_id bigint", "yyyy-MM-dd HH:mm:ss.SSSS")
    rows = df.orderBy("bike_id").collect()
    assert rows[0]["start_station_name"] == "Main St, North"
    assert rows[0]["start_time"] == dt.datetime(2019, 2, 1, 8, 0, 0, 123400)
    assert rows[1]["duration_sec"] is None and rows[1]["start_station_name"] is None


def test_headerless_csv_names_columns_and_trims_leading_blanks(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text("39, State-gov, 77516\n50, Self-emp, 83311\n")
    df = files.read_headerless_csv(spark, str(path), ["age", "workclass", "fnlwgt"],
                                   "a int, b string, c int")
    assert df.columns == ["age", "workclass", "fnlwgt"]
    assert [r["workclass"] for r in df.orderBy("age").collect()] == ["State-gov", "Self-emp"]


def test_csv_sink_round_trip_and_overwrite(spark, tmp_path):
    out = str(tmp_path / "out")
    df = spark.createDataFrame([(1, "a,b"), (2, None)], "id int, s string")
    files.write_csv(df, out, single_file=True)
    files.write_csv(df.filter("id = 1"), out, single_file=True)
    back = files.read_csv(spark, out, "id int, s string").collect()
    assert [tuple(r) for r in back] == [(1, "a,b")]
    inferred = files.read_csv(spark, out)
    assert inferred.schema["id"].dataType.typeName() == "integer"


def test_lines_and_whole_documents(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "one.txt").write_text("Title\n\nChapter 1\nIt began.\n")
    (folder / "two.txt").write_text("Other\nText")
    assert files.read_lines(spark, str(folder)).count() == 6
    docs = {r["path"].rsplit("/", 1)[-1]: r["text"] for r in files.read_documents(spark, str(folder)).collect()}
    assert docs == {"one.txt": "Title\n\nChapter 1\nIt began.\n", "two.txt": "Other\nText"}


def test_parquet_sink_and_required_columns(spark, tmp_path):
    import pytest
    out = str(tmp_path / "p")
    files.write_parquet(spark.createDataFrame([(1, "x")], "id int, part string"), out, partition_by=["part"])
    back = files.read_parquet(spark, out)
    assert sorted(back.columns) == ["id", "part"]
    with pytest.raises(ValueError):
        files.require_columns(back, ["id", "missing"])


def test_sex_ratio_without_men_is_null(spark):
    people = spark.createDataFrame([("A", "Female"), ("A", "Female"), ("B", "Male"), ("B", "Female"), ("C", "Other")],
                                   "race string, sex string")
    got = {r["race"]: r["ratio"] for r in cohorts.sex_ratio(people).collect()}
    assert got == {"A": None, "B": 1.0, "C": None}
