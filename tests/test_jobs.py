"""Jobs that write tables: rentals and census ingestion, history versions."""

from pyspark.sql import functions as F

from cityledger.plans import cohorts, rentals, salaries
from cityledger.sources.files import table_path
from tests.compare import data_dir


def test_ingest_rentals_writes_typed_and_quarantine(spark, tmp_path):
    src = table_path(data_dir("odd"), "bike_rentals")
    typed_out, bad_out = str(tmp_path / "typed"), str(tmp_path / "quarantine")
    rentals.ingest_rentals(spark, src, typed_out, bad_out)
    raw = spark.read.parquet(src)
    typed, bad = spark.read.parquet(typed_out), spark.read.parquet(bad_out)
    assert typed.count() + bad.count() == raw.count()
    assert bad.count() > 0
    assert typed.schema["end_time"].dataType.typeName() == "timestamp_ntz"
    assert bad.filter(F.col("start_time").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{4}$")
                      & F.col("end_time").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{4}$")).count() == 0


def test_ingest_census_writes_clean_table(spark, tmp_path):
    src = table_path(data_dir("odd"), "census_people")
    out = str(tmp_path / "census")
    cohorts.ingest_census(spark, src, out)
    clean = spark.read.parquet(out)
    assert "fnlwgt" not in clean.columns
    assert clean.count() == cohorts.load_census(spark.read.parquet(src)).count()
    assert clean.filter(F.col("sex").startswith(" ")).count() == 0


def test_history_versions_are_separate_folders(spark, tmp_path):
    h = spark.createDataFrame([("A", 2000, 1.0)], "name string, year int, salary double")
    p1 = salaries.write_history_version(h, str(tmp_path / "history"), 1)
    patched = salaries.patch_history(h, F.col("name") == "A",
                                     spark.createDataFrame([("B", 2001, 2.0)], "name string, year int, salary double"))
    p2 = salaries.write_history_version(patched, str(tmp_path / "history"), 2)
    assert spark.read.parquet(p1).first()["name"] == "A"
    assert spark.read.parquet(p2).first()["name"] == "B"
    both = spark.read.parquet(str(tmp_path / "history"))
    assert sorted(r["version"] for r in both.select("version").collect()) == [1, 2]


def test_ingest_from_csv_exports(spark, tmp_path):
    rentals_csv = tmp_path / "rentals.csv"
    # Made-up export lines for the test: a quoted comma in a station name, an unreadable time, empty fields.
    rentals_csv.write_text(
        "duration_sec,start_time,end_time,start_station_id,start_station_name,start_station_latitude,"
        "start_station_longitude,end_station_id,end_station_name,end_station_latitude,end_station_longitude,"
        "bike_id,user_type,member_birth_year,member_gender\n"
        '600,"2019-02-01 08:00:00.0000","2019-02-01 08:10:00.0000",3,"Main St, North",44.9,-93.2,4,"Elm",44.9,'
        '-93.3,7,"Subscriber",1980,"Female"\n'
        '300,"2/14/2019 8:05","2019-02-14 08:10:00.0000",,,44.9,-93.2,4,"Elm",44.9,-93.3,8,"Customer",,\n')
    rentals.ingest_rentals(spark, str(rentals_csv), str(tmp_path / "typed"), str(tmp_path / "bad"), "csv")
    typed = spark.read.parquet(str(tmp_path / "typed")).collect()
    assert len(typed) == 1 and typed[0]["start_station_name"] == "Main St, North"
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert len(bad) == 1 and bad[0]["start_station_id"] is None and bad[0]["member_birth_year"] is None

    census_csv = tmp_path / "adult.data"
    # Made-up census lines for the test, positional with leading blanks; the second has a missing age.
    census_csv.write_text("61, Harbour-office, 11, Certificate, 4, Engaged, Diver, Lodger, Green,"
                          " Male, 12, 0, 9, Ethmar, <=50K\n"
                          ", Private, 1, HS-grad, 9, Married, ?, Husband, White, Male, 0, 0, 40, Ethmar, >50K\n")
    cohorts.ingest_census(spark, str(census_csv), str(tmp_path / "census"), "csv")
    rows = spark.read.parquet(str(tmp_path / "census")).collect()
    assert len(rows) == 1 and rows[0]["workclass"] == "Harbour-office" and rows[0]["capital_gain"] == 12
