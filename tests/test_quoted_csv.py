"""Quoted CSV with line breaks in fields, on files made up for the test that Spark cuts into many splits."""

import csv
import random

import pytest

from cityledger.plans import rentals
from cityledger.sources.quoted_csv import read_quoted_csv


@pytest.fixture
def small_splits(spark):
    """Splits of 700 bytes, so that records and even single fields lie across them."""
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_matches_a_sequential_reader(spark, tmp_path, small_splits, line_end):
    pick, written = random.Random(3), []
    pieces = ["plain", "a,b", "two\nlines", "\n", 'say "no"', "x" * 50, "é\n\nü", "many\n" * 300]
    for number in range(3):
        with open(tmp_path / f"part-{number}.csv", "w", newline="") as file:
            writer = csv.writer(file, quoting=csv.QUOTE_ALL if number else csv.QUOTE_MINIMAL, lineterminator=line_end)
            writer.writerow(["id", "name", "note"])
            for k in range(120):
                row = (str(1000 * number + k), pick.choice(pieces[:-1]), pick.choice(pieces if k % 40 == 7 else pieces[:3]))
                writer.writerow(row)
                written.append(row)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    found = read_quoted_csv(spark, str(tmp_path), "id int, name string, note string", escape='"').collect()
    assert sorted((str(r.id), r.name, r.note) for r in found) == sorted(written)
    assert read_quoted_csv(spark, str(tmp_path)).columns == ["id", "name", "note"]


def test_rental_with_a_line_break_in_a_station_name(spark, tmp_path):
    row = '600,2019-02-01 08:00:00.0000,2019-02-01 08:10:00.0000,3,"Main St,\nNorth ""Gate""",1.5,2.5,4,,1.5,2.5,7,Customer,,'
    (tmp_path / "rentals.csv").write_text("\n".join([",".join(rentals.RENTAL_COLUMNS), row, "", row]) + "\n")
    typed, rejected = rentals.parse_rentals(rentals.read_rental_export(spark, str(tmp_path)))
    assert rejected.count() == 0
    assert [(r.start_station_name.split(",")[1][:6], r.bike_id, r.member_gender) for r in typed.collect()] == [("\nNorth", 7, None)] * 2


def test_empty_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    assert read_quoted_csv(spark, str(tmp_path), "id int").collect() == []


def test_records_on_one_line_each_are_read_in_one_scan(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name\n1,"say \\"no\\""\n\n2,\\"\n3,"a,b"\r\n')
    found = read_quoted_csv(spark, str(tmp_path), "id int, name string")
    assert [(r.id, r.name) for r in found.collect()] == [(1, 'say "no"'), (2, '\\"'), (3, "a,b")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
