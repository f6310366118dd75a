import json

import pytest

from cityledger.plans import catalog

CARS = catalog.CARS_SCHEMA


def _cars(spark, names):
    return spark.createDataFrame([(n, 1.0, 4, 1.0, hp, 1, 1.0, "1970-01-01", "USA") for n, hp in names], CARS)


def test_extract_keyword_earliest_then_list_order(spark):
    cars = _cars(spark, [("vw rabbit volvo", 1), ("volvo 144", 2), ("VW BUS", 3), ("ford", 4), ("bmw 2002", None)])
    got = [tuple(r) for r in catalog.extract_keyword(cars).collect()]
    assert got == [("vw rabbit volvo", "vw"), ("volvo 144", "volvo"), ("bmw 2002", "bmw")]
    tie = [tuple(r) for r in catalog.extract_keyword(cars, ["volv", "volvo"]).collect()]
    assert tie == [("vw rabbit volvo", "volv"), ("volvo 144", "volv")]
    assert catalog.extract_keyword(cars, []).count() == 0
    assert catalog.filter_keywords(cars, []).count() == 0
    assert catalog.filter_keywords(cars).count() == 3


def test_mean_horsepower_counts_missing_as_zero(spark):
    cars = _cars(spark, [("a", 100), ("b", None), ("c", 51)])
    assert catalog.mean_horsepower(cars).first()["mean_hp"] == 50
    assert catalog.mean_horsepower(cars.filter("false")).first()["mean_hp"] is None


def test_strict_json_load_fails_on_bad_record(spark, tmp_path):
    good = {"Name": "a", "Miles_per_Gallon": None, "Cylinders": 4, "Displacement": 1.0, "Horsepower": None,
            "Weight_in_lbs": 1, "Acceleration": 1.0, "Year": "1970-01-01", "Origin": "USA"}
    ok = tmp_path / "ok.json"
    ok.write_text(json.dumps(good) + "\n" + json.dumps(good) + "\n")
    assert catalog.load_cars_strict(spark, str(ok)).count() == 2
    bad = tmp_path / "bad.json"
    # A deliberately broken record, made up for the test.
    bad.write_text(json.dumps(good) + "\n" + json.dumps({**good, "Cylinders": "four"}) + "\n")
    with pytest.raises(Exception):
        catalog.load_cars_strict(spark, str(bad)).collect()
    worse = tmp_path / "worse.json"
    worse.write_text(json.dumps(good) + "\n{not json\n")
    with pytest.raises(Exception):
        catalog.load_cars_strict(spark, str(worse)).collect()


def test_movie_revenue_one_row_per_movie(spark):
    movies = spark.createDataFrame(
        [("X", None, 10, 20, "7-Aug-98"), ("X", 5, None, None, "01-Jan-20"), (None, None, None, None, None)],
        "Title string, US_DVD_Sales bigint, US_Gross bigint, Worldwide_Gross bigint, Release_Date string")
    got = sorted((r["revenue"], str(r["release_date"])) for r in catalog.movie_revenue(movies).collect())
    assert got == [(0, "None"), (5, "1920-01-01"), (30, "1998-08-07")]
    assert catalog.total_revenue(movies).first()["total_revenue"] == 35


def test_movies_json_round_trip(spark, tmp_path):
    from cityledger.sources.files import read_table
    from tests.compare import data_dir
    movies = read_table(spark, data_dir("odd"), "movies")
    path = str(tmp_path / "movies")
    movies.write.json(path)
    back = catalog.read_movies(spark, path)
    assert back.columns == movies.columns
    assert back.exceptAll(movies).count() == 0 and movies.exceptAll(back).count() == 0
