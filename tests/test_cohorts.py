from cityledger.plans import cohorts


def test_load_census_strips_and_drops(spark):
    raw = spark.createDataFrame([
        (30, " Private", 1, " HS-grad", 9, " Never-married", " ?", " Own-child", " White", " Female", 0, 0, 40,
         " Ethmar", " >50K"),
        (31, " Private", 1, " HS-grad", 9, " Married", " x", " y", " White", " Male", 10, 0, 50, None, " <=50K"),
        (32, " Private", 1, " HS-grad", 9, " Married", " x", " y", " White", " Male", 0, 0, 30, " Ethmar", " >50K."),
    ], ", ".join(f"c{i} {t}" for i, t in enumerate(
        ["int", "string", "int", "string", "int", "string", "string", "string", "string", "string", "int", "int",
         "int", "string", "string"])))
    people = cohorts.load_census(raw)
    assert people.columns == [c for c in cohorts.CENSUS_COLUMNS if c != "fnlwgt"]
    rows = people.collect()
    assert len(rows) == 2 and rows[0]["occupation"] == "?" and rows[0]["workclass"] == "Private"
    assert {r["race"]: r["ratio"] for r in cohorts.sex_ratio(people).collect()} == {"White": 1.0}
    share = {r["education"]: r["share"] for r in cohorts.high_earner_share(people).collect()}
    assert share == {"HS-grad": 1.0}
    ages = [(r["rank"], r["age"], r["rate"]) for r in cohorts.top_earning_ages(people).collect()]
    assert ages == [(1, 30, 1.0), (2, 32, 0.0)]


def test_sql_and_dataframe_forms_agree(spark):
    from cityledger.sources.files import read_table
    from tests.compare import data_dir
    people = cohorts.load_census(read_table(spark, data_dir("sf0.01"), "census_people"))
    a = {r["education"]: r["share"] for r in cohorts.high_earner_share(people).collect()}
    b = {r["education"]: r["share"] for r in cohorts.high_earner_share_sql(people).collect()}
    assert a == b
