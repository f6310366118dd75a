import random
import statistics

import pytest
from pyspark.sql import functions as F

from cityledger.operators.joins import attach_group_aggregate, membership_join, pair_join
from cityledger.operators.ordered import with_positions
from cityledger.operators.ranking import arg_extrema, median_by, top_k


def test_membership_join_known_answer(spark):
    owners = spark.createDataFrame([(0, [0]), (1, [1]), (2, [1, 5]), (3, [3])], "id long, ids array<long>")
    items = spark.createDataFrame([(0,), (1,), (2,), (3,), (5,)], "id long")
    got = {tuple(r) for r in membership_join(owners, "id", "ids", items, "id").collect()}
    assert got == {(0, 0), (1, 1), (2, 1), (2, 5), (3, 3), (None, 2)}


def test_membership_join_partly_matched_empty_and_repeated_ids(spark):
    owners = spark.createDataFrame([(0, [7, 7, 1]), (1, []), (2, None), (3, [9])], "id long, ids array<long>")
    items = spark.createDataFrame([(1,), (4,)], "id long")
    rows = membership_join(owners, "id", "ids", items, "id").collect()
    got = sorted(tuple(r) for r in rows if r[0] is not None)
    assert got == [(0, 1), (1, None), (2, None), (3, None)]
    assert [tuple(r) for r in rows if r[0] is None] == [(None, 4)]


def test_pair_join_keeps_whole_records(spark):
    members = spark.createDataFrame([(0, "a", 0), (1, "b", 1), (2, "c", 2), (3, "d", 3)], "id long, name string, g long")
    groups = spark.createDataFrame([(0, "x"), (1, "y"), (3, "z"), (4, "w")], "id long, name string")
    got = sorted((r["left"]["id"], r["right"]["id"]) for r in pair_join(members, groups, "g", "id").collect())
    assert got == [(0, 0), (1, 1), (3, 3)]


def test_top_k_breaks_ties_and_ranks(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", 1)], "k string, v int")
    got = [tuple(r) for r in top_k(df, [F.col("v").desc(), F.col("k")], 3).select("rank", "k").collect()]
    assert got == [(1, "b"), (2, "c"), (3, "a")]


def test_arg_extrema_ties_to_smaller_key_and_empty(spark):
    df = spark.createDataFrame([(5, 10), (2, 10), (9, 1), (4, 1), (7, None)], "k long, v long")
    got = {r["extreme"]: (r["k"], r["v"]) for r in arg_extrema(df, "k", "v").collect()}
    assert got == {"most": (2, 10), "least": (4, 1)}
    assert arg_extrema(df.filter("false"), "k", "v").count() == 0


def test_attach_group_aggregate_keeps_null_keys_and_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), (None, 5), (None, 7), ("b", 2)], "k string, v int")
    got = sorted((r["k"] or "", r["v"], r["m"]) for r in
                 attach_group_aggregate(df, ["k"], [F.avg("v").alias("m")]).collect())
    assert got == [("", 5, 6.0), ("", 7, 6.0), ("a", 1, 2.0), ("a", 3, 2.0), ("b", 2, 2.0)]


def test_membership_with_a_popular_item_and_empty_lists(spark):
    owners = spark.createDataFrame([(k, [1, k] if k % 2 else []) for k in range(40)] + [(40, None), (41, [None, 99])],
                                   "id int, items array<int>")
    items = spark.createDataFrame([(1,), (3,), (77,)], "item int")
    got = {tuple(r) for r in membership_join(owners, "id", "items", items, "item").collect()}
    assert got == ({(k, 1) for k in range(1, 40, 2)} | {(3, 3)} | {(k, None) for k in range(0, 42, 2)} | {(41, None)}
                   | {(None, 77)})


def test_conform_checks_names_and_casts(spark):
    import pytest
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from cityledger.operators.relational import conform
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    df = spark.createDataFrame([("x", 1, 2)], "name string, id int, extra int")
    out = conform(df, schema)
    assert out.columns == ["id", "name"] and out.schema["id"].dataType == LongType()
    with pytest.raises(ValueError):
        conform(df.drop("name"), schema)


def test_exclude_values_keeps_other_duplicates(spark):
    from cityledger.operators.relational import exclude_values
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), ("c",)], "w string")
    stop = spark.createDataFrame([("b",), ("b",), ("z",)], "w string")
    assert sorted(r[0] for r in exclude_values(df, "w", stop).collect()) == ["a", "a", "c"]


def test_medians_of_keys_with_many_values(spark):
    """The search by histograms gives the medians of Python, with a hot key, repeats, nulls and far outliers."""
    pick = random.Random(4)
    rows = [(key, pick.choice([float(pick.randrange(50)), pick.uniform(-9, 9), 1e12, -1e9]))
            for key, n in (("hot", 3000), ("odd", 31), ("even", 40), (None, 25)) for _ in range(n)]
    rows += [("one", 2.5), ("none", None), ("two", 1.0), ("two", 2.0), ("same", 7.0), ("same", 7.0), ("odd", None)]
    df = spark.createDataFrame(rows, "key string, value double")
    expected = {key: statistics.median(values) if values else None for key in {r[0] for r in rows}
                for values in [[v for k, v in rows if k == key and v is not None]]}
    for most_values in (1_000_000, 20, 0):
        found = median_by(df, "key", "value", most_values).collect()
        assert len(found) == len(expected) and {r.key: r["median"] for r in found} == pytest.approx(expected)


def test_positions_are_gapless_and_follow_the_order(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("v"))
    rows = with_positions(df, [F.col("v").desc()]).collect()
    assert sorted(r.position for r in rows) == list(range(5000)) and all(r.position == 4999 - r.v for r in rows)
    assert with_positions(df.limit(0), [F.col("v")]).collect() == []
