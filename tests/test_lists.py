from cityledger.plans import lists


def test_name_lists_known_answers(spark):
    df = spark.createDataFrame([("A", ["abcd", "abc", "abcdef"]), ("B", ["abcdefgh", "abcdefg"])],
                               "key string, names array<string>")
    ll = {r["key"]: r for r in lists.list_lengths(df).collect()}
    assert (ll["A"]["n_names"], ll["B"]["n_names"]) == (3, 2)
    assert (ll["A"]["total_length"], ll["B"]["total_length"]) == (13, 15)
    assert ll["A"]["name_lengths"] == [4, 3, 6]
    assert {r["key"]: r["product"] for r in lists.length_product(df).collect()} == {"A": 72.0, "B": 56.0}
    assert {r["key"]: r["total"] for r in lists.length_total(df).collect()} == {"A": 13, "B": 15}
    assert lists.elements_with_list(df).count() == 5
    assert sorted(r["length"] for r in lists.elements_with_length(df).collect()) == [3, 4, 6, 7, 8]


def test_parity_labels_and_flatten(spark):
    df = spark.createDataFrame([(1, [0, 1, 2, 3, 4]), (2, [5, 6, 7, 8, 9]), (3, [])], "key long, values array<int>")
    got = {r["key"]: "".join(r["labels"]) for r in lists.parity_labels(df).collect()}
    assert got == {1: "PNPNP", 2: "NPNPN", 3: ""}
    assert sorted(r["value"] for r in lists.flatten_lists(df, add=1).collect()) == list(range(1, 11))


def test_regrouping(spark):
    df = spark.createDataFrame([(3,), (2,), (1,), (2,)], "v long")
    got = {r["parity"]: r["values"] for r in lists.group_by_parity(df, "v").collect()}
    assert got == {"even": [2, 2], "odd": [1, 3]}
    names = spark.createDataFrame([("bob",), ("Bo",), ("bo",), ("",), (None,)], "n string")
    got = {r["initial"]: [tuple(e) for e in r["entries"]] for r in lists.group_by_initial(names, "n").collect()}
    assert got == {"b": [("bo", 2), ("bob", 3)], "B": [("Bo", 2)]}
