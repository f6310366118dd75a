from cityledger.plans import text


def _docs(spark, texts):
    # Made-up document texts for the tests.
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_strip_header_removes_recurring_title_lines(spark):
    docs = _docs(spark, ["Title\nBy Me\nbody one\nTitle\nbody two", "only\r\nheader", "", None])
    got = {r["doc_id"]: r["text"] for r in text.strip_header(docs, n=2).collect()}
    assert got == {0: "body one\nbody two", 1: "", 2: "", 3: None}


def test_strip_headings(spark):
    docs = _docs(spark, ["Chapter IV. The Sea\n\n  \nIt was calm.\n  PART 2\nBook of days\nchapter x"])
    assert text.strip_headings(docs).first()["text"] == "It was calm.\nBook of days"


def test_split_token_count_rules(spark):
    body = "\n".join(["h1", "h2", "h3", "h4", "h5", "h6", "", "...", ",a b,", "Étion x"])
    docs = _docs(spark, [body, None, "a"])
    got = {r["doc_id"]: r["n_tokens"] for r in text.split_token_count(docs).collect()}
    # empty line 1, separators only 0, leading separator counts 3, accented letter separates 3
    assert got == {0: 1 + 0 + 3 + 3, 1: 0, 2: 0}


def test_words_are_ascii_runs_of_lowercased_body(spark):
    docs = _docs(spark, ["h\nh\nh\nh\nh\nh\nThe whale, the WHALES; Étion whale2"])
    assert text.word_count(docs).first()["n_words"] == 6
    assert text.term_count(docs, "Whale").first()["n"] == 2
    assert text.term_count(docs, "kraken").first()["n"] == 0
    top = [(r["word"], r["n"]) for r in text.top_words(docs, k=2).collect()]
    assert top == [("the", 2), ("whale", 2)]
    assert text.vocabulary_size(docs).first()["n_distinct"] == 4


def test_token_and_term_counts_against_brute_force(spark):
    import re

    from pyspark.sql import functions as F

    from cityledger.sources.files import read_table
    from tests.compare import data_dir

    docs = read_table(spark, data_dir("sf0.001"), "documents")

    def tokens(body_lines):
        total = 0
        for line in body_lines:
            if line == "":
                total += 1
                continue
            pieces = re.split("[^A-Za-z0-9_]+", line)
            while pieces and pieces[-1] == "":
                pieces.pop()
            total += len(pieces)
        return total

    want = {}
    for r in docs.collect():
        if r["text"] is None:
            want[r["doc_id"]] = 0
            continue
        ls = re.split(r"\r\n|\r|\n", r["text"])
        head = set(ls[:6])
        want[r["doc_id"]] = tokens([x for x in ls if x not in head])
    got = {r["doc_id"]: r["n_tokens"] for r in text.split_token_count(docs).collect()}
    assert got == want

    counts = {r["word"]: r["n"] for r in text._words(docs, 6).groupBy("word").agg(F.count("*").alias("n")).collect()}
    for word in ["the", "and", "of", "zzzz"]:
        assert text.term_count(docs, word).first()["n"] == counts.get(word, 0)
