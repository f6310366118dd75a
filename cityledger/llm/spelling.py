"""Group the spelling variants of a corpus: words that one inserted, missing or wrong letter sets apart.

Words are indexed by grams of variable length.  A gram starts at every letter
and grows until few words hold it, so that its list stays short.  One changed
letter can only alter the grams that cover it; if that is at most k grams of a
word, then among its k + 1 rarest grams one is left as it was.  It has the same
letters before it or the same letters behind it in both words, so lists are
kept per gram and side, and only words in a common list are compared.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityledger.session import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "\0"  # follows the last letter of a word
SHORTEST_GRAM = 2
# A gram grows while it has this share of all grams of its length; at most 1 / share grams of a length do.
FREQUENT_SHARE = 1e-4


def words_of(documents: DataFrame) -> DataFrame:
    """Every word of every text with its document (doc_id, word); A-Z in lower case, null texts without words."""
    words = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.withColumn("word", F.translate("word", UPPER, LOWER))


def split_into_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, int]]:
    """(start, end) of the gram at each letter: the shortest one that is not frequent, or the longest allowed."""
    text, grams = word + END, []
    for start in range(len(word)):
        end = start + SHORTEST_GRAM
        while end < min(start + longest, len(text)) and text[start:end] in frequent:
            end += 1
        grams.append((start, end))
    return grams


def lists_of(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The lists that a word belongs to; words one letter apart share at least one of them."""
    text, grams = word + END, split_into_grams(word, frequent, longest)
    most_altered = max((sum(start <= at < end for start, end in grams) for at in range(len(text))), default=0)
    rarest = sorted(grams, key=lambda g: (frequent.get(text[g[0]:g[1]], 0), text[g[0]:g[1]], g))[:most_altered + 1]
    return [f"<{text[:end]}" for _, end in rarest] + [f">{text[start:]}" for start, _ in rarest]


def _frequent_grams(vocabulary: DataFrame, longest: int) -> dict[str, int]:
    """Grams above the share, with the number of places that they occur at: at most longest / share of them."""
    text = F.concat("word", F.lit(END))
    grams = F.flatten(F.transform(F.sequence(F.lit(SHORTEST_GRAM), F.lit(longest)), lambda size: F.transform(
        F.sequence(F.lit(1), F.length(text) - size + 1), lambda start: F.substring(text, start, size))))
    counts = vocabulary.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    least = FREQUENT_SHARE * (vocabulary.agg(F.sum(F.length("word"))).first()[0] or 0)
    return {row.gram: row["count"] for row in counts.where(F.col("count") > max(least, 10)).collect()}


def near_words(vocabulary: DataFrame, least_chars: int) -> DataFrame:
    """All pairs (word, near) of words that differ by one inserted, deleted or replaced letter, in both orders."""
    longest = least_chars - 1  # so one letter never alters all grams of a word
    frequent = vocabulary.sparkSession.sparkContext.broadcast(_frequent_grams(vocabulary, longest))

    @F.arrow_udf("array<string>")
    def lists(words: pa.Array) -> pa.Array:
        return pa.array([lists_of(word, frequent.value, longest) for word in words.to_pylist()], pa.list_(pa.string()))

    entries = stored(vocabulary.select("word", F.explode(lists("word")).alias("list")), "gram-lists")
    close = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    pairs = entries.join(entries.withColumnRenamed("word", "near"), "list").where((F.col("word") < F.col("near")) & close)
    pairs = pairs.select("word", "near").distinct()
    return pairs.union(pairs.select("near", "word"))


def _follow(forms: DataFrame) -> DataFrame:
    """Map each word of (word, form) to the last word that its forms lead to; every round doubles the reach."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if not roots.join(further, "root", "left_semi").take(1):
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")), "roots")


def group_variants(words: DataFrame, least_chars: int = 6, least_times: int = 5, ratio: int = 5) -> DataFrame:
    """Find the usual form of each word of a table with a column ``word``, one row per occurrence.

    Words of at least least_chars letters (4 or more) and least_times occurrences
    take part.  Returns word, n (occurrences), n_near (words one letter apart),
    form (the most frequent of these, if it occurs ratio times as often; ties go
    to the first in code-point order), form_n, and root, where following the
    forms ends.  Null words are ignored; a table without words gives no rows.
    """
    if least_chars < SHORTEST_GRAM + 2 or ratio < 2:
        raise ValueError("words need at least 4 letters, and a form must occur at least twice as often")
    vocabulary = stored(words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= least_times), "vocabulary")
    counts = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(vocabulary.select("word"), least_chars).join(counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best"))
    usual = F.col("best.near_n") >= ratio * F.col("n")
    found = stored(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, F.col("best.near_n")).alias("form_n")), "forms")
    roots = _follow(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
