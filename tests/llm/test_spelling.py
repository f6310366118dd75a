"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random
from collections import Counter

import pytest

from cityledger.llm import spelling


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(words, least_chars, least_times, ratio):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= least_chars and n >= least_times}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[word]:
            forms[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, len(near[word]), counts.get(forms.get(word))))
    return rows


def altered(word, pick):
    at, letter = pick.randrange(len(word)), pick.choice("abéÿ")
    return pick.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:], word + letter])


@pytest.mark.parametrize("least_chars, least_times, share", [(6, 2, 1e-4), (4, 1, 1e-4), (6, 2, 1e-9)])
def test_matches_all_pairs(spark, monkeypatch, least_chars, least_times, share):
    """Chains of variants, ties, periodic words and accents, also when nearly all grams count as frequent."""
    monkeypatch.setattr(spelling, "FREQUENT_SHARE", share)
    pick, words = random.Random(5), [None, "", "aaaaaa", "aaaaaaa", "aaaaaaa"]
    for _ in range(60):
        word, times = "".join(pick.choice("abcdé") for _ in range(pick.randrange(4, 12))), 130
        while times:
            words += [word] * times
            words += [altered(word, pick)] * (times // 7)
            word, times = altered(word, pick), times // 5
    found = spelling.group_variants(spark.createDataFrame([(w,) for w in words], "word string"), least_chars, least_times)
    assert {tuple(r) for r in found.collect()} == plain(words, least_chars, least_times, 5)


def test_words_of_texts(spark):
    rows = [(1, "Straße ÀB-b2c\nIt's"), (2, None), (3, ""), (None, "X")]
    found = spelling.words_of(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, w) for w in ("straße", "Àb", "b", "c", "it", "s")] + [(None, "x")]


def test_empty_table_and_refused_limits(spark):
    nothing = spark.createDataFrame([], "word string")
    assert spelling.group_variants(nothing).collect() == []
    with pytest.raises(ValueError, match="at least 4 letters"):
        spelling.group_variants(nothing, least_chars=3)
