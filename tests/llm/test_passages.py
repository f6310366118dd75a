"""Removal of repeated passages against a plain search of all windows, on texts made up for the test."""

import random

import numpy as np
import pytest

from cityledger.llm import passage_dedup
from cityledger.llm.automaton import SuffixAutomaton

SCHEMA = "doc_id long, text string, document string, start string, anchor string"


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(300)}" for _ in range(n))


def plain(rows, least):
    """{(doc_id, text): (kept text, words, removed)} by looking up every window among all earlier ones."""
    seen, results = set(), {}
    for doc_id, text in sorted({r[:2] for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for k in range(len(words) - least + 1):
            window = tuple(words[k:k + least])
            if window in seen:
                covered[k:k + least] = [True] * least
            seen.add(window)
        kept = [w for w, c in zip(words, covered) if not c]
        results[doc_id, text] = (b" ".join(kept).decode(), len(words), sum(covered))
    return results


def test_longest_repeated_endings_match_a_plain_search():
    for seed in range(300):
        pick = random.Random(seed)
        texts = [[pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randrange(12))] for _ in range(4)]
        automaton, seen = SuffixAutomaton(), set()
        for text in texts:
            found = automaton.add(text)
            for at in range(len(text)):
                endings = [tuple(text[at - n:at + 1]) for n in range(at + 1)]
                assert found[at] == max((len(e) for e in endings if e in seen), default=0)
                seen.update(endings)


@pytest.mark.parametrize("least, frequent", [(20, 100), (20, 2), (5, 100), (3, 2)])
def test_matches_a_plain_search(spark, monkeypatch, least, frequent):
    """Copies, shared passages, periodic, long and odd texts, also when nearly every anchor counts as frequent."""
    monkeypatch.setattr(passage_dedup, "FREQUENT", frequent)
    shared, long = prose(0, 60), prose(1, 30_000)
    texts = [prose(2, 100), prose(2, 100), f"{prose(3, 30)}\n{shared}\t{prose(4, 25)}", f"{shared} {prose(5, 9)} {shared}",
             None, "", " \n ", "a " * 90, "a " * 30, "a b c " * 40, long, f"{prose(6, 5)} {long}", "É é " * 25,
             *(f"{prose(10 + k, 12)} {' '.join(shared.split()[k:k + 25])} {prose(40 + k, 12)}" for k in range(30))]
    rows = [(k, text, "x", None, None) for k, text in enumerate(texts)]
    rows += [rows[2], (None, prose(3, 30), None, None, None)]
    found = passage_dedup.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), least).collect()
    expected = plain(rows, least)
    assert sorted(map(tuple, found), key=repr) == sorted(((r[0], *expected[r[:2]]) for r in rows), key=repr)


def test_empty_table(spark):
    assert passage_dedup.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_windows_with_a_frequent_anchor_are_told_apart():
    words = prose(7, 60).encode().split()
    anchors = passage_dedup.window_runs(words, 20, np.zeros(0, np.uint64))[0]
    again, starts, windows, _ = passage_dedup.window_runs(words, 20, anchors)
    assert len(set(again)) == len(again) == 41 and windows.sum() == 41 and list(starts) == list(range(41))
