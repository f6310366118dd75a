"""Find benchmark passages inside training documents with spaced-seed hashes.

A seed hashes five words at fixed offsets and ignores the words between them,
so a replaced word spoils only the seeds that look at it.  Seeds of the
benchmark are joined with the seeds at every position of every document; around
each hit the item is laid on the document word by word, and it counts as leaked
if enough words of the item, or of any passage of a long one, are there in place.
Short items have seeds of three words, as longer ones seldom fit between two
replaced words.  Items of fewer than five words count where they make up a whole
line or document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Offsets of the words that a seed looks at; masks of three words are for items of up to SHORT_WORDS words.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 4, 6), (0, 2, 3, 5, 6), (0, 1, 2), (0, 1, 3))
LEAST_WORDS, SHORT_WORDS = 5, 14
# Of a longer item, any passage of at least so many words counts by itself.
PASSAGE_WORDS = 60
# Long items are compared in parts that overlap by two passages, so each passage lies in one of them.
PART_WORDS = 3 * PASSAGE_WORDS
WORDS_PER_BLOCK = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
# ASCII punctuation as blanks, everything else as it is.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text, ASCII punctuation left out."""
    return (text or b"").decode("utf-8", "replace").lower().encode().translate(PLAIN).split()


class Passages(NamedTuple):
    """Benchmark items and their seeds, sorted for lookup."""

    vocabulary: dict[bytes, int]  # from 1; 0 stands for every other word
    items: list[int]
    words: list[np.ndarray]
    lengths: np.ndarray  # number of words of each item
    seeds: list[np.ndarray]  # for each mask, sorted
    places: list[np.ndarray]  # for each seed its (item, word)
    short: dict[tuple[bytes, ...], list[int]]  # items without a seed by their words


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Positions where all words of the mask are in the vocabulary, and the hashes there."""
    n = max(0, len(words) - mask[-1])
    parts = [words[k: k + n] for k in mask]
    at = np.flatnonzero(np.logical_and.reduce([p > 0 for p in parts])) if n else np.empty(0, np.int64)
    seed = np.zeros(len(at), np.uint64)
    for part in parts:
        seed = (seed ^ part[at].astype(np.uint64)) * MIX
        seed ^= seed >> np.uint64(29)
    return at, seed


def index_passages(items: Iterable[tuple[int, bytes]]) -> Passages:
    """Index whole items, with seeds at all of their words; those too short for a seed by all their words."""
    vocabulary: dict[bytes, int] = {}
    short: dict[tuple[bytes, ...], list[int]] = {}
    ids, words = [], []
    for item_id, text in items:
        plain = words_of(text)
        if len(plain) < LEAST_WORDS:
            if plain:
                short.setdefault(tuple(plain), []).append(item_id)
            continue
        coded = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in plain], np.int64)
        ids.append(item_id)
        words.append(coded)
    seeds, places = [], []
    for mask in MASKS:
        found = [(seed, np.stack([np.full(len(at), k), at], axis=1)) for k, w in enumerate(words)
                 if len(mask) > 3 or len(w) <= SHORT_WORDS for at, seed in [_seeds(w, mask)]]
        seed, place = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64), np.empty((0, 2), int))
        order = np.argsort(seed, kind="stable")
        seeds.append(seed[order])
        places.append(place[order])
    return Passages(vocabulary, ids, words, np.array([len(w) for w in words], np.int64), seeds, places, short)


def _best_passage(covered: np.ndarray) -> float:
    """The largest share of covered words in any run of PASSAGE_WORDS or more, or in all if there are fewer."""
    sums = np.concatenate(([0], np.cumsum(covered)))
    # A run twice as long holds a shorter one that is covered at least as well.
    lengths = range(min(len(covered), PASSAGE_WORDS), min(len(covered), 2 * PASSAGE_WORDS - 1) + 1)
    return max(float((sums[n:] - sums[:-n]).max()) / n for n in lengths)


def _coverage(document: np.ndarray, passage: np.ndarray, shifts: np.ndarray) -> float:
    """The largest share of a passage's words found in place, at shifts that differ by a few words at most.

    Nearby shifts count together, so a word added to or missing from the middle
    of a passage does not hide it.
    """
    best = 0.0
    for near in np.split(shifts, np.flatnonzero(np.diff(shifts) > max(3, len(passage) // 10)) + 1):
        covered = np.zeros(len(passage), bool)
        for shift in near:
            low, high = max(0, -shift), min(len(passage), len(document) - shift)
            covered[low:high] |= passage[low:high] == document[low + shift: high + shift]
        best = max(best, _best_passage(covered))
    return best


def leaks_in(text: bytes | None, passages: Passages, similarity: float) -> dict[int, float]:
    """Items with a passage in the text, with the share of that passage's words found there.

    An item of up to PASSAGE_WORDS words is one passage; in a longer one every
    run of at least as many words is.  One of fewer than LEAST_WORDS words must be
    a whole line or the whole text.
    """
    words = words_of(text)
    document = np.fromiter(map(passages.vocabulary.get, words, iter(int, 1)), np.int64, len(words))
    hits = []
    for mask, seeds, places in zip(MASKS, passages.seeds, passages.places):
        if not len(seeds):
            continue
        at, seed = _seeds(document, mask)
        low, high = np.searchsorted(seeds, seed), np.searchsorted(seeds, seed, "right")
        while (more := low < high).any():  # one round for each time that a seed recurs in the benchmark
            at, low, high = at[more], low[more], high[more]
            item, word = places[low].T
            last = np.maximum(0, -((PART_WORDS - passages.lengths[item]) // PASSAGE_WORDS))
            for back in range(PART_WORDS // PASSAGE_WORDS):
                part = np.clip(word // PASSAGE_WORDS - back, 0, last)
                hits.append(np.stack([item, part, at - word + part * PASSAGE_WORDS], axis=1))
            low = low + 1
    found: dict[int, float] = {}
    if passages.short:
        for whole in (words, *map(words_of, (text or b"").splitlines())):
            if len(whole) < LEAST_WORDS:
                found.update(dict.fromkeys(passages.short.get(tuple(whole), ()), 1.0))
    if hits:
        spots = np.unique(np.concatenate(hits), axis=0)
        for one in np.split(spots, np.flatnonzero(np.diff(spots[:, :2], axis=0).any(axis=1)) + 1):
            number, start = one[0, 0], one[0, 1] * PASSAGE_WORDS
            share = _coverage(document, passages.words[number][start: start + PART_WORDS], one[:, 2])
            if share >= similarity:
                item = passages.items[number]
                found[item] = max(share, found.get(item, 0.0))
    return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """Distinct benchmark texts in blocks of bounded size, read partition by partition."""
    block, size = [], 0
    texts = benchmark.where("text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    for row in texts.select("item_id", F.encode("text", "UTF-8").alias("text")).toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text) // 5 + 1
        if size >= WORDS_PER_BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _searches(benchmark: DataFrame, similarity: float) -> Iterator[Callable[..., Column]]:
    """For each block of the benchmark a function that lists the items found in a text column."""
    for block in _blocks(benchmark):
        shared = benchmark.sparkSession.sparkContext.broadcast(index_passages(block))

        def leaks(texts: pa.Array) -> pa.Array:
            rows = [[{"item_id": item, "similarity": share} for item, share in
                     leaks_in(text.as_py(), shared.value, similarity).items()] for text in texts.cast(pa.binary())]
            return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())])))

        yield F.arrow_udf(leaks, "array<struct<item_id: long, similarity: double>>")


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row (doc_id, item_id, similarity) for each benchmark item found in a document.

    The benchmark goes to the executors in blocks of at most WORDS_PER_BLOCK
    words, with one pass over the documents for each, so its size is not
    limited and documents are never shuffled.  Equal benchmark texts count once,
    under their smallest item_id.  Null and empty texts hold nothing; repeated
    documents are reported as often as they occur.
    """
    found = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double")
    for leaks in _searches(benchmark, similarity):
        found = found.union(documents.select("doc_id", F.inline(leaks("text"))))
    return found


def drop_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, all columns unchanged."""
    for leaks in _searches(benchmark, similarity):
        documents = documents.where(F.size(leaks("text")) == 0)
    return documents


def run_find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items leaked into the documents of a tables folder."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
