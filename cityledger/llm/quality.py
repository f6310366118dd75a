"""Quality rules applied as a short-circuit cascade, cheapest rejections first.

A document is rejected as soon as one rule fails, so the order of the rules
changes the work but never the verdict.  The order comes from a sample: each
rule's cost per document and its share of rejections.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property
from itertools import islice
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5


class Profile:
    """What the rules look at in one UTF-8 text; each figure is computed when first asked for."""

    def __init__(self, text: bytes | None):
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()  # on bytes: ASCII white space only

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(b"".join(self.words).decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def n_shouts(self) -> int:
        return self.text.count(b"!")

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before them."""
        return sum(map(eq, self.words, islice(self.words, 1, None)))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any five-word window that occurs more than once in the text."""
        windows = list(zip(*(islice(self.words, k, None) for k in range(WINDOW_WORDS))))
        if len(set(windows)) == len(windows):
            return 0
        times = Counter(windows)
        repeated = np.zeros(self.n_words, bool)
        at = np.flatnonzero(np.fromiter((times[w] > 1 for w in windows), bool, len(windows)))
        for k in range(WINDOW_WORDS):
            repeated[at + k] = True
        return int(repeated.sum())


class Rule(NamedTuple):
    name: str
    fails: Callable[[Profile], bool]


BASE_RULES = (
    Rule("too_few_words", lambda p: p.n_words < 10),
    Rule("repeated_passages", lambda p: 100 * p.n_repeat_words > 20 * p.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda p: 10 * p.n_symbols > p.n_words),
    Rule("shouting", lambda p: 5 * p.n_shouts > p.n_words),
    Rule("stuttering", lambda p: 10 * p.n_stutters > 3 * p.n_words),
    Rule("repeated_lines", lambda p: 2 * p.n_dup_lines > len(p.lines)),
    Rule("word_length", lambda p: not 2 * p.n_words <= p.word_chars <= 15 * p.n_words),
)


def fails_any(profile: Profile, rules: tuple[Rule, ...]) -> bool:
    """Whether a rule fails; the rules after the first failure do not run."""
    return any(rule.fails(profile) for rule in rules)


def order_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 500,
                sample_bytes: int = 100_000) -> tuple[Rule, ...]:
    """The rules by falling rejections per second, measured on at most sample_rows documents.

    These are the first ones with at most sample_bytes each, so the driver never
    holds more than the product; a random choice would read all texts once more.
    The order decides how much work the rules take, not which documents pass.
    Each rule runs on a fresh profile, so its cost includes the figures it
    needs.  An empty table leaves the order as it is.
    """
    texts = [row.text for row in documents.select(F.encode("text", "UTF-8").alias("text")).where(
        F.coalesce(F.octet_length("text"), F.lit(0)) <= sample_bytes).limit(sample_rows).collect()]

    def rejections_per_second(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sum(rule.fails(Profile(text)) for text in texts)
        return rejected / (time.perf_counter() - began + 1e-9)

    return tuple(sorted(rules, key=rejections_per_second, reverse=True))


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, all columns unchanged.  Null and empty texts fail."""
    ordered = order_rules(documents, rules)

    @F.arrow_udf("boolean")
    def passes(texts: pa.Array) -> pa.Array:
        return pa.array([not fails_any(Profile(x.as_py()), ordered) for x in texts.cast(pa.binary())], pa.bool_())

    return documents.where(passes("text"))


def judge_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document the measured figures, whether a basic rule failed, and the cascade's verdict.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed and kept.  A null text counts as empty; repeated rows are judged
    one by one.
    """
    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    flags = ("base_failed", "kept")
    ordered = order_rules(documents, rules)

    @F.arrow_udf(f"struct<{', '.join([f'{x}: long' for x in figures] + [f'{x}: boolean' for x in flags])}>")
    def judged(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()):
            profile = Profile(text.as_py())
            verdicts = fails_any(profile, BASE_RULES), not fails_any(profile, ordered)
            rows.append([getattr(profile, x) for x in figures] + list(verdicts))
        columns = list(zip(*rows)) or [[]] * (len(figures) + len(flags))
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(c, pa.bool_()) for c in columns[5:]],
            [*figures, *flags])

    return documents.select("doc_id", judged("text").alias("judged")).select("doc_id", "judged.*")


def run_judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and verdicts for every document of a tables folder."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
