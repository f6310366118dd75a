"""Remove passages that occur earlier in the corpus, wherever they stand in a document.

A passage of min_words words (a window) is routed by its anchor, the smallest
hash of the five-word runs in it, so equal windows always meet, and only
anchors that occur more than once need a closer look.  The text around them is
cut into pieces, and each anchor's distinct pieces are read in document order
into a suffix automaton.  It tells for every word how long the passage ending
there is that has occurred before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from cityledger.llm.automaton import SuffixAutomaton
from cityledger.session import stored

ANCHOR_WORDS = 5
# An anchor is frequent from this many occurrences and this share of all on; there are at most 1 / share of them.
FREQUENT, FREQUENT_SHARE = 100, 1e-4
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, given the words' hashes."""
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = (total ^ (total >> np.uint64(29))) * FACTOR + words[k: k + len(total)]
    return total ^ (total >> np.uint64(32))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:])


def window_runs(words: list[bytes], min_words: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with the same anchor, as (anchor, first window, number of windows, times).

    ``times`` is 2 where the anchor itself recurs in a run, as windows may then too.
    Where the anchor is frequent, the hash of the whole window takes its place:
    the windows around a very common passage differ and need not meet.
    """
    if len(words) < min_words:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    hashes = np.frombuffer(b"".join(map(xxh64_digest, words)), np.uint64)
    size = min(ANCHOR_WORDS, min_words)
    short, width = _run_hashes(hashes, size), min_words - size + 1
    anchors = _smallest(short, width)
    found = sum((short[k: k + len(anchors)] == anchors).astype(np.int64) for k in range(width))
    if len(frequent):
        common = np.isin(anchors, frequent)
        if common.any():
            anchors = np.where(common, _run_hashes(hashes, min_words), anchors)
    starts = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
    windows = np.diff(starts, append=len(anchors))
    recurs = (np.maximum.reduceat(found, starts) > 1) | (windows > width)
    return anchors[starts], starts, windows, recurs + 1


def _lists(rows: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Array:
    """One list of structs for each row, from the row's columns."""
    ends = np.cumsum([0, *(len(row[0]) for row in rows)], dtype=np.int32)
    columns = [pa.array(np.concatenate([row[k] for row in rows]).view(np.int64)) for k in range(len(names))]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, names))


def _anchored_runs(documents: DataFrame, min_words: int) -> DataFrame:
    """Every run of windows: document, anchor, start, windows, times."""
    none = np.zeros(0, np.uint64)

    @F.arrow_udf("array<struct<anchor: long, start: long, windows: long, times: long>>")
    def runs(texts: pa.Array) -> pa.Array:
        return _lists([window_runs((text.as_py() or b"").split(), min_words, none) for text in texts.cast(pa.binary())],
                      ["anchor", "start", "windows", "times"])

    return documents.select("document", F.inline(runs("text")))


def _marked(ranges: list[dict] | None, size: int, value: bool, marks: np.ndarray | None = None) -> np.ndarray:
    """Set the marks of all windows of the ranges to the value."""
    marks = np.zeros(size, bool) if marks is None else marks
    for r in ranges or ():
        marks[r["start"]: r["start"] + r["windows"]] = value
    return marks


def _ranges(marks: np.ndarray) -> list[tuple[int, int]]:
    """Runs of marked places as (start, length)."""
    ends = np.flatnonzero(np.diff(marks, prepend=False, append=False))
    return list(zip(ends[::2].tolist(), (ends[1::2] - ends[::2]).tolist()))


RANGES = "array<struct<start: long, windows: long>>"


def _without_first(candidates: str, first: Column) -> Column:
    """The candidate windows that are not the first of their kind, as few ranges as possible."""
    @F.arrow_udf(RANGES)
    def subtract(candidates: pa.Array, first: pa.Array) -> pa.Array:
        rows = []
        for ranges, new in zip(candidates.to_pylist(), first.to_pylist()):
            size = max(r["start"] + r["windows"] for r in ranges)
            rows.append(_ranges(_marked(new, size, False, _marked(ranges, size, True))))
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("windows", pa.int64())])))

    return subtract(candidates, first)


def _pieces(documents: DataFrame, min_words: int, frequent: np.ndarray) -> DataFrame:
    """The text of every run of windows that may be repeated: document, anchor, start, times, piece.

    Of equal pieces in a batch only the first is kept, so that a very common one
    is not moved once for each of its documents.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [(d["doc_id"] is not None, d["doc_id"], d["text_hash"]) for d in batch.column("document").to_pylist()]
            texts, candidates = batch.column("text").cast(pa.binary()), batch.column("candidates")
            rows: dict[tuple[int, bytes], tuple[int, int, int]] = {}
            for row in sorted(range(len(places)), key=places.__getitem__):
                words = texts[row].as_py().split()
                wanted = _marked(candidates[row].as_py(), len(words), True)
                anchors, starts, *more = window_runs(words, min_words, frequent)
                at = np.flatnonzero(wanted[starts])
                for anchor, start, n, times in zip(*(x[at].tolist() for x in (anchors.view(np.int64), starts, *more))):
                    rows.setdefault((anchor, b" ".join(words[start: start + n + min_words - 1])), (row, start, times))
            from_rows, starts, times = np.array(list(rows.values()), np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([
                batch.column("document").take(pa.array(from_rows)), pa.array([anchor for anchor, _ in rows], pa.int64()),
                pa.array(starts), pa.array(times), pa.array([piece for _, piece in rows], pa.binary())],
                ["document", "anchor", "start", "times", "piece"])

    number = F.lit(0).cast("long")
    schema = documents.select("document", *(number.alias(c) for c in ("anchor", "start", "times")), F.lit(b"").alias("piece")).schema
    return documents.select("document", "text", "candidates").mapInArrow(cut, schema)


def _first_windows(pieces: DataFrame, min_words: int) -> DataFrame:
    """The windows of the pieces that occur in no earlier piece: document, start, windows.

    A task holds the automaton of one anchor at a time.  It reads no piece twice,
    and the first one only when another follows or a window may recur within it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, automaton, seen, unread = None, SuffixAutomaton(), set(), b""
        for batch in batches:
            found = []
            columns = (batch.column(c).to_pylist() for c in ("anchor", "start", "times", "piece"))
            for row, (key, start, times, piece) in enumerate(zip(*columns)):
                if key != anchor:
                    anchor, automaton, seen, unread = key, SuffixAutomaton(), set(), b""
                if piece in seen:
                    continue
                seen.add(piece)
                if len(seen) == times == 1:
                    unread = piece
                    found.append((row, start, piece.count(b" ") + 2 - min_words))
                    continue
                if unread:
                    automaton.add(unread.split())
                    unread = b""
                repeated = np.array(automaton.add(piece.split()), np.int64)
                found.extend((row, start + at, n) for at, n in _ranges(repeated[min_words - 1:] < min_words))
            rows, starts, windows = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("document").take(pa.array(rows)), pa.array(starts), pa.array(windows)],
                                             ["document", "start", "windows"])

    schema = pieces.select("document", "start", F.col("start").alias("windows")).schema
    return pieces.repartition("anchor").sortWithinPartitions("anchor", "document", "start").mapInArrow(read, schema)


def drop_repeated_passages(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word that lies in a passage of min_words words or more that also starts earlier.

    Earlier means in a document with a smaller doc_id or before in the same
    document; passages are judged on the texts as given.  Returns doc_id, text
    (the words that stay, with one space between them), n_words (before) and
    n_removed, one row per document.  Words are separated by ASCII white space
    and compared as they are.  A null text has no words.  Documents without
    doc_id come first, those with the same doc_id follow the hash of their text,
    and repeated rows count as one document and are treated alike.
    """
    named = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"), "text")
    runs = stored(_anchored_runs(named, min_words), "window-runs")
    repeated = stored(runs.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1"), "repeated-anchors")
    least = max(FREQUENT, FREQUENT_SHARE * runs.count())
    frequent = np.array([row.anchor for row in repeated.where(F.col("times") >= least).collect()], np.int64).view(np.uint64)

    none = F.array().cast(RANGES)
    ranges = F.collect_list(F.struct("start", "windows"))
    candidates = stored(runs.drop("times").join(repeated.select("anchor"), "anchor").groupBy("document").agg(
        ranges.alias("candidates")).withColumn("candidates", _without_first("candidates", none)), "candidate-windows")
    first = _first_windows(_pieces(named.join(candidates, "document"), min_words, frequent), min_words).groupBy("document").agg(
        ranges.alias("first"))
    findings = stored(candidates.join(first, "document", "left").select(
        "document", _without_first("candidates", F.coalesce("first", none)).alias("repeated")).where(F.size("repeated") > 0),
        "repeated-windows")

    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for text, ranges in zip(texts.cast(pa.binary()), repeated.to_pylist()):
            words = (text.as_py() or b"").split()
            kept, at = [], 0
            for r in ranges or ():
                kept += words[at: r["start"]]
                at = r["start"] + r["windows"] + min_words - 1
            kept += words[at:]
            rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        text, n_words, n_removed = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(n_words, pa.int64()),
                                           pa.array(n_removed, pa.int64())], ["text", "n_words", "n_removed"])

    return named.join(findings, "document", "left").select(
        "document.doc_id", without("text", "repeated").alias("kept")).select("doc_id", "kept.*")


def run_drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of what stays of every document of a tables folder."""
    return drop_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
