"""Near-duplicate documents by SimHash, compared around the anchors of a covering code.

Two fingerprints that differ in few bits are found without comparing all
pairs.  Of the two 32-bit halves, at least one holds no more than half of the
differing bits.  Every half lies within one bit of a codeword (an anchor) of a
Hamming code, so two halves d bits apart have a midpoint whose anchor is within
1 + ceil(d / 2) bits of both.  Each fingerprint is therefore copied to all
anchors within that radius, and only fingerprints that share an anchor are
compared.  No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from cityledger.llm.graph import connected_components
from cityledger.session import cut_lineage, stored

SEED = 42
HALF_BITS = 32


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; 0 if it has no word."""
    words = (text or b"").lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size))))
    set_bits = np.zeros(64, np.int64)
    while hashes := b"".join(map(xxh64_digest, islice(shingles, 4096), repeat(SEED))):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        set_bits += np.add.reduce(bits, axis=0, dtype=np.int64)
    n_shingles = len(words) - size + 1
    return int(np.packbits(2 * set_bits > n_shingles).view(">i8")[0])


def _anchor_offsets(radius: int) -> list[list[int]]:
    """For each syndrome, the bit changes that turn a half into the anchors within the radius.

    Bit i of a half has the parity column i, so a half is a codeword when the
    indexes of its set bits XOR to zero.
    """
    offsets: list[list[int]] = [[] for _ in range(HALF_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(HALF_BITS), weight):
            syndrome = change = 0
            for bit in bits:
                syndrome ^= bit
                change |= 1 << bit
            offsets[syndrome].append(change)
    return offsets


def at_anchors(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """One row (anchor, fp) for each anchor near either half of each fingerprint."""
    half_distance = max_bits // 2
    offsets = F.lit(_anchor_offsets(1 + (half_distance + 1) // 2))
    halves = {0: F.col("fp").bitwiseAND(F.lit((1 << HALF_BITS) - 1)), 1: F.shiftrightunsigned("fp", HALF_BITS)}
    columns = []
    for number, half in halves.items():
        syndrome = F.lit(0)
        for k in range(5):
            mask = sum(1 << i for i in range(HALF_BITS) if i >> k & 1)
            syndrome = syndrome + (F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << k)
        tagged = half + F.lit(number << HALF_BITS)
        columns.append(F.transform(F.element_at(offsets, (syndrome + 1).cast("int")), tagged.bitwiseXOR))
    return fingerprints.select(F.explode(F.concat(*columns)).alias("anchor"), "fp")


def _spanning_links(near: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among these fingerprints: fewer than there are fingerprints."""
    left = near
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            linked = np.bitwise_count(left ^ one) <= max_bits
            if linked.any():
                found, left = left[linked], left[~linked]
                yield np.full(len(found), one), found
                queue.extend(found)


def _links_by_anchor(anchor: np.ndarray, fp: np.ndarray, max_bits: int) -> pa.RecordBatch:
    starts = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1, [len(anchor)]))
    sizes = np.diff(starts)
    pairs = starts[:-1][sizes == 2]
    close = pairs[np.bitwise_count(fp[pairs] ^ fp[pairs + 1]) <= max_bits]
    found = [(fp[close], fp[close + 1])]
    for at, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
        found.extend(_spanning_links(fp[at: at + size], max_bits))
    a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
    return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])


def links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b), a > b, that join all distinct fingerprints at most max_bits apart into components.

    A task reads its anchors in order and holds one anchor's fingerprints at a
    time, eight bytes each.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, fp = (batch.column(i).to_numpy() for i in (0, 1))
            fp = fp.view(np.uint64)
            last = int(np.searchsorted(anchor, anchor[-1]))
            if held and (last or held[-1][0][-1] != anchor[0]):
                held.append((anchor[:last], fp[:last]))
                yield _links_by_anchor(*map(np.concatenate, zip(*held)), max_bits)
                held = []
            elif last:
                yield _links_by_anchor(anchor[:last], fp[:last], max_bits)
            held.append((anchor[last:], fp[last:]))
        if held:
            yield _links_by_anchor(*map(np.concatenate, zip(*held)), max_bits)

    near = at_anchors(fingerprints, max_bits).repartition("anchor").sortWithinPartitions("anchor")
    return near.mapInArrow(compare, "a long, b long").distinct()


def _hashed(texts: Column, shingle_words: int) -> Column:
    """The fingerprint of each text."""
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle_words) for x in texts.cast(pa.binary())], pa.int64())

    return hashed(texts)


def _rooted(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """One row (fp, first, root) for each distinct fingerprint: its smallest ``first`` and its component."""
    classes = cut_lineage(prints.groupBy("fp").agg(F.min(first).alias("first")))
    roots = connected_components(links(classes.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    return classes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are chained by steps of at most max_bits differing bits.

    Returns one row per document: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of its group.  Exact copies share a
    fingerprint and are compared once.  Null and blank texts have fingerprint
    zero and are linked like any other; rows without doc_id take part, but never
    name a group (its component_id is null if no member has an id).  Repeated
    rows are returned as often as they occur.
    """
    prints = cut_lineage(documents.select("doc_id", _hashed(F.col("text"), shingle_words).alias("fp")))
    rooted = _rooted(prints, F.col("doc_id"), max_bits)
    names = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "component-names")
    named = rooted.join(names, "root")
    return prints.join(named.select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_representatives(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, all columns unchanged.

    Documents without doc_id come last; of different texts with that doc_id the
    one with the smallest hash stays, of repeated rows any one.
    """
    text_hash = F.coalesce(F.sha2("text", 256), F.lit(""))
    key = F.concat_ws(":", text_hash, F.col("doc_id").cast("string"))
    prints = cut_lineage(documents.select("doc_id", _hashed(F.col("text"), shingle_words).alias("fp"), key.alias("row_key")))
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    chosen = _rooted(prints, order, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.row_key")
    # Repeated rows go first, while they are still spread out, so that no task of the join has to take them all.
    distinct = documents.withColumn("row_key", key).dropDuplicates(["row_key"])
    return distinct.join(chosen, "row_key", "left_semi").select(*documents.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document of a tables folder."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
