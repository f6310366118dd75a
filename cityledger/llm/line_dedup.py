"""Drop lines that other documents hold as well, with an index that documents can join and leave.

The index has two parts.  A log lists which document holds which line, by hash;
its sums are exact reference counts, and a deletion appends rows with a negative
count, so every change can be undone.  Cuckoo filters, one per shard of the hash,
hold the lines that at least two documents have.  Every task can ask them first,
and only the few lines that they let through are counted exactly.  The number of
shards follows the number of repeated lines up to a bound on the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityledger.llm.cuckoo import SLOTS, CuckooFilter
from cityledger.session import shared_dir, stored

SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_CHARS = 10
BUCKETS = 1 << 14  # per shard: 128 KB, room for about 60,000 lines
FILL = 0.75  # share of that room to use before there are more shards
FEWEST_SHARDS, MOST_SHARDS = 64, 1024  # 8 to 128 MB in all


def _lines(documents: DataFrame) -> DataFrame:
    """Every line long enough to count: doc_id, hash of its text, its number, and its normalised form as a 128-bit hash."""
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))  # once for a text, not for each line
    lines = texts.select("doc_id", "text_hash", F.posexplode(
        F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("number", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(SPACE))).where(F.length("line") >= LEAST_CHARS)
    only_ascii = F.octet_length("line") == F.length("line")  # there, lower() gives the same and is much faster
    key = F.when(only_ascii, F.lower("line")).otherwise(F.translate("line", UPPER, LOWER))
    return lines.withColumn("key", key).select(
        "doc_id", "text_hash", "number", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


def shards_for(lines: int) -> int:
    """The number of shards, a power of two, that hold so many repeated lines, or the largest allowed."""
    shards = FEWEST_SHARDS
    while shards < MOST_SHARDS and lines > room(shards):
        shards *= 2
    return shards


def room(shards: int) -> int:
    """How many lines so many shards are meant to hold."""
    return int(shards * BUCKETS * SLOTS * FILL)


def _update_filters(filters: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    """Apply changes (high, low, add) to the filters (shard, state) of all shards; a task holds one filter at a time."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, current = None, None
        for batch in batches:
            done = []
            for number, state, high, low, add in zip(*(column.to_pylist() for column in batch.columns)):
                if number != shard:
                    if current:
                        done.append((shard, current.dump()))
                    shard, current = number, CuckooFilter(BUCKETS, state or b"")
                if state is None:
                    (current.add if add else current.forget)(high, low)
            if done:
                yield pa.RecordBatch.from_pydict(dict(zip(("shard", "state"), map(list, zip(*done)))), schema)
        if current:
            yield pa.RecordBatch.from_pydict({"shard": [shard], "state": [current.dump()]}, schema)

    schema = pa.schema([("shard", pa.int64()), ("state", pa.binary())])
    rows = changes.select(F.shiftrightunsigned("high", 64 - (shards - 1).bit_length()).alias("shard"), F.lit(None).cast("binary").alias("state"), "high", "low", "add")
    if filters is not None:
        rows = rows.unionByName(filters, allowMissingColumns=True)
    return rows.repartition(shards, "shard").sortWithinPartitions("shard", F.desc_nulls_last("state"), "high", "low").mapInArrow(
        apply, "shard long, state binary")


class LineIndex:
    """Which documents hold which lines, in a folder shared by all executors."""

    def __init__(self, spark: SparkSession, folder: str, version: int = 0):
        """``version`` is the number of changes made so far; earlier versions stay readable."""
        self.spark, self.folder, self.version = spark, folder, version

    def log(self) -> DataFrame | None:
        """Rows (high, low, doc_id, change) of all changes so far."""
        paths = [f"{self.folder}/log-{v}" for v in range(1, self.version + 1)]
        return self.spark.read.parquet(*paths) if paths else None

    def filters(self) -> DataFrame | None:
        """Rows (shard, state, shards, lines): each shard's filter, the number of shards and of lines in all of them."""
        return self.spark.read.parquet(f"{self.folder}/filters-{self.version}") if self.version else None

    def _write_filters(self, before: LineIndex, changed: DataFrame) -> None:
        """Write the filters of this version from those before and the lines (high, low, add) that changed.

        They are built anew from the exact counts where more shards are needed, or
        where a shard had filled up and there is room again.
        """
        net = changed.agg(F.sum(F.when(F.col("add"), 1).otherwise(-1))).first()[0] or 0
        filters = before.filters()
        lines, shards, full = (filters.agg(F.max("lines"), F.max("shards"), F.max(
            F.hex(F.substring("state", 1, 1)) == "01")).first() if filters else (0, None, False))
        lines = (lines or 0) + net
        needed = shards_for(lines)
        if shards and (needed > shards or full and lines <= room(needed)):
            shards, filters = max(needed, shards), None
            changed = self._holders(self.log()).select("high", "low", F.lit(True).alias("add"))
        shards = shards or needed
        _update_filters(filters and filters.select("shard", "state"), changed, shards).withColumns(
            {"shards": F.lit(shards), "lines": F.lit(lines).cast("long")}).write.parquet(f"{self.folder}/filters-{self.version}")

    def _change(self, documents: DataFrame, change: int) -> LineIndex:
        """Write the documents' lines to the log and the lines that became or ceased to be repeated to the filters."""
        after = LineIndex(self.spark, self.folder, self.version + 1)
        _lines(documents).select("high", "low", "doc_id", F.lit(change).alias("change")).distinct().write.parquet(
            f"{self.folder}/log-{after.version}")
        new = self.spark.read.parquet(f"{self.folder}/log-{after.version}").withColumn("new", F.lit(True))
        rows = new
        if self.version:
            touched = new.select("high", "low").distinct()
            rows = new.union(self.log().join(touched, ["high", "low"], "left_semi").withColumn("new", F.lit(False)))
        counts = rows.groupBy("high", "low").agg(
            F.sum("change").alias("after"), F.sum(F.when(~F.col("new"), F.col("change")).otherwise(0)).alias("before"))
        changed = counts.where("(after > 1) != (before > 1)").select("high", "low", (F.col("after") > 1).alias("add"))
        after._write_filters(self, stored(changed, "changed-lines"))
        return after

    def insert(self, documents: DataFrame) -> LineIndex:
        """The index with these documents; none of them may be in it already."""
        return self._change(documents, 1)

    def delete(self, documents: DataFrame) -> LineIndex:
        """The index without these documents, given with the texts that they were inserted with."""
        return self._change(documents, -1)

    def maybe_repeated(self, rows: DataFrame) -> DataFrame:
        """The rows (high, low, ...) whose line the filters do not rule out."""
        states = {row.shard: (row.state, row.shards) for row in self.filters().collect()}  # MOST_SHARDS rows of fixed size at most
        count = max((shards for _, shards in states.values()), default=FEWEST_SHARDS)
        shared = self.spark.sparkContext.broadcast({shard: state for shard, (state, _) in states.items()})

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {shard: CuckooFilter(BUCKETS, state) for shard, state in shared.value.items()}
            for batch in batches:
                high, low = (batch.column(c).to_numpy() for c in ("high", "low"))
                shards = (high.view(np.uint64) >> np.uint64(64 - (count - 1).bit_length())).astype(np.int64)
                maybe = np.zeros(len(high), bool)
                for shard in np.unique(shards).tolist():
                    if shard in filters:
                        at = np.flatnonzero(shards == shard)
                        maybe[at] = filters[shard].may_hold(high[at], low[at])
                yield batch.filter(pa.array(maybe))

        return rows.mapInArrow(ask, rows.schema)

    def repeated_lines(self) -> DataFrame:
        """Lines that at least two documents hold: high, low, first_id (the smallest doc_id with the line)."""
        return self._holders(self.maybe_repeated(self.log()))

    @staticmethod
    def _holders(log: DataFrame) -> DataFrame:
        """The lines of a log that at least two documents hold, with the smallest doc_id."""
        holders = log.groupBy("high", "low", "doc_id").agg(F.sum("change").alias("held"))
        return holders.where("held > 0").groupBy("high", "low").agg(
            F.count("*").alias("n"), F.min("doc_id").alias("first_id")).where("n > 1").drop("n")


def drop_repeated_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """Drop each line that another document of the index with a smaller doc_id holds as well.

    Returns doc_id, text, n_lines (before) and n_dropped.  Lines are compared
    without white space at their ends and in lower case; short ones always stay.
    A null text is one empty line.  Rows with equal doc_id are one document, also
    if their texts differ: what they share with each other stays.
    """
    repeated = stored(index.repeated_lines(), "repeated-lines")
    lines = index.maybe_repeated(_lines(documents))
    dropped = lines.join(repeated, ["high", "low"]).where("NOT doc_id <=> first_id")
    by_document = dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("number").alias("dropped"))

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        rows = []
        for text, numbers in zip(texts.to_pylist(), dropped.to_pylist()):
            lines, numbers = (text or "").split("\n"), set(numbers or ())
            kept = "\n".join(line for k, line in enumerate(lines) if k not in numbers) if numbers else text or ""
            rows.append((kept, len(lines), len(numbers)))
        text, n_lines, n_dropped = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(n_lines, pa.int64()),
                                           pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return texts.join(by_document.hint("shuffle_hash"), ["doc_id", "text_hash"], "left").select(
        "doc_id", without("text", "dropped").alias("kept")).select("doc_id", "kept.*")


def run_drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of what stays of every document of a tables folder."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    index = LineIndex(spark, shared_dir(spark, "lines")).insert(documents)
    return drop_repeated_lines(documents, index).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
