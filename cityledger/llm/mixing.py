"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash.  Words are summed by source and hash bucket;
the running sum over a source's buckets shows in which bucket its budget is
used up.  Only that bucket is split further, until the threshold is fine enough,
and a document is taken if its hash is below the threshold.  A smaller budget
therefore always takes a subset of what a larger one takes.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cityledger.operators.ordered import with_positions
from cityledger.session import cut_lineage

BUCKET_BITS = 12
LEVELS = 3
MOST_COPIES = 3
LARGE_SHARE = 1 / 1024  # of all rows: a source with more is large, so there are at most 1024 of them


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Runs of anything but ASCII white space; none in a null text."""
    return pa.array([len((text.as_py() or b"").split()) for text in texts.cast(pa.binary())], pa.int64())


def draw() -> Column:
    """The document's place in its source's order: BUCKET_BITS * LEVELS bits of a hash of its id."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BUCKET_BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add target: the words that each source (source, source_size) gives to a mix as large as all sources together.

    Weights are dealt to the sources in code-point order, null last, over and
    over.  No target exceeds MOST_COPIES times its source; what is above goes to
    the other sources by weight.
    """
    most = F.col("source_size") * MOST_COPIES
    ranked = with_positions(sizes, [F.asc_nulls_last("source")], "rank")
    sizes = cut_lineage(ranked.withColumn("weight", F.element_at(
        F.lit(list(weights)), (F.col("rank") % len(weights) + 1).cast("int"))).drop("rank"))
    level, before = 0.0, None
    while level != before:  # words per unit of weight; rises until no further source is full
        full = most <= F.col("weight") * level
        left, free = sizes.select(F.sum("source_size") - F.sum(F.when(full, most).otherwise(0)),
                                  F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, left / free if free else level
    return sizes.withColumn("target", F.least(most.cast("double"), F.col("weight") * level))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source how often all its documents are taken (copies), and the hash below which they are taken once more.

    ``sized`` holds (source, size, draw).  Each level reads only the rows of the
    bucket in which a source's budget ends; the last one ends at the nearer edge.
    """
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    cuts = targets.select("source", whole.alias("copies"), F.lit(0).cast("long").alias("bucket"),
                          (F.col("target") - whole * F.col("source_size")).alias("left"))
    plan = cuts.select("source", "copies")
    for level in range(1, LEVELS + 1):
        shift = BUCKET_BITS * (LEVELS - level)
        rows, ends = sized.alias("r"), cuts.alias("c")
        same = F.col("r.source").eqNullSafe(F.col("c.source")) & (
            F.shiftright("r.draw", shift + BUCKET_BITS) == F.col("c.bucket"))
        sums = rows.join(ends, same).groupBy("r.source", "c.left", F.shiftright("r.draw", shift).alias("bucket")).agg(
            F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        crossed = sums.withColumn("upto", upto).where("words > 0 AND upto >= left")
        cuts = cut_lineage(crossed.groupBy("source").agg(F.min(F.struct(
            "bucket", (F.col("left") - F.col("upto") + F.col("words")).alias("left"), "words")).alias("end")).select(
                "source", "end.*"))
    below = F.col("bucket") + (2 * F.col("left") >= F.col("words")).cast("long")
    ends = cuts.select(F.col("source").alias("end_source"), below.alias("below"))
    return plan.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left").select(
        "source", "copies", F.coalesce("below", F.lit(0)).alias("below"))


def _measure(documents: DataFrame, weights: tuple[float, ...]) -> tuple[DataFrame, DataFrame]:
    sized = cut_lineage(documents.select("doc_id", "source", count_words("text").alias("size"), draw().alias("draw")))
    targets = cut_lineage(source_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")), weights))
    plan = thresholds(sized, targets).withColumnRenamed("source", "plan_source")
    return sized, targets.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        F.col("source").alias("mix_source"), "source_size", "source_rows", "target", "copies", "below")


def _taken(documents: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Every document's doc_id, source and size with its source's figures and how many times it is taken.

    The figures of the large sources, few by definition, go to all tasks, so their
    documents stay where they are; only those of small sources are brought together.
    """
    sized, plan = _measure(documents, weights)
    plan = cut_lineage(plan)
    least = (plan.agg(F.sum("source_rows")).first()[0] or 0) * LARGE_SHARE
    large, small = F.broadcast(plan.where(F.col("source_rows") > least)), plan.where(F.col("source_rows") <= least)
    same = F.col("source").eqNullSafe(F.col("mix_source"))
    joined = sized.join(large, same).unionByName(sized.join(large, same, "left_anti").join(small, same))
    return joined.withColumn(
        "times", (F.col("copies") + (F.col("draw") < F.col("below")).cast("long")).cast("int"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """What the mix takes of every document.

    Returns doc_id, size (words), source_size, target (of its source) and taken
    (words, repeats counted; at most MOST_COPIES times the size).  Documents
    without source form a source of their own; null texts have no words.  Rows
    with equal doc_id are taken or left together.  Runs over the same rows agree.
    """
    return _taken(documents, weights).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def take_mix(documents: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """The mixed documents themselves, all columns unchanged, each as many times as the mix takes it.

    Texts are joined with the decisions by document, not by source, so no task
    reads a whole source.
    """
    taken = _taken(documents, weights).where("times > 0").groupBy(
        F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source")).agg(F.max("times").alias("times"))
    same = F.col("doc_id").eqNullSafe(F.col("mix_id")) & F.col("source").eqNullSafe(F.col("mix_source"))
    mixed = documents.select(F.struct("*").alias("document"), "doc_id", "source").join(taken, same)
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("document.*")


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the documents of a tables folder, sources weighing 1, 2 and 3 in turn."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
