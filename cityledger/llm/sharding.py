"""Place rows on shards by descending a weighted tree of regions, racks and shards.

At each level a row draws one hash per child, scaled by the child's weight, and
follows the smallest draw.  A draw depends on the row's key and the child's
path alone, so changing a weight moves rows only between that child and its
siblings: movement stays below the node whose children changed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cityledger.session import cut_lineage


class Node(NamedTuple):
    """A region, rack or shard; only shards, the leaves, carry a number."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int | None = None


def even_tree(regions: int, racks: int, shards: int) -> Node:
    """A tree of equal regions, racks and shards, numbered from 0."""
    number = iter(range(regions * racks * shards))
    return Node("", 1.0, tuple(
        Node(f"region{r}", float(racks * shards), tuple(
            Node(f"rack{k}", float(shards), tuple(Node(f"shard{s}", 1.0, (), next(number)) for s in range(shards)))
            for k in range(racks)))
        for r in range(regions)))


def add_region(tree: Node, shard: int) -> Node:
    """The tree with one more shard in a region of its own: rows move to that shard and nowhere else."""
    rack = Node("rack0", 1.0, (Node("shard0", 1.0, (), shard),))
    return tree._replace(children=(*tree.children, Node(f"region{len(tree.children)}", 1.0, (rack,))))


def shard_of(key: str, node: Node, path: str = "") -> Column:
    """The number of the shard that the key column leads to.  Null keys share one shard."""
    if node.shard is not None:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return shard_of(key, node.children[0], f"{path}/{node.children[0].name}")
    draws = []
    for k, child in enumerate(node.children):
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{child.name}"), key), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.log(uniform) / F.lit(child.weight)).alias("draw"), F.lit(k).alias("child")))
    chosen = F.least(*draws)["child"]
    ways = F
    for k, child in enumerate(node.children):
        ways = ways.when(chosen == k, shard_of(key, child, f"{path}/{child.name}"))
    return ways


def number_in_shard(rows: DataFrame) -> DataFrame:
    """Add slot: the rows of each shard numbered from 0 without gaps.

    Every partition numbers its own rows per shard while they pass and is then
    written once.  The partitions' counts, one row per partition and shard, add
    up to where each partition starts.  No task ever holds a full shard, and a
    key repeated in many rows makes no difference.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            nth = np.empty(len(shards), np.int64)
            for shard in np.unique(shards).tolist():
                at = np.flatnonzero(shards == shard)
                nth[at] = np.arange(len(at)) + seen[shard]
                seen[shard] += len(at)
            yield batch.append_column("nth", pa.array(nth))

    rows = rows.withColumn("part", F.spark_partition_id())
    placed = cut_lineage(rows.mapInArrow(number, StructType([*rows.schema, StructField("nth", LongType())])))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part", "shard").count().select(
        "part", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return placed.join(starts, ["part", "shard"]).withColumn("slot", F.col("start") + F.col("nth")).drop(
        "part", "start", "nth")


def assign_shards(documents: DataFrame, tree: Node, grown: Node) -> DataFrame:
    """Shard and slot of every document, and its shard once the tree has grown.

    Returns doc_id, size (bytes of the text plus one), text_crc32, law, shard,
    slot and grown_shard.  The law is `key`: doc_id and the tree decide alone.
    Null texts have no bytes; rows without doc_id share one shard; repeated rows
    share a shard and get slots of their own.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), shard_of("doc_id", tree).alias("shard"),
        shard_of("doc_id", grown).alias("grown_shard"))
    return number_in_shard(rows).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                                        "grown_shard")


def run_assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place the documents of a tables folder on eight shards, and on nine."""
    tree = even_tree(2, 2, 2)
    return assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), tree, add_region(tree, 8))
