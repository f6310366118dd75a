"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard the documents.

Every stage reads all that the stage before it kept, from a table in the shared
folder, so a failed stage restarts from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityledger.llm import decontamination, mixing, quality, sharding, simhash
from cityledger.session import shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return quality.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once."""
    return simhash.keep_representatives(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take or repeat documents so that every source has its share of the words."""
    return mixing.take_mix(docs)


def assign_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document in a tree of two regions with two racks of two shards each."""
    return docs.withColumn("shard", sharding.shard_of("doc_id", sharding.even_tree(2, 2, 2)))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_leaked_benchmarks),
    ("source_mixing", mix_to_weights),
    ("sharding", assign_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a tables folder and return the sharded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = shared_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
