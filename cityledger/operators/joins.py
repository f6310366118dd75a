"""Joins that stay cheap on hot keys; Spark picks broadcast or shuffle by the sides' sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_group_aggregate(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Add per-group aggregates to every row of ``df`` (a window without the window).

    The aggregate runs with map-side partial aggregation, so a hot key costs no
    more than a cold one; a window would move every row of a group into one
    task.  Keys are matched null-safely, so a null key keeps its rows.
    """
    grouped = df.groupBy(*keys).agg(*aggs)
    names = [f"__key_{i}" for i in range(len(keys))]
    grouped = grouped.select(*[F.col(k).alias(n) for k, n in zip(keys, names)],
                             *[c for c in grouped.columns if c not in keys])
    cond = None
    for k, n in zip(keys, names):
        term = df[k].eqNullSafe(grouped[n])
        cond = term if cond is None else cond & term
    return df.join(grouped, cond, "left").drop(*names)


def membership_join(owners: DataFrame, owner_id: str, ids_col: str,
                    items: DataFrame, item_id: str) -> DataFrame:
    """Full outer pairing of owners with the items whose ids their arrays hold.

    Returns (``owner_id``, ``item_id``): each (owner, item) pair once when the
    item's id is in the owner's array; (owner, null) once for an owner none of
    whose ids is an item; (null, item) once for an item in no array.  A partly
    matched owner gets no null row.

    Null ids never enter a join, and matches, lonely owners and lonely items are
    found by joins that can be split where one item is in most arrays.
    """
    owned = owners.select(F.col(owner_id).alias("owner_id"), F.explode(F.array_distinct(F.col(ids_col))).alias("id"))
    owned = owned.where("id IS NOT NULL")
    item_ids = items.select(F.col(item_id).alias("item_id")).distinct()
    matched = owned.join(item_ids, F.col("id") == F.col("item_id")).select("owner_id", "item_id").distinct()
    happy = matched.select(F.col("owner_id").alias("happy_id")).distinct()
    lonely_owners = owners.select(F.col(owner_id).alias("owner_id")).distinct().join(
        happy, F.col("owner_id").eqNullSafe(F.col("happy_id")), "left_anti")
    lonely_items = item_ids.join(owned.select("id").distinct(), F.col("id") == F.col("item_id"), "left_anti")
    return matched.unionByName(lonely_owners, allowMissingColumns=True).unionByName(
        lonely_items, allowMissingColumns=True)


def pair_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Inner join that keeps each side whole as a struct column."""
    l = left.select(F.struct(*[F.col(c) for c in left.columns]).alias(left_name))
    r = right.select(F.struct(*[F.col(c) for c in right.columns]).alias(right_name))
    return l.join(r, F.col(f"{left_name}.{left_key}") == F.col(f"{right_name}.{right_key}"), "inner")
