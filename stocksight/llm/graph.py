"""Joins and connected components over tables of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksight.session import checkpoint_dir


#: Numbers that one broadcast may hold.
BROADCAST_NUMBERS = 1_000_000


def small(table: DataFrame, numbers: Column | None = None) -> DataFrame:
    """A checkpointed table, marked for broadcast if it holds no more than ``BROADCAST_NUMBERS`` numbers.

    ``numbers`` counts a row's numbers where it holds arrays. Larger tables come
    back as they are and are joined by a shuffle.
    """
    held = table.agg(F.sum(F.lit(len(table.columns)) if numbers is None else numbers + len(table.columns))).first()[0] or 0
    return F.broadcast(table) if held <= BROADCAST_NUMBERS else table


def few(table: DataFrame) -> DataFrame:
    """A table of links in no more parts than the cluster has cores: many near-empty files cost more than the rows."""
    return table.coalesce(table.sparkSession.sparkContext.defaultParallelism)


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: columns ``node``, ``component``.

    ``links`` has two id columns. Nodes that are the smallest of their
    component, and nodes without a link to another one, have no row.

    Links are rewired to ever smaller neighbours, in turn for larger and
    smaller neighbours of each node, until only stars around the smallest ids
    remain; that takes about log(nodes) turns. Each turn is two grouped
    minimums joined back and is cut off by a checkpoint.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    edges = few(few(edges).distinct()).checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
        both = edges.union(edges.select(F.col("component"), F.col("node")))
        least = both.groupBy("node").agg(F.min("component").alias("low"))
        larger = both.join(least, "node").filter("component > node").select(F.col("component").alias("node"), F.least("node", "low").alias("component"))
        larger = few(few(larger).distinct())
        least = larger.groupBy("node").agg(F.min("component").alias("low"))
        ends = F.when(F.col("component") > F.col("low"), F.array("node", "component")).otherwise(F.array("node"))
        smaller = larger.join(least, "node").select(F.explode(ends).alias("node"), F.col("low").alias("component"))
        edges = few(few(smaller).distinct()).checkpoint()
