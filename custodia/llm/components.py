"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.runtime import materialize, new_run_folder


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a``, ``b``).

    The component is the smallest node reachable.  Each pass first points the
    larger neighbours of every node at its smallest neighbour, then does the
    same among the smaller neighbours, until every component is a star around
    its smallest node; the number of passes grows with the logarithm of the
    component size.  Neighbours are never gathered, only their minimum is, so
    a node with very many links is no burden on one task.  Every pass is
    written to the shared folder, which keeps plans short and survives lost
    executors.
    """
    folder = new_run_folder(spark, "components")
    edges = materialize(spark, links.select("a", "b").where("a <> b").distinct(),
                        os.path.join(folder, "0"))
    seen, step = _fingerprint(edges), 0
    while seen[0]:
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.where("b > a").join(_least(both), "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = _least(large)
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        edges = materialize(spark, small, os.path.join(folder, str(step)))
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
