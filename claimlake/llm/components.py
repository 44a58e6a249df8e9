"""Connected components of a graph stored as pairs.

Two steps alternate until nothing changes.  Every node connects its larger
neighbours to the smallest of its neighbourhood, then its smaller ones.  Each
component ends as a star around its smallest node, after about log(n) rounds.
Neighbourhood minima are taken in slices, so a node with very many neighbours
is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import Workspace, with_key_totals


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a`` and ``b``, not
    NULL) that is not the smallest node of its component."""
    edges = work.store(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = with_key_totals(both, ["u"], F.col("v"), {"low": (F.min("v"), F.min)})
        large = nearest.where("v > u").select(
            F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        nearest = with_key_totals(large, ["u"], F.col("v"), {"low": (F.min("v"), F.min)})
        small = nearest.select(F.explode(F.array(
            F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))
        )).alias("e")).select("e.u", "e.v").where("u <> v").distinct()
        edges = work.store(small)
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
