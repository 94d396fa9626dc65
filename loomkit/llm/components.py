"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns id and component (the smallest id connected to it) of every
    vertex in ``edges`` (two long columns) that has an edge to another one.

    Alternates two steps that hang neighbours onto smaller ones until every
    component is a star around its smallest vertex. Each step is a minimum
    per vertex and a join, so a vertex with very many edges is never gathered
    in one place; each round's edges are checkpointed."""
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    now = _checksummed(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                       .filter("u != v").distinct())
    while True:
        stars, before = now
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        # Larger neighbours of a vertex move to its smallest neighbour or itself.
        large = (both.filter("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        # Then a vertex's smaller neighbours, and itself, move to the smallest.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"),
                                               F.col("m").alias("v"))
                 .filter("u != v").distinct())
        now = _checksummed(small)
        if now[1] == before:
            roots = now[0].select(F.col("v").alias("u"), "v").distinct()
            return now[0].union(roots).toDF("id", "component")


def _checksummed(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = edges.checkpoint()
    mixed = F.xxhash64("u", "v")
    return edges, tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.bitwiseAND(0xFFFFFFFF)))
                        .first())
