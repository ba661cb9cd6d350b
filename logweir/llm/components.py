"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.staging import staged


def _signature(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the component's smallest node) for every linked node.

    ``edges`` holds two long columns, ``a`` and ``b``, in any order and number.
    Nodes without an edge to another node do not appear; an empty input gives an
    empty result.

    Alternates two steps that point each node's neighbours at the smallest node
    it knows (large-star, then small-star), until every edge leads straight to a
    root. That takes about log2 of the longest path in rounds, keeps the number
    of edges from growing, and leaves no group of neighbours to one task: minima
    are aggregated on both sides of the shuffle and joined back from a table.
    """
    edges = staged(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "edges"
    )
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = staged(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "large-star")
        large = staged(
            both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(),
            "large-star-edges",
        )
        nearest = staged(large.groupBy("u").agg(F.min("v").alias("m")), "small-star")
        small = large.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(small.unionByName(nearest.withColumnRenamed("m", "v")).distinct(), "small-star-edges")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
