"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.session import fresh_path


def connected_components(links: DataFrame) -> DataFrame:
    """A row (``node``, ``component``) for each node of ``links`` (longs ``a`` and ``b``).

    Each pass moves every node onto the neighbour, or itself, that comes first in an order
    drawn anew for the pass, and keeps the links between the nodes that are left; a fixed
    share of them goes in each pass, whatever the graph's shape. The component is one of
    its nodes. Each pass is written to the shared folder, so lineage stays short.
    """
    spark = links.sparkSession
    path = fresh_path(spark, "components")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    links = written(links.where("a <> b").select("a", "b"), "links-0")
    found = None
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), node.alias("node"))
        first = both.groupBy("a").agg(F.least(F.min(rank(F.col("b"))), rank(F.col("a"))).alias("first"))
        moves = written(first.select(F.col("a").alias("node"), F.col("first.node").alias("next")), f"moves-{turn}")
        ends = links
        for end in ("a", "b"):
            to = moves.select(F.col("node").alias(end), F.col("next").alias(f"new_{end}"))
            ends = ends.join(to, end)
        left = ends.where("new_a <> new_b").select(
            F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
        )
        links = written(left.distinct(), f"links-{turn}")
        if found is None:
            found = moves.select("node", F.col("next").alias("component"))
        else:
            step = moves.select(F.col("node").alias("component"), "next")
            found = found.join(step, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")
            )
            found = written(found, f"found-{turn}")
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found
