"""Connected components of a table of links, by alternating star contractions.

Each round ties every node to the smallest node it knows of, first among its larger neighbours and
then among its smaller ones, until the links are stars around the smallest node of each component.
The links stay distributed; the driver sees two numbers for each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.llm.scratch import saved


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node but the smallest itself.

    ``links`` has the long columns ``a`` and ``b``. Null ends, repeated links and links of a node to
    itself are ignored; without links the result is empty.
    """
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    )
    before = None
    for step in range(100):
        edges = saved(edges if before is None else _contracted(edges), folder, f"links-{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
    raise RuntimeError("the links have not settled after 100 rounds")


def _contracted(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("node").alias("u"), F.col("component").alias("v")).union(edges.select("component", "node"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    tied = large.join(least, "u")
    return tied.select("u", "m").union(tied.where("v > m").select("v", "m")).distinct().toDF("node", "component")
