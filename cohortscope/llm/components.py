"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """From links ``(a, b)`` to ``(node, component)``, the smallest node reachable.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, under the smallest node it knows.  Links
    become stars after a few rounds, whatever the shape of a component.  Each
    round ends in a checkpoint, so plans stay short and a lost executor costs
    one round at most.  Nodes with no link but to themselves are left out.
    """
    shared_dir(links.sparkSession)
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down, before = down.checkpoint(), None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        moved = up.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct().checkpoint()
        state = down.agg(F.count("*"), F.expr("sum(xxhash64(a, b) % 1000000007)")).first()
        if state == before:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
