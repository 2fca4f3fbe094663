"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links``' columns ``a`` and ``b``.

    In each round every node joins its neighbour (or itself) of smallest rank, and the links
    between the joined nodes are the next round's.  In the first round the ids rank themselves, as
    links often lead to the smallest id of a group already, which then is one node at once.  Later
    ranks are random: about a third of the nodes goes in each round, whatever the shape, so rounds
    grow with the logarithm of the input.  Nothing but counts reaches the driver.  Self-links and repeated links are fine; nulls must not occur.
    """
    left = written(links.select("a", "b").where("a != b").distinct(), "links")
    members, step = None, 0
    while left.head(1):
        rank = lambda c: F.struct(F.xxhash64(F.lit(step), c) if step else F.lit(0), F.col(c).alias("id"))
        both = left.union(left.select("b", "a")).toDF("a", "b")
        nearest = both.groupBy("a").agg(F.min(rank("b")).alias("n"))
        joined = nearest.select("a", F.least(rank("a"), F.col("n")).id.alias("to"))
        joined = written(joined, "joined-nodes")
        to = joined.withColumnRenamed("a", "b").withColumnRenamed("to", "to_b")
        left = left.join(joined, "a").join(to, "b").where("to != to_b")
        # Links that are alike now go when their nodes join; looking for them would be another shuffle.
        left = written(left.select(F.col("to").alias("a"), F.col("to_b").alias("b")), "links")
        if members is None:
            members = joined.select(F.col("a").alias("id"), F.col("to").alias("node"))
        else:
            onward = joined.withColumnRenamed("a", "node")
            members = members.join(onward, "node", "left").select("id", F.coalesce("to", "node").alias("node"))
            members = written(members, "members")
        step += 1
    if members is None:
        return left.select(F.col("a").alias("id"), F.col("a").alias("component"))
    smallest = members.groupBy("node").agg(F.min("id").alias("component"))
    return members.join(smallest, "node").select("id", "component")
