"""Connected components in few rounds, without expanding any group into pairs.

Links are rewritten by alternating two local rules until every component is a star around its
smallest node: each node hands its larger neighbours to the smallest node it knows, then
gathers its smaller neighbours under the smallest of them. A chain of n links needs about
log(n) rounds. Each round is written to the shared folder, which keeps the plan short and
survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def link_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``, of one type).

    The component is its smallest node. Links with a null end and links of a node to itself
    join nothing; a node that only has such links is left out.
    """
    shared_dir(spark)  # checkpoints land in the shared folder
    stars = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .where("a is not null and b is not null and a <> b").distinct().checkpoint())
    seen = None
    while True:
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        raised = (both.join(lowest, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())
        lowest = raised.groupBy("node").agg(F.min("root").alias("low"))
        ends = F.explode(F.array("node", "root")).alias("node")
        stars = raised.join(lowest, "node").select(ends, F.col("low").alias("root")).where("node <> root")
        stars = stars.distinct().checkpoint()
        state = stars.agg(F.count("node"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen:
            break
        seen = state
    members = stars.select("node", F.col("root").alias("component"))
    return members.union(stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct())


def connected_components(spark: SparkSession, incidence: DataFrame) -> DataFrame:
    """``node, component`` where every node of a ``group`` is linked to all others of the group.

    Each group becomes a star around its smallest node, so a group that holds a third of all
    nodes adds one link for each of them.
    """
    centres = incidence.groupBy("group").agg(F.min("node").alias("b"))
    links = incidence.join(centres, "group").select(F.col("node").alias("a"), "b")
    found = link_components(spark, links)
    nodes = incidence.select("node").where("node is not null").distinct()
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
