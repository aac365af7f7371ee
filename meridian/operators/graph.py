"""Connected components of a membership graph, as iterated DataFrame joins.

Nodes that share a group value (an identity, a blocking key) are linked, and
links are transitive. Each round gives every node the smallest label found in
its groups (two grouped minimums, partially aggregated map-side) and then jumps
every label to its label's label, which halves long chains, so the rounds
grow with the logarithm of the longest chain. It ends when every group has one
label. Each round's results are checkpointed to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.settings import checkpoint_dir


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """``(node, component)`` for every node of ``memberships(node, group)``;
    ``component`` is the smallest node id linked to it, directly or not. Rows
    without a node or a group link nothing and are left out."""
    checkpoint_dir(memberships.sparkSession)
    links = memberships.select(F.col(node).alias("_n"), F.col(group).alias("_g")) \
        .dropna().distinct().checkpoint(eager=True)
    labels = links.select("_n", F.col("_n").alias("_l")).distinct()
    labelled = links.withColumn("_l", F.col("_n"))
    while True:
        groups = labelled.groupBy("_g").agg(F.min("_l").alias("_low"), F.max("_l").alias("_high")) \
            .checkpoint(eager=True)
        if groups.where("_low < _high").isEmpty():
            return labels.select(F.col("_n").alias(node), F.col("_l").alias("component"))
        # A node is in its own groups, so their minimum is at most its label.
        merged = links.join(groups, "_g").groupBy("_n").agg(F.min("_low").alias("_l"))
        parents = merged.select(F.col("_n").alias("_l"), F.col("_l").alias("_top"))
        labels = merged.join(parents, "_l").select("_n", F.col("_top").alias("_l")) \
            .checkpoint(eager=True)
        labelled = links.join(labels, "_n")
