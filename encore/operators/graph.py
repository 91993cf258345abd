"""Connected components of a large undirected graph, as iterated DataFrame joins.

Each round propagates the smallest label seen across every edge, then
shortcuts every label to its own label's label (pointer jumping), which cuts
the number of rounds to roughly the logarithm of the component diameter. Each
round's labels are checkpointed to the shared folder so lineage stays short
and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir


_PARTS = 32  # tasks that share the nodes of one label


def star_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    This connects each group with one edge per member instead of all pairs.
    """
    pairs = memberships.select(group, member).distinct()
    hubs = pairs.groupBy(group).agg(F.min(member).alias("_hub"))
    return (
        pairs.join(hubs, group)
        .filter(F.col(member) != F.col("_hub"))
        .select(F.col(member).alias("src"), F.col("_hub").alias("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (any
    direction). Returns ``node`` and ``component``. Rounds repeat until no
    label changes, so the result is exact whatever the diameter.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    while True:
        # Propagate: every node takes the smallest label among itself and its neighbours.
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        merged = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        # Shortcut: jump to the label of the label. Each label is looked up once, and the nodes of a
        # large component, which share theirs, take the answer in several parts.
        asked = merged.select("label").distinct()
        moves = merged.select(F.col("node").alias("label"), F.col("label").alias("_grand")).filter("_grand < label")
        moves = moves.join(asked, "label").withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
        dealt = merged.withColumn("_part", F.pmod(F.hash("node"), F.lit(_PARTS)))
        jumped = dealt.join(moves, ["label", "_part"], "left").select(
            "node", F.coalesce("_grand", "label").alias("label")
        ).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").filter(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
