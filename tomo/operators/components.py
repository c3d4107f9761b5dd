"""Connected components of a bipartite graph (members linked through hubs).

Two members are connected when they share a hub (two authors of one book).
Labels start as the member's own id and repeatedly take the least label seen
through any shared hub; a pointer-jumping step then lets each member adopt the
label of its label, which shortens long chains. Work per round is linear in the
edges: member pairs within a hub are never listed, so a book with a thousand
authors costs a thousand rows, not a million. Each round's labels are
checkpointed so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomo.session import pin


def connected_components(members: DataFrame, edges: DataFrame, member: str = "member",
                         hub: str = "hub") -> DataFrame:
    """``(member, component, size)``: the least member id of each member's
    component and the component's member count. Members without edges are
    their own component."""
    edges = edges.select(F.col(member).alias("m"), F.col(hub).alias("h")).where(
        F.col("m").isNotNull() & F.col("h").isNotNull()).distinct()
    edges = pin(edges)
    labels = pin(members.select(F.col(member).alias("m")).distinct()
                 .select("m", F.col("m").alias("label")))
    changed = 1
    while changed:
        hub_label = edges.join(labels, "m").groupBy("h").agg(F.min("label").alias("hl"))
        reached = edges.join(hub_label, "h").groupBy("m").agg(F.min("hl").alias("rl"))
        spread = labels.join(reached, "m", "left").select(
            "m", F.col("label").alias("old"),
            F.least("label", F.coalesce("rl", "label")).alias("label"))
        target = spread.select(F.col("m").alias("t"), F.col("label").alias("tl"))
        jumped = pin(spread.join(target, spread["label"] == target["t"], "left").select(
            "m", "old", F.least("label", F.coalesce("tl", "label")).alias("label")))
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("m", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("m").alias(member), F.col("label").alias("component"), "size")
