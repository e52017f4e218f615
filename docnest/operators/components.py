"""Connected components of a bipartite graph, by iterated min-label propagation.

Nodes are the two key columns of an edge table (for enrollments: students and
courses). Every right-side node starts labelled with its own id. Each round gives every
left-side node the smallest label among its neighbours. Once the neighbours of every left
node agree, these labels are final. Otherwise every right-side node takes the smallest
label among its left neighbours, and labels are shortcut by pointer jumping: a label is
itself a right-side id, so ``label(label(x))`` is another candidate, and composing the
label map with itself JUMPS times lets a label travel 2**JUMPS steps up its chain in one
round. Jumping stops at a step that changes nothing; it only touches the right-side label
table, never the edges.

Every step's result is written as a table in the checkpoint folder and says itself whether
anything moved, so plans and lineage stay one step long and a lost executor only
recomputes part of one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docnest.operators.lookup import bounded_broadcast
from docnest.operators.materialize import materialize

# Most pointer-jumping steps per round (each doubles how far a label can travel).
JUMPS = 8


def bipartite_components(edges: DataFrame, left: str, right: str, component: str = "component") -> DataFrame:
    """For every distinct ``left`` node, the smallest ``right`` id in its component.

    Labels only ever decrease, so the rounds come to an end by themselves.
    """
    pairs = materialize(
        edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct(),
        "component-edges")
    labels = materialize(pairs.select(right).distinct().withColumn("label", F.col(right)),
                         "component-labels")
    n_right = labels.count()
    while True:
        left_labels = materialize(
            pairs.join(bounded_broadcast(labels, n_right), right)
            .groupBy(left).agg(F.min("label").alias("label"), F.max("label").alias("highest")), "component-left")
        if left_labels.where("label < highest").isEmpty():
            return left_labels.select(left, F.col("label").alias(component))
        labels = materialize(pairs.join(left_labels, left).groupBy(right).agg(F.min("label").alias("label")),
                             "component-labels")
        for _ in range(JUMPS):
            hop = labels.select(F.col("label").alias("__hop"), F.col(right).alias("__via"))
            shorter = F.coalesce(F.col("__hop") < F.col("label"), F.lit(False))
            jumped = materialize(
                labels.join(bounded_broadcast(hop, n_right), labels["label"] == hop["__via"], "left")
                .select(right, F.when(shorter, F.col("__hop")).otherwise(F.col("label")).alias("label"),
                        shorter.alias("moved")), "component-labels")
            labels = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
