"""Connected components of a graph held as DataFrames.

Minimum-label propagation: every node starts with its own label and, each
round, takes the smallest label among itself and its neighbours.  A round
is a join of edges with labels plus a grouped minimum (combined map-side),
so no node's neighbourhood is gathered in one place.  Rounds repeat until no
label changes; the number of rounds follows the graph's diameter, not its
size.  Each round's labels are checkpointed to the shared checkpoint folder,
which cuts the lineage and lets a lost executor recompute only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (both
    present in ``nodes``), taken as undirected.  Ids compare in the column's
    natural order (binary order for strings).  Output: ``node``,
    ``component`` and ``size``.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), F.col("label").alias("offer")
        )
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        updated = (
            labels.join(best, "node", "left")
            .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"), (F.col("offer") < F.col("label")).alias("__changed"))
            .checkpoint()
        )
        changed = updated.where(F.col("__changed")).limit(1).count()
        labels = updated.select("node", "label")
        if not changed:
            sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
            return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")
