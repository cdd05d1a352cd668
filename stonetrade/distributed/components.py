"""Connected components by iterative graph contraction.

Based on Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local contractions" (2018).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonetrade.distributed.joins import join_lookup
from stonetrade.storage.scratch import IterationMaterializer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the undirected edges (`left`, `right`) to its `component`, identified by its minimum node.

    Each iteration hashes the nodes with a new seed, labels every node with the lowest-hash node
    among itself and its neighbours, and merges nodes that share a label. This shrinks a component
    by a constant factor regardless of its shape, so a chain of n nodes takes about log n iterations.
    Neighbours are aggregated rather than collected, so high-degree nodes are not a bottleneck.
    """
    label_history = []
    materializer = IterationMaterializer()
    for seed in count():
        labels = materialize(_min_neighbour_labels(edges, seed))
        label_history.append(labels)
        relabelled = _relabel(_relabel(edges, "left", labels), "right", labels)
        edges = materializer.advance(
            relabelled.where(F.col("left") != F.col("right")).distinct()
        )
        if edges.isEmpty():
            break
    # Compose the label mappings in reverse, starting with the last iteration, which is the smallest.
    final_labels = label_history.pop()
    for labels in reversed(label_history):
        final_labels = _relabel(labels, "label", final_labels)
    component_ids = final_labels.groupBy("label").agg(F.min("node").alias("component"))
    return join_lookup(final_labels, component_ids, ["label"], "inner").select(
        "node", "component"
    )


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = F.col("left"), F.col("right")
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), node).alias("order"), node.alias("node"))
            for node in endpoints
        )
    )
    candidates = edges.select(
        F.explode(F.array(*endpoints)).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("label"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined = join_lookup(
        df, labels.select("node", "label").toDF(column, "replacement"), [column]
    )
    return joined.withColumn(column, F.coalesce("replacement", column)).select(
        *df.columns
    )
