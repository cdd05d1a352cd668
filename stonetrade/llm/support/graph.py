"""Connected components for edge lists in which connected edges are mostly colocated."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonetrade.distributed.components import connected_components
from stonetrade.distributed.joins import join_lookup
from stonetrade.llm.support.batches import ship_package_to_executors
from stonetrade.llm.support.groups import with_group_totals
from stonetrade.llm.support.workspace import Workspace


def find_connected_components(
    edges: DataFrame, workspace: Workspace, chunk_links: int = 1_000_000
) -> DataFrame:
    """Label each `node` of the materialized edges (`left`, `right`) with the minimum node id in its `component`.

    Tasks first contract chunks of `chunk_links` edges in memory, without a shuffle. Only
    components that span multiple chunks then need a distributed merge.
    """
    ship_package_to_executors(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(edge_batch.shape[1] for edge_batch in chunk) >= chunk_links:
                yield _contract_edges(np.hstack(chunk))
                chunk = []
        if chunk:
            yield _contract_edges(np.hstack(chunk))

    n_chunks = max(1, math.ceil(edges.count() / chunk_links))
    local_roots = workspace.store(
        edges.select("left", "right")
        .coalesce(n_chunks)
        .mapInArrow(contract_partition, "node long, root long")
    )
    if n_chunks == 1:
        return local_roots.withColumnRenamed("root", "component")
    boundary_nodes = with_group_totals(
        local_roots,
        "node",
        "root",
        {"least": F.min("root")},
        F.min("root") < F.max("root"),
    )
    cross_chunk_edges = workspace.store(
        boundary_nodes.select("root", "least")
        .toDF("left", "right")
        .where("left != right")
        .distinct()
    )
    roots = local_roots.groupBy("node").agg(F.min("root").alias("root"))
    merged = join_lookup(
        roots,
        connected_components(cross_chunk_edges).withColumnRenamed("node", "root"),
        ["root"],
    )
    return workspace.store(
        merged.select("node", F.coalesce("component", "root").alias("component"))
    )


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Map each node in `edges` to the minimum node id in its connected component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parents]})
