"""Distributed connected components over an edge list, without collecting it on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.operators.skew import salted_join
from railtally.runtime import checkpoint_and_coalesce, materialize_to_parquet

_EDGES_SCHEMA = "child long, parent long"


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs, pointing each node at the lowest ID in its local component."""
    edges = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
    yield pa.record_batch({"child": nodes, "parent": nodes[parent]}).filter(
        nodes != nodes[parent]
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for a two-column edge list. A component's lowest ID is its label and has no row.

    Edge contraction and pointer jumping alternate until only star graphs remain, taking O(log n) iterations.
    Contraction shuffles each node's edges to lower IDs into one partition; map-side contraction ensures that each task
    emits at most one such edge per node. Pointer jumping then links each child to its grandparent, using a salted join
    to avoid skew from high-degree nodes.
    """
    edges = checkpoint_and_coalesce(edge_list).mapInArrow(
        _contract_edges, _EDGES_SCHEMA
    )
    while True:
        edges = materialize_to_parquet(
            checkpoint_and_coalesce(edges.repartition("child")).mapInArrow(
                _contract_edges, _EDGES_SCHEMA
            )
        )
        endpoints = edges.union(edges.select("parent", F.lit(None))).toDF(
            "parent", "above"
        )
        unconverged_nodes = checkpoint_and_coalesce(
            endpoints.groupBy("parent")
            .agg(F.min("above").alias("above"), F.count("*").alias("mentions"))
            .filter("above IS NOT NULL AND mentions > 1")
        )
        if unconverged_nodes.isEmpty():
            return edges.toDF("doc_id", "component_id")
        with_grandparents = salted_join(edges, unconverged_nodes, ["parent"], "left")
        edges = with_grandparents.select(
            "child", F.coalesce("above", "parent").alias("parent")
        )
