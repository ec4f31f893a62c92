"""Connected components by iterative local contraction (based on Łącki et al., 2018).

In each iteration, every task merges the nodes connected by its partition of the edges. When tasks assign a node
different roots, edges between those roots form the next, smaller graph. Nodes get new random ranks in each iteration,
so the graph shrinks by a constant factor and even long chains converge in a logarithmic number of iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, pmod, xxhash64

from shelfsignal.llm.arrays import batch_by_size
from shelfsignal.sources.scratch import materialize

EDGES_PER_TASK = 250_000


def _label_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node in 0 .. n_nodes - 1 with the smallest node in its connected component."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the lowest-ranked node in its local component."""
    endpoints = np.concatenate([edges["left"], edges["right"]])
    ranks = np.concatenate([edges["left_rank"], edges["right_rank"]])
    nodes, first_idx, node_idx = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_idx], kind="stable")
    left, right = np.argsort(rank_order)[node_idx].reshape(2, -1)
    nodes = nodes[rank_order]
    return pa.record_batch(
        {"node": nodes, "local_root": nodes[_label_components(left, right, len(nodes))]}
    )


def _contract_graph(
    edges: DataFrame, n_edges: int, links_per_task: int, seed: int
) -> DataFrame:
    """Return each node with every ``local_root`` assigned to it by a task, and the smallest of them as ``root``."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batch_by_size(batches, 2 * links_per_task):
            yield _find_local_components(pa.Table.from_batches(batch_group))

    ranked = edges.withColumns(
        {f"{side}_rank": xxhash64(side, lit(seed)) for side in ("left", "right")}
    )
    partition_id = pmod(
        greatest("left_rank", "right_rank"), lit(math.ceil(n_edges / links_per_task))
    )
    merged = (
        ranked.withColumn("share", partition_id)
        .groupBy("share")
        .applyInArrow(contract_partition, "node long, local_root long")
    )
    # A node has at most one row per group of edge batches, regardless of its degree.
    return merged.withColumn(
        "root", F.min("local_root").over(Window.partitionBy("node"))
    ).distinct()


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in ``edges`` (left, right) to ``root``, the representative node of its component."""
    edges = materialize(edges.select("left", "right"), "links")
    root_mappings = []
    while n_edges := edges.count():
        merged = materialize(
            _contract_graph(edges, n_edges, links_per_task, seed=len(root_mappings)),
            "contraction",
        )
        roots_match = col("local_root") == col("root")
        root_mappings.append(merged.where(roots_match).select("node", "root"))
        edges = (
            merged.where(~roots_match)
            .select(col("local_root").alias("left"), col("root").alias("right"))
            .distinct()
        )

    roots = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for mapping in reversed(root_mappings):
        joined = mapping.join(roots.toDF("root", "final_root"), "root", "left")
        roots = joined.select("node", coalesce("final_root", "root").alias("root"))
    return roots
