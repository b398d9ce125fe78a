"""Connected components for general graphs and for adjacent cells in a grid."""

import itertools
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.session import checkpoint_reliably, register_module_by_value

BLOCK_SIDE = 64

_LABEL_SCHEMA = "node long, component long"

register_module_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``a``-``b`` with a representative of its ``component``, ignoring self-loops.

    Each iteration ranks the nodes by a newly seeded hash and merges each into the lowest-ranked node reachable
    within one batch of edges. This removes a constant fraction of the nodes for any topology, so even a long
    chain converges in O(log n) iterations. The mappings are then composed in reverse to label the original nodes.
    """
    edges = edges.filter(F.col("a") != F.col("b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        seed = F.lit(len(mappings))
        ranked = edges.select(
            "a",
            "b",
            *(
                F.xxhash64(endpoint, seed).alias(f"{endpoint}_rank")
                for endpoint in "ab"
            ),
        )
        batch_labels = ranked.hint("rebalance", "a").mapInArrow(
            lambda batches: map(_label_batch, batches), _LABEL_SCHEMA
        )
        representative = F.min_by("component", F.xxhash64("component", seed))
        mapping = checkpoint_reliably(
            batch_labels.groupBy("node").agg(representative.alias("component"))
        )
        mapped_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        endpoints = [
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        ]
        edges = checkpoint_reliably(
            mapped_edges.filter(F.col("new_a") != F.col("new_b"))
            .select(*endpoints)
            .distinct()
        )
        mappings.append(mapping)
    return reduce(lambda acc, labels: _relabel(labels, acc), reversed(mappings))


def grid_connected_components(
    cells: DataFrame, axes: Sequence[str], block_side: int = BLOCK_SIDE
) -> DataFrame:
    """Label each cell's ``node`` with its ``component``. Cells are adjacent if no axis differs by more than 1.

    ``cells`` must have distinct integer coordinates and a unique ``node`` id. The grid is partitioned into
    blocks that overlap by one cell, so any two adjacent cells share a block, and a block's volume bounds its
    row count regardless of skew. Each block is labelled in memory. Only labels that share a cell in an overlap
    go through the distributed algorithm.
    """
    block_cols = [f"{axis}_block" for axis in axes]
    block_cells = cells.select("node", *axes)
    for axis, block_col in zip(axes, block_cols):
        block_starts = [
            (F.col(axis) - shift) - F.pmod(F.col(axis) - shift, F.lit(block_side))
            for shift in (0, 1)
        ]
        block_cells = block_cells.withColumn(
            block_col, F.explode(F.array_distinct(F.array(*block_starts)))
        )
        block_cells = block_cells.withColumn(axis, F.col(axis) - F.col(block_col))

    block_labels = block_cells.groupBy(*block_cols).applyInArrow(
        lambda block: _label_block(block, axes, block_side), _LABEL_SCHEMA
    )
    node_labels = checkpoint_reliably(
        block_labels.groupBy("node").agg(
            F.sort_array(F.collect_set("component")).alias("labels")
        )
    )
    first_label = F.col("labels")[0]
    label_edges = node_labels.select(
        first_label.alias("a"), F.explode("labels").alias("b")
    )
    return _relabel(
        node_labels.select("node", first_label.alias("component")),
        connected_components(label_edges),
    )


def _relabel(labels: DataFrame, parent_labels: DataFrame) -> DataFrame:
    """Replace each component with its parent in ``parent_labels``, if it has one."""
    joined = labels.join(parent_labels.toDF("component", "parent"), "component", "left")
    return joined.select("node", F.coalesce("parent", "component").alias("component"))


def _label_batch(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Label each node with the lowest-ranked node reachable within this batch of edges."""
    endpoints, ranks = (
        np.concatenate([edges[f"a{suffix}"], edges[f"b{suffix}"]])
        for suffix in ("", "_rank")
    )
    _, first_indices, node_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {
            "node": nodes,
            "component": nodes[
                _find_component_roots(len(nodes), *np.split(node_indices, 2))
            ],
        }
    )


def _label_block(block: pa.Table, axes: Sequence[str], block_side: int) -> pa.Table:
    """Label each cell with the first node of its component within the block. Coordinates are block-relative."""
    strides = (block_side + 2) ** np.arange(len(axes))
    flat_coords = sum(
        block[axis].to_numpy() * stride for axis, stride in zip(axes, strides)
    )
    order = np.argsort(flat_coords)
    flat_coords = flat_coords[order]
    nodes = block["node"].to_numpy()[order]

    offsets = np.array(list(itertools.product((-1, 0, 1), repeat=len(axes)))) @ strides
    neighbour_coords = flat_coords[:, None] + offsets[offsets > 0]
    neighbour_indices = np.searchsorted(flat_coords, neighbour_coords).clip(
        max=len(flat_coords) - 1
    )
    is_adjacent = flat_coords[neighbour_indices] == neighbour_coords
    roots = _find_component_roots(
        len(nodes), np.nonzero(is_adjacent)[0], neighbour_indices[is_adjacent]
    )
    return pa.table({"node": nodes, "component": nodes[roots]})


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, given the edges ``src``-``dst``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
