"""Connected components of arbitrarily large graphs, using randomised contraction."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.sources.workspace import IterationState, materialize

LINKS_PER_BATCH = 250_000


def connected_components(links: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return `*group_cols, node, component` for each node connected to another by the edges `*group_cols, a, b`.

    All columns are non-null longs, and each group is an independent graph. `component` is the ID of an arbitrary
    member, shared by the whole component. Each iteration merges every node into its neighbour with the smallest
    hash. This removes a constant fraction of the nodes, so even long chains converge in few iterations.
    """
    mappings, state = [], IterationState()
    remaining_edges = state.advance(_contract_to_stars(links, group_cols, seed=0))
    for seed in count():
        candidates = remaining_edges.select(
            *group_cols, F.explode(F.array("a", "b")).alias("node"), "b"
        )
        representative = F.min_by("b", _node_priority("b", seed)).alias("component")
        mapping = materialize(
            candidates.groupBy(*group_cols, "node").agg(representative)
        )
        mappings.append(mapping)
        relabelled = _relabel_nodes(
            _relabel_nodes(remaining_edges, mapping, group_cols, "a"),
            mapping,
            group_cols,
            "b",
        )
        remaining_edges = state.advance(
            _contract_to_stars(relabelled, group_cols, seed + 1)
        )
        if remaining_edges.isEmpty():
            break
    components = mappings.pop()
    while mappings:
        components = materialize(
            _relabel_nodes(mappings.pop(), components, group_cols, "component")
        )
    return components


def find_min_reachable_nodes(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node reachable from each node, given a batch of edges over nodes 0 to `num_nodes` - 1."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root


def _node_priority(node: str, seed: int) -> Column:
    """Hash node IDs to get a new ordering per iteration. The hash is one-to-one on longs, so there are no ties."""
    return F.xxhash64(F.lit(seed), node)


def _relabel_nodes(
    rows: DataFrame, mapping: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    labels = mapping.select(
        *group_cols, F.col("node").alias(column), F.col("component").alias("_merged")
    )
    joined = lookup_join(rows, labels, [*group_cols, column], "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).select(
        *rows.columns
    )


def _contract_to_stars(
    links: DataFrame, group_cols: Sequence[str], seed: int
) -> DataFrame:
    """Contract each batch map-side, linking every node `a` directly to its reachable node `b` with the smallest hash."""

    def contract_batch(batch: pa.Table) -> pa.RecordBatch:
        def concat_columns(first: str, second: str) -> np.ndarray:
            return np.concatenate([batch[first].to_numpy(), batch[second].to_numpy()])

        nodes = np.column_stack(
            [
                *(concat_columns(name, name) for name in group_cols),
                concat_columns("rank_a", "rank_b"),
                concat_columns("a", "b"),
            ]
        )
        nodes, node_indices = np.unique(nodes, axis=0, return_inverse=True)
        root = find_min_reachable_nodes(*node_indices.reshape(2, -1), len(nodes))
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            [
                *nodes[non_roots, :-2].T,
                nodes[non_roots, -1],
                nodes[root[non_roots], -1],
            ],
            [*group_cols, "a", "b"],
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= LINKS_PER_BATCH:
                yield contract_batch(pa.Table.from_batches(buffer))
                buffer, num_rows = [], 0
        if num_rows:
            yield contract_batch(pa.Table.from_batches(buffer))

    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    distinct_edges = (
        links.filter(F.col("a") != F.col("b"))
        .select(*group_cols, *endpoints)
        .distinct()
    )
    ranked_edges = distinct_edges.withColumns(
        {"rank_a": _node_priority("a", seed), "rank_b": _node_priority("b", seed)}
    )
    return ranked_edges.mapInArrow(
        contract_partition, ", ".join(f"{name} long" for name in distinct_edges.columns)
    )
