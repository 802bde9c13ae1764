"""Graph algorithms on square sparse matrices, where each entry is an edge from its row index to its column index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.matrices.iteration import make_matrix_aggregator
from tallyworks.matrices.store import CELL_KEYS, SparseMatrices
from tallyworks.operators.components import connected_components
from tallyworks.operators.joins import lookup_join, repeated_lookup
from tallyworks.operators.sizing import materialize_for_join
from tallyworks.sources.workspace import IterationState, materialize

NODE_KEYS = ["matrix_id", "node"]


def pagerank(
    adjacency: SparseMatrices, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each node's PageRank as `importance` after a fixed number of iterations, weighting edges by absolute value.

    Ranks sum to 1 per matrix. The mass lost to damping and dangling nodes is therefore 1 minus the mass
    propagated along edges, and it is redistributed uniformly.
    """
    edges = adjacency.entries.select(
        "matrix_id",
        F.col("row_no").alias("node"),
        "col_no",
        F.abs("val").alias("weight"),
    )
    targets = edges.select("matrix_id", F.col("col_no").alias("node"))
    endpoints = edges.unionByName(targets, allowMissingColumns=True)
    nodes = materialize(
        endpoints.groupBy(*NODE_KEYS).agg(F.sum("weight").alias("out_weight"))
    )
    transition_weight = (damping * (F.col("weight") / F.col("out_weight"))).alias(
        "share"
    )
    zero_contribs = nodes.select(*NODE_KEYS, F.lit(0.0).alias("received"))
    with_aggregates = make_matrix_aggregator(nodes)

    def redistribute_mass(contrib_sums: DataFrame) -> DataFrame:
        with_uniform_share = with_aggregates(
            contrib_sums, ((1 - F.sum("received")) / F.count("*")).alias("even_share")
        )
        return with_uniform_share.select(
            *NODE_KEYS, (F.col("received") + F.col("even_share")).alias("importance")
        )

    state, contrib_sums = IterationState(), zero_contribs
    with repeated_lookup(
        lookup_join(edges, nodes, NODE_KEYS).select(
            *NODE_KEYS, "col_no", transition_weight
        ),
        NODE_KEYS,
    ) as join_edges:
        for _ in range(iterations):
            contribs = join_edges(redistribute_mass(contrib_sums)).select(
                "matrix_id", "col_no", F.col("share") * F.col("importance")
            )
            contrib_sums = state.advance(
                zero_contribs.union(contribs)
                .groupBy(*NODE_KEYS)
                .agg(F.sum("received").alias("received"))
            )
    return redistribute_mass(contrib_sums)


def find_diagonal_blocks(adjacency: SparseMatrices) -> DataFrame:
    """Return each node's connected component, identified by its smallest node, and the component's size."""
    edges = adjacency.entries.select(*CELL_KEYS).toDF("matrix_id", "a", "b")
    components = connected_components(edges, ["matrix_id"])
    block_keys = ["matrix_id", "component"]
    blocks = components.groupBy(*block_keys).agg(
        F.min("node").alias("block_id"), F.count("*").alias("block_size")
    )
    isolated_nodes = (
        edges.filter("a = b")
        .select("matrix_id", F.col("a").alias("node"))
        .join(components, NODE_KEYS, "anti")
    )
    return (
        lookup_join(components, materialize_for_join(blocks), block_keys)
        .select(*NODE_KEYS, "block_id", "block_size")
        .union(isolated_nodes.select(*NODE_KEYS, "node", F.lit(1)))
    )
