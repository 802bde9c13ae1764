"""Brute-force reference implementations and metrics for results that have no SQL reference."""

from collections import defaultdict

import numpy as np
import pandas as pd

from tallyworks.plans.inputs_sql import COMMENT_LOG_CTE, MATRICES_CTE, word_counts
from tests.compare import connect


def query(data_dir: str, sql: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def load_valid_cells(data_dir: str, layout: str) -> pd.DataFrame:
    return query(
        data_dir, f"WITH {MATRICES_CTE} SELECT * FROM cells WHERE layout = '{layout}'"
    )


def compute_singular_values(cells: pd.DataFrame) -> np.ndarray:
    """Return a matrix's singular values in descending order, computed per block of connected rows and columns."""
    components = find_connected_components(zip(cells.row_no, -cells.col_no))
    singular_values = []
    for _, block_cells in cells.groupby(cells.row_no.map(components)):
        rows = pd.factorize(block_cells.row_no)[0]
        cols = pd.factorize(block_cells.col_no)[0]
        dense_block = np.zeros((rows.max() + 1, cols.max() + 1))
        dense_block[rows, cols] = block_cells.val
        singular_values += list(np.linalg.svd(dense_block, compute_uv=False))
    return np.sort(singular_values)[::-1]


def find_connected_components(edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack += neighbours[node]
    return components


def compute_factor_error_ratio(factors: pd.DataFrame, cells: pd.DataFrame) -> float:
    """Return the ratio of the factorization's squared error to that of a row-mean baseline."""
    vectors = {
        (row.matrix_id, row.side, row.index_no): np.array(row.factors)
        for row in factors.itertuples()
    }
    coords = zip(cells.matrix_id, cells.row_no, cells.col_no)
    predicted = [
        vectors[matrix_id, "row", row] @ vectors[matrix_id, "col", col]
        for matrix_id, row, col in coords
    ]
    row_means = cells.groupby(["matrix_id", "row_no"]).val.transform("mean")
    return ((cells.val - predicted) ** 2).sum() / ((cells.val - row_means) ** 2).sum()


def compute_community_similarities(data_dir: str) -> pd.DataFrame:
    """Return the pairwise cosine similarity matrix of communities, with the diagonal set to 0."""
    counts = query(
        data_dir,
        f"WITH {COMMENT_LOG_CTE}, {word_counts('community')} SELECT * FROM word_counts",
    )
    vectors = counts.pivot(index="community", columns="word", values="n").fillna(0)
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    return pd.DataFrame(
        unit_vectors @ unit_vectors.T * (1 - np.eye(len(unit_vectors))),
        vectors.index,
        vectors.index,
    )


def compute_hourly_profiles(data_dir: str, min_comments: int = 20) -> pd.DataFrame:
    comments = query(
        data_dir, f"WITH {COMMENT_LOG_CTE} SELECT community, hour_no FROM placed"
    )
    counts = pd.crosstab(comments.community, comments.hour_no).reindex(
        columns=range(24), fill_value=0
    )
    counts = counts[counts.sum(axis=1) >= min_comments]
    return counts.div(counts.sum(axis=1), axis=0)


def compute_clustering_cost(profiles: pd.DataFrame, cluster_labels) -> float:
    return (
        ((profiles - profiles.groupby(cluster_labels).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def log_loss(labels: pd.Series, probability) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()
