import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import embeddings
from tallyworks.llm.stable_hashing import HashFamily
from tests.compare import collect_sorted_rows
from tests.llm.samples import reference_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= np.vecdot(orthogonal, unit_vectors)[:, None] * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def generate_unit_vectors(count, rng):
    vectors = rng.normal(size=(count, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("group_size", [10, 100_000])
def test_lsh_collision_rate_is_high_at_threshold_and_low_for_random_pairs(group_size):
    rng = np.random.default_rng(0)
    family = HashFamily.tuned(0.93, group_size, 0.001)
    unit_vectors = generate_unit_vectors(2000, rng)
    keys = family.keys(unit_vectors)
    assert (
        keys == family.keys(generate_vectors_at_cosine(unit_vectors, 0.93, rng))
    ).any(axis=1).mean() > 0.995
    assert (keys == family.keys(generate_unit_vectors(2000, rng))).mean() < 1 / min(
        group_size, 10_000
    )


def test_clusters_chains_and_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_SIZE", 16)
    rng = np.random.default_rng(1)
    centre = generate_unit_vectors(1, rng).repeat(40, axis=0)
    chain = [generate_unit_vectors(1, rng)]
    for _ in range(12):
        chain.append(generate_vectors_at_cosine(chain[-1], 0.94, rng))
    clusters = [
        generate_vectors_at_cosine(centre, cosine, rng)
        for cosine in (0.999, 0.985, 0.95)
    ]
    vectors = np.vstack([generate_unit_vectors(50, rng), *chain, centre[:5], *clusters])
    labels = [int(vec_id % 10 == 0) for vec_id in range(len(vectors))]
    cosines = vectors @ vectors.T
    pairs = combinations(range(len(vectors)), 2)
    edges = [
        (a, b) for a, b in pairs if labels[a] == labels[b] and cosines[a, b] >= 0.93
    ]
    components = reference_connected_components(edges, range(len(vectors)))
    degrees = np.bincount(np.ravel(edges), minlength=len(vectors))

    rows = [
        (vec_id, (vector * (1 + vec_id % 2)).tolist(), labels[vec_id])
        for vec_id, vector in enumerate(vectors)
    ]
    result_df = embeddings.find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), miss_chance=1e-8
    )
    assert collect_sorted_rows(result_df) == [
        (vec_id, degrees[vec_id], root_id, root_id == vec_id)
        for vec_id, root_id in components.items()
    ]


def test_recall_of_sampled_vectors_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_SIZE", 4096)
    rng = np.random.default_rng(2)
    originals = generate_unit_vectors(10_000, rng)
    vectors = np.vstack(
        [originals, generate_vectors_at_cosine(originals, 0.9301, rng)]
    ).astype(np.float32)
    table = pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": list(vectors),
            "label": np.ones(len(vectors)),
        }
    )
    sample_df = embeddings.find_near_duplicate_vectors(
        spark.createDataFrame(table)
    ).filter("vec_id % 100 = 0")
    degrees = np.array(collect_sorted_rows(sample_df))[:, 1]
    true_degrees = (vectors[::100] @ vectors.T >= 0.93).sum(axis=1) - 1
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.99 * true_degrees.sum() >= 198


def test_threshold_is_inclusive_and_duplicate_id_keeps_max_vector(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [3.0, 4.0], 1),
        (2, [-1.0, 0.0], 1),
        (3, [2.999999, -4.0], 1),
    ]
    result_df = embeddings.find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), min_cosine=0.6, miss_chance=1e-8
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e200, 2e200], 1),
        (3, [1e-200, 2e-200], 1),
    ]
    rows += [(4, [1.0, 2.0], None), (5, [1.0, 2.0], None), (6, [1.0, 2.0], 2)]
    rows += [(7, [1.0, 2.0, 0.0], 1), (None, [1.0, 2.0], 1)]
    conflicting_columns = dict.fromkeys(
        ["node", "kept", "pos", "digest", "n_links"], F.lit("own")
    )
    result_df = embeddings.find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, 7, *range(100, 112))
    ]
    assert collect_sorted_rows(result_df) == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]


def test_empty_table(spark):
    assert embeddings.find_near_duplicate_vectors(
        spark.createDataFrame([], SCHEMA)
    ).isEmpty()
