import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tallyworks.llm import golay, queries, simhash
from tallyworks.sources.workspace import materialize
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    create_edge_case_documents_df,
    generate_text,
    reference_connected_components,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def generate_bit_flip_masks(num_bits, max_flips):
    masks = [
        sum(1 << bit for bit in positions)
        for num_flips in range(max_flips + 1)
        for positions in combinations(range(num_bits), num_flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def test_golay_code_is_perfect():
    assert sorted(golay.syndromes(generate_bit_flip_masks(23, 3))) == list(range(2048))
    assert {len(set(patterns)) for patterns in golay.correction_table()} == {1, 6}


def test_fingerprints_within_hamming_distance_three_share_a_key():
    corrections = golay.correction_table()
    flip_masks = generate_bit_flip_masks(64, 3)
    for original in np.random.default_rng(0).integers(-(2**63), 2**63, 10):
        matched_indices = set()
        for indices, keys in simhash.fuzzy_keys(original ^ flip_masks, corrections):
            matched_indices.update(indices[np.isin(keys, keys[indices == 0])].tolist())
        assert len(matched_indices) == len(flip_masks)


def test_unrelated_fingerprints_have_few_key_collisions():
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 10_000)
    keys = np.concatenate(
        [keys for _, keys in simhash.fuzzy_keys(fingerprints, golay.correction_table())]
    )
    assert len(keys) - len(np.unique(keys)) < 20


def test_sample_data_groups_match_brute_force(spark, medium_dir):
    rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_by_id = reference_connected_components(edges, fingerprints)
    expected = sorted(
        (doc_id, f"{value:016x}", component_by_id[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, medium_dir)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_components_match_brute_force_for_multi_block_cluster_and_long_chain(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 8)
    rng = random.Random(0)
    dense_cluster = {
        0x0123456789ABCDEF ^ sum(1 << bit for bit in rng.sample(range(30), 3))
        for _ in range(150)
    }
    fingerprints = sorted(
        dense_cluster | {(1 << num_bits) - 1 for num_bits in range(0, 63, 3)}
    )
    edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3
    ]
    fingerprints_df = materialize(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    )
    actual = collect_sorted_rows(simhash.fingerprint_components(fingerprints_df))
    assert reference_connected_components(
        actual, fingerprints
    ) == reference_connected_components(edges, fingerprints)


def test_assigns_fingerprint_and_group_to_edge_case_rows(spark):
    groups_df = simhash.find_near_duplicate_groups(create_edge_case_documents_df(spark))
    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in groups_df.collect()
    ]
    expected = [
        (doc_id, reference_fingerprint(text), 1 if doc_id in (2, 3) else doc_id)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = create_edge_case_documents_df(
        spark,
        [(20, generate_text(7, 70_000).upper() + " more"), (None, generate_text(5))],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        {row for row in EDGE_CASE_ROWS if row[0] not in (2, 3)}
    )


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError):
        simhash.fingerprint_components(
            spark.range(1).toDF("fingerprint"), max_distance=4
        )
