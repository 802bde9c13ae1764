"""SimHash near-duplicate detection: generate candidates with Golay-code keys, then verify by Hamming distance.

A fingerprint has two halves of three segments each. A bucket key omits segment i from both halves. It keeps the
rest of one half unchanged, and replaces the rest of the other with a fuzzy index that tolerates two bit errors.

Every pair within Hamming distance 3 is found. One half has at most one error. If it has one, omitting that segment
makes it an exact match, and the other half has at most two. If it has none, omit a differing segment of the other
half. Each fingerprint gets at most 36 keys of at least 33 bits, so about one random pair in 50 million collides.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import corpus, golay
from tallyworks.llm.buckets import (
    collect_tile_members,
    assign_tiles,
    tile_pairs,
    union_edges,
)
from tallyworks.operators.components import connected_components
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

HALF_BITS = 32
# The [start, stop) bit range of each segment within a half.
SEGMENTS = ((0, 11), (11, 22), (22, 32))
BLOCK_SIZE = 2048
PAIRS_PER_STEP = 1_000_000
HASHES_PER_CHUNK = 65_535


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for every input row, including duplicate rows.

    Fingerprints are connected if they differ in at most `max_distance` bits, and `component_id` is the smallest id
    in the connected component. It is null only if every id in the component is null. Null and blank texts have
    fingerprint 0 and are matched like any other.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id. Null ids sort last, and ties
    are broken by a hash of the text."""
    by_key = _assign_duplicate_groups(docs, shingle_words, max_distance).groupBy(
        "key", F.expr("key = leader").alias("leads")
    )
    duplicate_keys = materialize(
        by_key.count().filter("count > 1 OR NOT leads").drop("count")
    )
    unique_docs = corpus.exclude_by_row_key(docs, duplicate_keys)
    repeated_leader_keys = duplicate_keys.filter("leads").select("key")
    if repeated_leader_keys.isEmpty():
        return unique_docs
    # `dropDuplicates` sorts rows along with their text, so apply it only to the repeated leader rows.
    key_col = corpus.unique_column_name()
    repeated_leaders = lookup_join(
        docs.withColumn(key_col, corpus.row_key()),
        materialize(repeated_leader_keys.toDF(key_col)),
        [key_col],
        "semi",
    )
    return unique_docs.union(repeated_leaders.dropDuplicates([key_col]).drop(key_col))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed 64-bit integer: a bit is set if it is set in over half of the shingle hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. Fewer than `shingle_words` words form one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return `fingerprint, component` for fingerprints with a near duplicate. Expects distinct, materialized input."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find all pairs only up to a distance of {MAX_DISTANCE}"
        )
    corrections = golay.correction_table()

    def generate_bucket_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[corpus.Columns]:
        for batch in batches:
            batch_fingerprints = batch["fingerprint"].to_numpy()
            for row_indices, keys in fuzzy_keys(batch_fingerprints, corrections):
                yield {"bucket": keys, "node": batch_fingerprints[row_indices]}

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        for tiles in batches:
            batch_fingerprints = tiles["members"].flatten().to_numpy()
            roots = np.arange(len(batch_fingerprints))
            for a, b in tile_pairs(tiles, PAIRS_PER_STEP):
                is_match = (
                    np.bitwise_count(
                        (batch_fingerprints[a] ^ batch_fingerprints[b]).view(np.uint64)
                    )
                    <= max_distance
                )
                roots = union_edges(roots, a[is_match], b[is_match])
            is_non_root = batch_fingerprints != batch_fingerprints[roots]
            yield {
                "a": batch_fingerprints[is_non_root],
                "b": batch_fingerprints[roots[is_non_root]],
            }

    bucket_entries = corpus.map_batches(
        fingerprints.select("fingerprint"),
        generate_bucket_keys,
        "bucket long, node long",
    )
    tile_assignments = assign_tiles(
        bucket_entries.withColumn("settled", F.lit(False)), BLOCK_SIZE
    )
    edges = corpus.map_batches(
        collect_tile_members(tile_assignments, F.col("node")),
        find_edges,
        "a long, b long",
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def fuzzy_keys(
    fingerprints: np.ndarray, corrections: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into `fingerprints` and the corresponding bucket keys, for each of the six key types."""
    halves = (
        fingerprints & (2**HALF_BITS - 1),
        fingerprints >> HALF_BITS & (2**HALF_BITS - 1),
    )
    for key_type, (pair, (start, stop)) in enumerate(
        product((halves, halves[::-1]), SEGMENTS)
    ):
        exact, fuzzy = (half >> stop << start | half & (2**start - 1) for half in pair)
        row_indices, fuzzy_indices = golay.fuzzy_indices(fuzzy, corrections)
        yield row_indices, (
            key_type << golay.WORD_BITS | exact[row_indices]
        ) << golay.INDEX_BITS | fuzzy_indices


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `key, fingerprint, leader` for every row, where `leader` is the group's smallest key (null ids last)."""

    def fingerprint_batch(batch: pa.RecordBatch) -> corpus.Columns:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        return {
            "key": batch["key"],
            "fingerprint": [fingerprint(text, shingle_words) for text in texts],
        }

    schema = f"key {corpus.ROW_KEY_TYPE}, fingerprint long"
    doc_fingerprints = materialize(
        corpus.map_texts(
            docs.select(corpus.row_key(), corpus.text()), fingerprint_batch, schema
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    # Deduplicate identical fingerprints before generating bucket keys.
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), F.count("*").alias("copies")
        )
    )

    with_components = distinct.join(
        fingerprint_components(distinct, max_distance), "fingerprint", "left"
    )
    duplicates = with_components.filter(
        F.col("component").isNotNull() | (F.col("copies") > 1)
    )
    duplicates = materialize(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_leaders = materialize(
        duplicates.groupBy("component").agg(F.min("rank")["key"].alias("leader"))
    )
    leader_lookup = materialize(
        lookup_join(duplicates, component_leaders, ["component"]).select(
            "fingerprint", "leader"
        )
    )
    return lookup_join(
        doc_fingerprints, leader_lookup, ["fingerprint"], "left"
    ).withColumn("leader", F.coalesce("leader", "key"))
