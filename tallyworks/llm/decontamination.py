"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its distinct shingles that appear in the document. Items are
partitioned by size in powers of two, and each gets a bottom-k MinHash sketch sized by its partition's upper bound.
Documents that match enough sketch values become candidates, which are then verified by exact containment.

An item shorter than the shingle width is treated as a single shingle. Each such length forms its own partition,
and the documents are also shingled at that width.

Sketches are probed against all of a document's shingle hashes, so a long document cannot dilute the match as it
would a Jaccard estimate. A sketch is also longer than the number of shingles a match may be missing, so there are
no false negatives. The corpus is scanned once, and Bloom filters prune non-matching shingles before the shuffle.

Shingles common to many items, such as task instructions, are ranked last when building a sketch. Otherwise every
document containing that boilerplate would be a candidate for all of those items.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm import corpus
from tallyworks.llm.arrays import (
    offsets_to_segment_ids,
    concat_ranges,
    segment_value_counts,
)
from tallyworks.llm.bloom import BloomFilter
from tallyworks.llm.words import Shingles, Words
from tallyworks.operators.joins import lookup_join, product_join
from tallyworks.sources.workspace import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Minimum sketch hits for a candidate, provided a match requires at least this many shingles.
MIN_SKETCH_HITS = 3
# A shingle is treated as boilerplate if it appears in at least this many items.
MIN_SHARING_ITEMS = 4


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return `doc_id, item_id, shared_shingles, item_shingles, containment` for each item found in a document.

    `benchmark` must have `item_id` and `text` columns. Matching ignores case, punctuation and whitespace, and in
    scripts without spaces each character is a word. An item shorter than a shingle matches wherever its words
    appear consecutively, so exclude items that are just common phrases. Null texts and texts without words never
    match. Duplicate rows in either table count once, null ids are passed through, and `min_containment` is
    inclusive. Texts are never truncated, other columns are ignored, and the result is empty if either input is.
    """
    leaks = _find_contained_items(docs, benchmark, shingle_words, min_containment)
    return leaks.select(
        "key.doc_id", "item.item_id", "shared_shingles", "item_shingles", "containment"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return the rows of `docs` for which `find_leaks` reports no match."""
    leaks = _find_contained_items(docs, benchmark, shingle_words, min_containment)
    return corpus.exclude_by_row_key(docs, materialize(leaks.select("key").distinct()))


def plan_sketches(
    sizes: np.ndarray, min_containment: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's sketch length and required number of sketch hits, given its shingle count."""

    def max_missing(shingle_counts: np.ndarray) -> np.ndarray:
        return np.floor(shingle_counts * (1 - min_containment) + 1e-6).astype(np.int64)

    partition_bounds = 2 ** np.ceil(np.log2(sizes))
    lengths = np.minimum(max_missing(partition_bounds) + MIN_SKETCH_HITS, sizes)
    return lengths, lengths - max_missing(sizes)


def index_items(
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized tables: each item's distinct shingles, and its sketch as `item, hash, needed_hits`."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment lies above 0 and at most at 1")
    items = materialize(_item_shingles(benchmark, shingle_words, min_containment))
    item_count = F.col("sharers")
    common = materialize(
        items.groupBy("hash")
        .agg(F.count("*").alias("sharers"))
        .filter(item_count >= MIN_SHARING_ITEMS)
    )
    item_window = Window.partitionBy("item").orderBy(
        F.floor(F.log2(item_count)).asc_nulls_first(), "hash"
    )
    ranked = lookup_join(items, common, ["hash"], "left").withColumn(
        "rank", F.row_number().over(item_window)
    )
    return items, materialize(
        ranked.filter("rank <= sketch_length").select("item", "hash", "needed_hits")
    )


def _find_contained_items(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    items, sketches = index_items(benchmark, shingle_words, min_containment)
    widths = [
        width
        for (width,) in items.select(F.size(F.split("shingle", " ")))
        .distinct()
        .collect()
    ]
    hits = materialize(
        _matching_shingles(
            docs, BloomFilter.of(sketches), BloomFilter.of(items), widths
        )
    )

    sketch_hits = product_join(
        hits.filter("in_sketch").select("key", "hash"), sketches, ["hash"]
    )
    hit_counts = sketch_hits.groupBy("key", "item", "needed_hits").count()
    candidates = materialize(
        hit_counts.filter("count >= needed_hits").select("key", "item")
    )

    candidate_shingles = product_join(
        candidates, items.select("item", "item_shingles", "shingle"), ["item"]
    )
    matches_by_pair = candidate_shingles.join(hits, ["key", "shingle"], "semi").groupBy(
        "key", "item", "item_shingles"
    )
    return (
        matches_by_pair.agg(F.count("*").alias("shared_shingles"))
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .filter(F.col("containment") >= min_containment)
    )


def _item_shingles(
    benchmark: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return one row per item and distinct shingle, with the item's sketch parameters."""

    def shingle_batch(batch: pa.RecordBatch) -> corpus.Columns:
        shingles = Words.normalised(batch["text"]).shingles(shingle_words)
        rows, hashes, shingle_texts = _deduplicate_shingles(
            shingles, np.arange(len(shingles.hashes))
        )
        counts = np.bincount(rows, minlength=batch.num_rows)
        lengths, needed_hits = plan_sketches(counts[rows], min_containment)
        return {
            "item": batch["item"].take(rows),
            "item_shingles": counts[rows],
            "sketch_length": lengths,
            "needed_hits": needed_hits,
            "shingle": shingle_texts,
            "hash": hashes.view(np.int64),
        }

    item = F.struct(
        F.col("item_id").cast("long").alias("item_id"),
        F.xxhash64("text").alias("digest"),
    )
    schema = """item struct<item_id: long, digest: long>, item_shingles long, sketch_length long, needed_hits long,
        shingle string, hash long"""
    return corpus.map_texts(
        benchmark.select(item.alias("item"), corpus.text()).distinct(),
        shingle_batch,
        schema,
    )


def _matching_shingles(
    docs: DataFrame,
    sketch_filter: BloomFilter,
    item_filter: BloomFilter,
    widths: list[int],
) -> DataFrame:
    """Return the distinct shingles that pass `item_filter`, for documents with a hit in `sketch_filter`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        for batch in corpus.text_slices(batches):
            words = Words.normalised(batch["text"])
            yield from (probe_filters(batch, words.shingles(width)) for width in widths)

    def probe_filters(batch: pa.RecordBatch, shingles: Shingles) -> corpus.Columns:
        sketch_hits = np.flatnonzero(sketch_filter.may_hold(shingles.hashes))
        candidate_rows = np.unique(
            np.searchsorted(shingles.bounds, sketch_hits, "right") - 1
        )
        indices = concat_ranges(
            shingles.bounds[candidate_rows], np.diff(shingles.bounds)[candidate_rows]
        )
        rows, hashes, shingle_texts = _deduplicate_shingles(
            shingles, indices[item_filter.may_hold(shingles.hashes[indices])]
        )
        return {
            "key": batch["key"].take(rows),
            "shingle": shingle_texts,
            "hash": hashes.view(np.int64),
            "in_sketch": sketch_filter.may_hold(hashes),
        }

    schema = f"key {corpus.ROW_KEY_TYPE}, shingle string, hash long, in_sketch boolean"
    return corpus.map_batches(
        docs.select(corpus.row_key(), corpus.text()), process_batches, schema
    )


def _deduplicate_shingles(
    shingles: Shingles, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index, hash and text of the shingles at `indices`, deduplicated within each row."""
    encoded = shingles.spelled(indices).dictionary_encode()
    codes = encoded.indices.to_numpy()
    hashes = np.zeros(len(encoded.dictionary), np.uint64)
    hashes[codes] = shingles.hashes[indices]
    rows, codes, _ = segment_value_counts(
        codes, offsets_to_segment_ids(shingles.bounds)[indices]
    )
    return rows, hashes[codes], encoded.dictionary.take(codes)
