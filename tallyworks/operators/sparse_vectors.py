"""Cosine similarity of sparse unit vectors, given as `item, word, weight` entries with numeric keys and positive weights.

Weight products far outnumber the entries, so they are never shuffled. Instead, entries are shuffled as arrays into
tiles of bounded size, at most once per tile, and each tile computes the cosines of its pairs locally.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import top_k
from tallyworks.operators.sizing import get_task_count
from tallyworks.sources.workspace import materialize

# Upper bound on the average number of entries on each side of a tile. A vector is never split across tiles.
CELLS_PER_SIDE = 2_000_000
COSINE_SCHEMA = "item long, other long, cosine double"


def find_nearest_neighbors(
    queries: DataFrame, index: DataFrame, size: int
) -> DataFrame:
    """Return the top `size` neighbors in `index` for each item in `queries`, by `cosine` over the given entries.

    Self-matches are excluded. `pos` holds the rank, with ties broken by ascending `other`. Both inputs are
    read twice, so they should be materialized.
    """
    n_query_entries = queries.count()
    n_index_entries = index.count()
    cores = queries.sparkSession.sparkContext.defaultParallelism
    tile_side = min(
        max(math.sqrt(n_query_entries * n_index_entries / cores), 1), CELLS_PER_SIDE
    )

    def build_postings(
        entries: DataFrame, n_entries: int, bucket_col: str, prefix: str
    ) -> DataFrame:
        groups = entries.groupBy(
            _hash_bucket("item", F.lit(math.ceil(n_entries / tile_side))).alias(
                bucket_col
            ),
            "word",
        )
        # Lists collected in one aggregation see the same rows in the same order, so their elements are aligned.
        return groups.agg(
            F.collect_list("item").alias(f"{prefix}s"),
            F.collect_list("weight").alias(f"{prefix}_weights"),
        )

    left = build_postings(queries, n_query_entries, "block", "item")
    right = build_postings(index, n_index_entries, "part", "other")
    candidates = _apply_per_tile(
        left.join(right.hint("merge"), "word"),
        lambda tile: _find_neighbors_in_tile(tile, size),
    )
    return top_k(candidates, ["item"], [F.desc("cosine"), "other"], size)


def pack_vectors(entries: DataFrame) -> DataFrame:
    """Collect each item's entries into one row and materialize the result for `compute_pair_cosines`."""
    list_aggs = [F.collect_list(name).alias(f"{name}s") for name in ("word", "weight")]
    return materialize(
        entries.groupBy("item").agg(F.count("*").alias("n_cells"), *list_aggs)
    )


def compute_pair_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the `cosine` similarity of each `item, other` pair of packed vectors.

    The smaller vector is shuffled to the larger vector's block. Oversized blocks are split into parts to limit
    skew, so a vector that is paired with all others does not pull them all into one task.
    """
    sizes = vectors.select("item", "n_cells")
    n_entries = sizes.agg(F.sum("n_cells")).first()[0] or 0
    n_blocks = max(
        math.ceil(n_entries / CELLS_PER_SIDE),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    pairs = materialize(pairs.select("item", "other").join(sizes, "item"))
    pairs = lookup_join(pairs, sizes.toDF("other", "other_cells"), ["other"])
    by_size = F.expr(
        "if(n_cells <= other_cells, array(item, other), array(other, item))"
    )
    smaller_id = by_size[0].alias("smaller")
    smaller_size = F.least("n_cells", "other_cells").alias("moved")
    pairs = materialize(
        pairs.select(
            "item",
            "other",
            smaller_id,
            smaller_size,
            _hash_bucket(by_size[1], F.lit(n_blocks)).alias("block"),
        )
    )

    block_loads = (
        pairs.select("block", "smaller", "moved")
        .distinct()
        .groupBy("block")
        .agg(F.sum("moved").alias("load"))
    )
    part = _hash_bucket("smaller", F.ceil(F.col("load") / CELLS_PER_SIDE)).alias("part")
    # Attach each pair only to the row of its larger vector.
    member = F.explode(F.array("item", "other")).alias("member")
    pair_if_larger = F.when(
        F.col("member") != F.col("smaller"), F.struct("item", "other")
    )
    members = (
        pairs.join(F.broadcast(block_loads), "block")
        .select("block", part, "item", "other", "smaller", member)
        .groupBy("block", "part", "member")
        .agg(F.collect_list(pair_if_larger).alias("pairs"))
    )
    member_vectors = vectors.select(F.col("item").alias("member"), "words", "weights")
    return _apply_per_tile(
        members.join(member_vectors.hint("merge"), "member"), _compute_cosines_in_tile
    )


def _hash_bucket(item: Column | str, n_buckets: Column) -> Column:
    """Hash `item` to a bucket in [0, `n_buckets`), so that all of its entries share a bucket."""
    return F.pmod(F.xxhash64(item), F.greatest(n_buckets, F.lit(1))).cast("int")


def _apply_per_tile(rows: DataFrame, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
    tiles = rows.repartition(
        get_task_count(rows.sparkSession), "block", "part"
    ).groupBy("block", "part")
    return tiles.applyInArrow(func, COSINE_SCHEMA)


def _find_neighbors_in_tile(tile: pa.Table, size: int) -> pa.Table:
    """Find the top `size` neighbors per query item. Each tile row holds one word's query and index posting lists."""
    tile = tile.sort_by("word")
    items, item_counts = _flatten_lists(tile["items"])
    others, other_counts = _flatten_lists(tile["others"])
    item_weights = _flatten_lists(tile["item_weights"])[0]
    other_weights = _flatten_lists(tile["other_weights"])[0]
    others, other_codes = np.unique(others, return_inverse=True)
    word_rows = np.repeat(np.arange(len(tile)), item_counts)
    starts = np.cumsum(other_counts) - other_counts
    item_order = np.argsort(items, kind="stable")
    results = []
    for entry_idx in np.split(
        item_order, np.flatnonzero(np.diff(items[item_order])) + 1
    ):
        item = items[entry_idx[0]]
        rows = word_rows[entry_idx]
        match_idx = _concat_ranges(starts[rows], other_counts[rows])
        scores = np.bincount(
            other_codes[match_idx],
            other_weights[match_idx]
            * np.repeat(item_weights[entry_idx], other_counts[rows]),
        )
        candidates = np.flatnonzero(scores > 0)
        candidates = candidates[others[candidates] != item]
        cosines = np.minimum(scores[candidates], 1.0)
        if len(candidates) > size:
            top_mask = cosines >= np.partition(cosines, -size)[-size]
            candidates = candidates[top_mask]
            cosines = cosines[top_mask]
        top_idx = np.argsort(-cosines, kind="stable")[:size]
        results.append(
            (np.full(len(top_idx), item), others[candidates[top_idx]], cosines[top_idx])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["item", "other", "cosine"],
    )


def _compute_cosines_in_tile(tile: pa.Table) -> pa.Table:
    """Compute each pair's cosine. Each tile row holds one vector and the pairs in which it is the larger vector."""
    tile = tile.sort_by("member")
    members = tile["member"].to_numpy()
    weights = _flatten_lists(tile["weights"])[0]
    words, lengths = _flatten_lists(tile["words"])
    vocabulary, word_codes = np.unique(words, return_inverse=True)
    pair_lists = tile["pairs"].combine_chunks()
    items, others = (
        pair_lists.flatten().field(name).to_numpy() for name in ("item", "other")
    )
    pair_counts = pair_lists.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    smaller_rows = np.searchsorted(
        members, np.where(items == np.repeat(members, pair_counts), others, items)
    )
    cosines = np.zeros(len(items))
    dense_vector = np.zeros(len(vocabulary))
    pair_ends = np.cumsum(pair_counts)
    for row in np.flatnonzero(pair_counts):
        entry_slice = slice(starts[row], starts[row] + lengths[row])
        pair_slice = slice(pair_ends[row] - pair_counts[row], pair_ends[row])
        counts = lengths[smaller_rows[pair_slice]]
        smaller_idx = _concat_ranges(starts[smaller_rows[pair_slice]], counts)
        dense_vector[word_codes[entry_slice]] = weights[entry_slice]
        cosines[pair_slice] = np.add.reduceat(
            dense_vector[word_codes[smaller_idx]] * weights[smaller_idx],
            np.cumsum(counts) - counts,
        )
        dense_vector[word_codes[entry_slice]] = 0
    return pa.table(
        {"item": items, "other": others, "cosine": np.minimum(cosines, 1.0)}
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
