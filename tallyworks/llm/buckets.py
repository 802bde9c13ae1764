"""Skew-tolerant pairwise comparison within hash buckets.

Each bucket is split into blocks of bounded size. A tile is one block or a pair of blocks from the same bucket, so
each pair of members is compared in exactly one tile, and the tiles of a hot bucket are spread across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    chunk_by_weight,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tallyworks.operators.components import find_min_reachable_nodes
from tallyworks.operators.joins import Salting
from tallyworks.operators.sizing import get_task_count
from tallyworks.sources.workspace import materialize


def assign_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Expand `bucket, node, settled` entries into one `node, bucket, block, other_block` row per node and tile.

    A bucket's `settled` nodes do not need to be compared with each other, so pairs of settled blocks get no tile.
    Buckets with nothing to compare are dropped.
    """
    is_settled = F.col("settled")
    sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.count_if(~is_settled).alias("open")
    )
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    candidate_buckets = materialize(
        sizes.filter((F.col("size") > 1) & (F.col("open") > 0)).select(
            "bucket",
            "size",
            F.ceil(F.col("open") / block_size).alias("open_blocks"),
            F.ceil((F.col("size") - F.col("open")) / block_size).alias(
                "settled_blocks"
            ),
        )
    )
    node_hash = F.xxhash64("node")
    block = F.when(
        is_settled, open_blocks + F.pmod(node_hash, settled_blocks)
    ).otherwise(F.pmod(node_hash, open_blocks))
    tile_count = F.when(is_settled, open_blocks).otherwise(open_blocks + settled_blocks)
    other_block = F.explode(F.sequence(F.lit(0).cast("long"), tile_count - 1))
    members = Salting.for_counted(candidate_buckets, ["bucket"], "size").join(
        entries, candidate_buckets
    )
    return members.select(
        "node", "bucket", block.alias("block"), other_block.alias("other_block")
    )


def collect_tile_members(assignments: DataFrame, member: Column) -> DataFrame:
    """Return one row per tile with its `members` and `split`, the offset of the second block (0 for one block)."""
    low = F.least("block", "other_block").alias("low")
    high = F.greatest("block", "other_block").alias("high")
    in_first_block = (F.col("block") < F.col("other_block")).alias("first")
    keyed_members = assignments.select(
        "bucket", low, high, in_first_block, member.alias("member")
    )
    # Tiles are compute-heavy relative to their size in bytes, so AQE must not coalesce these partitions.
    tiles = keyed_members.repartition(
        get_task_count(assignments.sparkSession), "bucket", "low", "high"
    ).groupBy("bucket", "low", "high")
    blocks = [
        F.collect_list(F.when(in_block, F.col("member")))
        for in_block in (F.col("first"), ~F.col("first"))
    ]
    return tiles.agg(
        F.concat(*blocks).alias("members"), F.count_if("first").alias("split")
    ).filter((F.col("low") == F.col("high")) | (F.col("split") > 0))


def tile_pairs(
    tiles: pa.RecordBatch, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs in chunks of about `limit`, as indices into the flattened `members`."""
    offsets = sizes_to_offsets(tiles["members"].value_lengths().to_numpy())
    tile_ids = offsets_to_segment_ids(offsets)
    indices = np.arange(offsets[-1])
    split = tiles["split"].to_numpy()[tile_ids]
    end = offsets[tile_ids + 1]
    second_block_start = offsets[tile_ids] + split
    start = np.where(
        split == 0,
        indices + 1,
        np.where(indices < second_block_start, second_block_start, end),
    )
    pair_counts = end - start
    for chunk in chunk_by_weight(pair_counts, limit):
        yield np.repeat(indices[chunk], pair_counts[chunk]), concat_ranges(
            start[chunk], pair_counts[chunk]
        )


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find array of node roots, so a dense component needs only one edge per node."""
    return find_min_reachable_nodes(roots[src], roots[dst], len(roots))[roots]
