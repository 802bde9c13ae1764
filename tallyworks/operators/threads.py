"""Thread summaries, and each comment's root and depth computed by pointer jumping.

Each comment tracks its highest known ancestor (`root_id`), its `depth` below that ancestor, and the ancestor's
`parent`. Merging in the parent's state doubles the distance covered, so depth d takes log2(d) iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.operators.comments import (
    comment_count_aggs,
    known_author,
    get_latest_comments,
)
from tallyworks.operators.joins import lookup_join, prefilter_by_keys
from tallyworks.operators.ordering import number_rows
from tallyworks.sources.workspace import materialize

COMMENT_PREFIX = "t1_"
THREAD_PREFIX = "t3_"


def summarize_threads(comments: DataFrame) -> DataFrame:
    """Return each thread's comment, award and author counts, time range, and exact median reply delay in seconds."""
    epoch = times.parse_epoch(F.col("created_utc")).alias("epoch")
    thread_key = ["link_id"]
    latest = (
        get_latest_comments(comments)
        .dropna(subset=thread_key)
        .select("link_id", "id", "parent_id", "author", "gilded", epoch)
    )
    latest = materialize(latest)
    prefixed_id = F.concat(F.lit(COMMENT_PREFIX), "id")
    parents = latest.select(
        "link_id", prefixed_id.alias("parent_id"), F.col("epoch").alias("asked")
    )
    children = latest.filter(
        F.col("parent_id").startswith(COMMENT_PREFIX)
        & (F.col("parent_id") != prefixed_id)
    )
    replies = lookup_join(
        children.select("link_id", "id", "parent_id", "epoch"),
        parents,
        ["link_id", "parent_id"],
    )

    # Use distributed row numbering so that no single task has to sort all the delays of a very large thread.
    delays = replies.select(
        "link_id", "id", (F.col("epoch") - F.col("asked")).alias("wait")
    )
    delays = number_rows(delays, thread_key, [F.asc_nulls_last("wait"), "id"])
    counts = delays.groupBy("link_id").agg(
        F.count("*").alias("n_replies"), F.count("wait").alias("n_waits")
    )
    is_median_row = (2 * F.col("pos") - F.col("n_waits")).between(0, 2)
    medians = (
        lookup_join(delays, materialize(counts), thread_key)
        .filter(is_median_row)
        .groupBy("link_id", "n_replies")
    )

    stats = latest.groupBy("link_id").agg(
        *comment_count_aggs(),
        F.count_distinct(known_author()).alias("n_authors"),
        F.timestamp_seconds(F.min("epoch")).alias("first_at"),
        F.timestamp_seconds(F.max("epoch")).alias("last_at"),
    )
    return stats.join(
        medians.agg(F.avg("wait").alias("median_wait")), thread_key, "left"
    ).fillna({"n_replies": 0})


def compute_thread_depth(comments: DataFrame) -> DataFrame:
    """Return each comment's root comment and depth. Both are null for comments in or descended from a reply cycle.

    A comment is orphaned unless its root replies directly to a thread. Resolved comments are not materialized again.
    """
    links = materialize(_resolve_local_ancestors(comments))
    is_pending = F.col("parent").isNotNull()
    resolved = links.filter(~is_pending)
    pending = materialize(links.filter(is_pending))
    n_pending, prev_n_pending = pending.count(), None
    # Each pass resolves at least one comment while acyclic chains remain, so no progress means the rest lead to cycles.
    while n_pending not in (0, prev_n_pending):
        links = materialize(_pointer_jump(pending, resolved.unionByName(pending)))
        resolved = resolved.unionByName(links.filter(~is_pending))
        pending = links.filter(is_pending)
        n_pending, prev_n_pending = pending.count(), n_pending
    cyclic = pending.select("id", F.lit(True).alias("is_orphaned"))
    return resolved.drop("parent").unionByName(cyclic, allowMissingColumns=True)


def _resolve_local_ancestors(comments: DataFrame) -> DataFrame:
    """Resolve ancestors within each Arrow batch, without a join.

    Sorting by thread puts most parents in the same batch as their replies. `link_id` is used only for data
    locality, so neither an incorrect value nor the size of a thread affects the final result.
    """
    parent_id = F.coalesce("parent_id", F.lit(""))
    sort_cols = ["link_id", "id"]
    links = (
        get_latest_comments(comments)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    links = links.select(
        "id",
        F.col("id").alias("root_id"),
        F.lit(0).cast("long").alias("depth"),
        (~parent_id.startswith(THREAD_PREFIX)).alias("is_orphaned"),
        F.when(
            parent_id.startswith(COMMENT_PREFIX),
            F.substr(parent_id, F.lit(len(COMMENT_PREFIX) + 1)),
        ).alias("parent"),
    )
    return links.mapInArrow(_pointer_jump_within_batches, links.schema)


def _pointer_jump_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parent_idx = pc.index_in(batch["parent"], batch["id"]).fill_null(-1).to_numpy()
        root_idx = np.where(parent_idx < 0, np.arange(len(batch)), parent_idx)
        depth = (parent_idx >= 0).astype(np.int64)
        for _ in range(len(batch).bit_length()):
            root_idx, depth = root_idx[root_idx], depth + depth[root_idx]
        roots = batch.take(root_idx)
        columns = [
            batch["id"],
            roots["id"],
            depth,
            roots["is_orphaned"],
            roots["parent"],
        ]
        yield pa.record_batch(columns, schema=batch.schema)


def _pointer_jump(pending: DataFrame, links: DataFrame) -> DataFrame:
    parents = links.select(
        F.col("id").alias("parent"), F.struct(*links.columns[1:]).alias("above")
    )
    return lookup_join(
        pending, prefilter_by_keys(parents, pending, ["parent"]), ["parent"], "left"
    ).select(
        "id",
        F.coalesce("above.root_id", "root_id").alias("root_id"),
        (F.col("depth") + F.zeroifnull(F.col("above.depth") + 1)).alias("depth"),
        F.coalesce("above.is_orphaned", "is_orphaned").alias("is_orphaned"),
        "above.parent",
    )
