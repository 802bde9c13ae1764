"""Detect near-duplicate embeddings: p-stable LSH generates candidates and exact cosine similarity verifies them.

Hashing has two levels, because each hash table that Spark groups by costs a shuffle. Coarse tables only split a
label into task-sized buckets: one table for a small label, 25 for a million vectors and 134 for a billion.
They are processed a few per round. The many fine tables, which filter out unrelated pairs, are local to each task.

Pairs are never materialized. Identical vectors are deduplicated first. A pair is counted in the first coarse table
in which it collides, and each tile emits only its members' link counts and a spanning forest. Vectors within half
the threshold angle of a common pivot form a clique. The triangle inequality guarantees that they are linked, so
they are not compared with each other and a large cluster of near duplicates takes linear time.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import corpus
from tallyworks.llm.arrays import from_lists, to_lists
from tallyworks.llm.buckets import collect_tile_members, assign_tiles, union_edges
from tallyworks.llm.stable_hashing import (
    HashFamily,
    colliding_pairs,
    random_collision_probability,
)
from tallyworks.operators.components import connected_components
from tallyworks.operators.joins import Salting, lookup_join
from tallyworks.operators.ordering import top_k
from tallyworks.sources.workspace import materialize

MIN_COSINE = 0.93
MISS_PROBABILITY = 0.001

# Target number of vectors per block, reduced when their total element count would exceed VALUES_PER_BLOCK.
BLOCK_SIZE = 8192
VALUES_PER_BLOCK = 2**20
DENSE_BUCKET_SIZE = 16
# A dense cluster appears in almost every table, and a missed member is simply compared like any other vector.
DENSE_BUCKET_TABLES = 8
TABLES_PER_ROUND = 8
ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_chance: float = MISS_PROBABILITY,
) -> DataFrame:
    """Cluster near-duplicate vectors and return `vec_id, n_links, component_id, kept`.

    Only `vec_id`, `embedding` and `label` are read. Vectors with the same label and dimension are linked if their
    cosine similarity is at least `min_cosine`. A pair exactly at the threshold is missed with probability at most
    `miss_chance`. `component_id` is the smallest id in the connected component, and that vector is marked `kept`.
    A vector has no links if its label is null, if it is null, empty or zero, or if it contains a null or non-finite
    value. Rows are deduplicated by id, keeping the greatest label and vector. Rows with a null id collapse to one
    row that is unlinked and kept. Empty input returns an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_chance < 1):
        raise ValueError("min_cosine and miss_chance lie between 0 and 1")
    vector = F.col("embedding")
    stored_type = (
        "array<float>"
        if embeddings.select(vector).dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"), "label", vector.cast(stored_type)
    )
    rows = top_k(rows, ["vec_id"], [F.desc("label"), F.desc("embedding")], 1)
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & _is_finite_nonzero(vector)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(seed), "label", vector).alias(f"half_{seed}")
            for seed in (0, 1)
        )
    )
    group = F.xxhash64("label", F.size(vector)).alias("group")
    length = F.size(vector).alias("length")
    rows = materialize(
        rows.select(
            "vec_id",
            group,
            length,
            "embedding",
            F.when(is_valid, digest).alias("digest"),
        )
    )

    vectors = rows.filter("digest IS NOT NULL")
    by_digest = vectors.groupBy("digest", "group", "length")
    distinct_nodes = materialize(
        by_digest.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    config = _LshConfig(
        min_cosine, miss_chance, distinct_nodes.agg(F.max("length")).first()[0] or 1
    )
    components = _find_components(
        distinct_nodes,
        vectors.select(F.col("vec_id").alias("node"), "group", "embedding"),
        config,
    )

    valid_rows = lookup_join(
        vectors.select("vec_id", "digest"), materialize(components), ["digest"]
    )
    invalid_rows = rows.filter("digest IS NULL").select(
        "vec_id", F.lit(0).cast("long"), "vec_id"
    )
    result = valid_rows.select("vec_id", "n_links", "component_id").union(invalid_rows)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the L2-normalized vectors as matrix rows, zero-padding shorter ones."""
    values, offsets = from_lists(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max()))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


@dataclass(frozen=True)
class _LshConfig:
    """LSH parameters for a cosine threshold and up to `length` dimensions. Each level gets half of `miss_chance`."""

    min_cosine: float
    miss_chance: float
    length: int

    @property
    def block_size(self) -> int:
        return min(BLOCK_SIZE, 1 + VALUES_PER_BLOCK // self.length)

    def coarse_projections(self, label_size: Column) -> Column:
        required = F.log(label_size / self.block_size) / -math.log(
            random_collision_probability(self.min_cosine)
        )
        return F.greatest(F.ceil(required), F.lit(0))

    def coarse(self, projections: int) -> HashFamily:
        return HashFamily.with_projections(
            self.min_cosine, projections, self.miss_chance / 2, seed=1
        )

    def fine(self, vector_count: int) -> HashFamily:
        return HashFamily.tuned(self.min_cosine, vector_count, self.miss_chance / 2)


def _find_components(
    distinct_nodes: DataFrame, vectors: DataFrame, config: _LshConfig
) -> DataFrame:
    """Return `digest, n_links, component_id` for each distinct vector, whose `node` is its smallest `vec_id`."""
    labels = distinct_nodes.groupBy("group").agg(F.count("*").alias("size"))
    labels = materialize(
        labels.withColumn("projections", config.coarse_projections(F.col("size")))
    )
    max_size, max_projections = (
        value or 0 for value in labels.agg(F.max("size"), F.max("projections")).first()
    )
    vectors, tables = (
        lookup_join(vectors, labels.drop("size"), ["group"]),
        config.coarse(max_projections).tables,
    )
    cliques = _find_cliques(
        distinct_nodes,
        vectors,
        replace(config.fine(max_size), tables=DENSE_BUCKET_TABLES),
        config.min_cosine,
    )
    nodes = materialize(
        distinct_nodes.join(cliques, "node", "left").withColumn(
            "clique", F.coalesce("pivot", "node")
        )
    )

    rounds = (
        range(start, start + TABLES_PER_ROUND)
        for start in range(0, tables, TABLES_PER_ROUND)
    )
    tile_links = reduce(
        DataFrame.union,
        (
            materialize(_search_tables(nodes, vectors, config, table_ids))
            for table_ids in rounds
        ),
    )

    edges = tile_links.select(F.col("node").alias("a"), F.col("root").alias("b")).union(
        cliques.select("node", "pivot")
    )
    components = connected_components(edges)
    component_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    members = nodes.filter("pivot IS NOT NULL").select("node", "copies", "clique")
    clique_sizes = materialize(
        members.groupBy("clique").agg(F.sum("copies").alias("clique_size"))
    )
    return (
        nodes.join(
            tile_links.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(
            lookup_join(members, clique_sizes, ["clique"]).select(
                "node", "clique_size"
            ),
            "node",
            "left",
        )
        .join(lookup_join(components, component_ids, ["component"]), "node", "left")
        .select(
            "digest",
            (
                F.coalesce("clique_size", "copies") - 1 + F.coalesce("links", F.lit(0))
            ).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )


def _search_tables(
    nodes: DataFrame, vectors: DataFrame, config: _LshConfig, tables: range
) -> DataFrame:
    """Compare vectors within each tile of the given coarse tables and return `node, links, root`."""
    entries = materialize(
        _assign_buckets(
            nodes.select("node", "clique", "pivot"), vectors, config.coarse, tables
        )
    )
    # Blocks made up entirely of a bucket's largest clique need not be compared with each other.
    clique_counts = (
        entries.filter("pivot IS NOT NULL").groupBy("bucket", "clique").count()
    )
    largest_clique = F.max(F.struct("count", "clique")).alias("top")
    top_cliques = (
        clique_counts.filter(F.col("count") >= config.block_size)
        .groupBy("bucket")
        .agg(largest_clique)
    )
    top_cliques = materialize(top_cliques.withColumn("size", F.col("top.count")))
    entries = Salting.for_counted(top_cliques, ["bucket"], "size").join(
        entries, top_cliques, "left"
    )
    assignments = assign_tiles(
        entries.withColumn("settled", F.expr("clique <=> top.clique")),
        config.block_size,
    )
    tile_vectors = assignments.join(
        nodes.select("node", "copies", "clique"), "node"
    ).join(vectors, "node")
    table = (F.col("bucket") % tables.stop).alias("table")
    tiles = collect_tile_members(
        tile_vectors,
        F.struct("node", "copies", "clique", "embedding", "projections", table),
    )

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        for batch in batches:
            for members, split in zip(batch["members"], batch["split"].to_pylist()):
                yield _find_tile_links(members.values, split, config)

    return corpus.map_batches(tiles, process_tiles, "node long, links long, root long")


def _assign_buckets(
    nodes: DataFrame,
    vectors: DataFrame,
    get_family: Callable[[int], HashFamily],
    tables: range,
) -> DataFrame:
    """Assign nodes a `bucket` in each given table of their hash family; `bucket % tables.stop` is the table index."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        for batch in batches:
            for projections in batch["projections"].unique().to_pylist():
                subset = batch.filter(batch["projections"].to_numpy() == projections)
                keys = get_family(projections).keys(
                    normalize_vectors(subset["embedding"])
                )[:, tables.start : tables.stop]
                key_lists = to_lists(
                    keys.ravel(), np.arange(subset.num_rows + 1) * keys.shape[1]
                )
                yield {
                    "node": subset["node"],
                    "group": subset["group"],
                    "keys": key_lists,
                }

    hashed = corpus.map_batches(
        vectors, compute_keys, "node long, group long, keys array<long>"
    ).join(nodes, "node")
    table = tables.start + F.col("table")
    bucket = (
        F.pmod(F.xxhash64("group", "key"), F.lit(2**62 // tables.stop)) * tables.stop
        + table
    )
    return hashed.select("*", F.posexplode("keys").alias("table", "key")).select(
        *nodes.columns, bucket.alias("bucket")
    )


def _find_cliques(
    distinct_nodes: DataFrame, vectors: DataFrame, family: HashFamily, min_cosine: float
) -> DataFrame:
    """Return `node, pivot` for vectors near a dense bucket's smallest node; `pivot` is the clique's smallest node."""
    entries = _assign_buckets(
        distinct_nodes.select("node"), vectors, lambda _: family, range(family.tables)
    )
    sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("centre")
    )
    dense_buckets = materialize(sizes.filter(F.col("size") >= DENSE_BUCKET_SIZE))
    if dense_buckets.isEmpty():
        return dense_buckets.select("centre", "centre").toDF("node", "pivot")
    candidates = Salting.for_counted(dense_buckets, ["bucket"], "size").join(
        entries, dense_buckets
    )
    assignments = candidates.groupBy("node").agg(
        F.min_by("centre", F.struct(-F.col("size"), "centre")).alias("centre")
    )
    assignments = materialize(assignments)
    embeddings = vectors.select("node", "embedding")
    centres = embeddings.toDF("centre", "centre_embedding").join(
        dense_buckets.select("centre").distinct(), "centre"
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + ROUNDING_MARGIN

    def filter_near_centre(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[corpus.Columns]:
        for batch in batches:
            cosines = np.vecdot(
                normalize_vectors(batch["embedding"]),
                normalize_vectors(batch["centre_embedding"]),
            )
            yield {
                name: batch[name].filter(cosines >= half_angle_cosine)
                for name in ("node", "centre")
            }

    with_centres = lookup_join(
        materialize(assignments.join(embeddings, "node")),
        materialize(centres),
        ["centre"],
    )
    members = materialize(
        corpus.map_batches(with_centres, filter_near_centre, "node long, centre long")
    )
    # The centre may belong to another clique, so use the smallest member as the clique id.
    pivots = materialize(members.groupBy("centre").agg(F.min("node").alias("pivot")))
    return materialize(lookup_join(members, pivots, ["centre"]).select("node", "pivot"))


def _find_tile_links(
    members: pa.StructArray, split: int, config: _LshConfig
) -> corpus.Columns:
    """Return the link count and union-find root of each member with new links in this tile."""
    node, copies, clique = (
        members.field(name).to_numpy() for name in ("node", "copies", "clique")
    )
    projections, table = (members[0][name].as_py() for name in ("projections", "table"))
    unit_vectors = normalize_vectors(members.field("embedding"))
    earlier_keys = config.coarse(projections).keys(unit_vectors)[:, :table]
    link_counts = np.zeros(len(node), np.int64)
    root = np.arange(len(node))
    for pairs in colliding_pairs(
        config.fine(len(node)).keys(unit_vectors), clique, split
    ):
        for start in range(0, len(pairs[0]), config.block_size):
            a, b = (side[start : start + config.block_size] for side in pairs)
            is_new = (earlier_keys[a] != earlier_keys[b]).all(axis=1)
            a, b = a[is_new], b[is_new]
            is_similar = (
                np.vecdot(unit_vectors[a], unit_vectors[b]) >= config.min_cosine
            )
            a, b = a[is_similar], b[is_similar]
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            root = union_edges(root, a, b)
    has_links = link_counts > 0
    return {
        "node": node[has_links],
        "links": link_counts[has_links],
        "root": node[root[has_links]],
    }
