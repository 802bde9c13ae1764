"""Equi-joins that handle data skew.

A side that is verified to be small is broadcast. Otherwise rows are counted per key, each skewed key is salted
into chunks that go to different tasks, and the other side's rows are replicated for every chunk. The
result is always the same as a regular join.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.sizing import (
    fits_broadcast,
    prevent_broadcast,
    get_task_count,
)

# Limits the number of keys collected and broadcast. Any omitted key accounts for less than 1/4096 of the work.
MAX_SKEWED_KEYS = 4096
MAX_CHUNKS = 4096
ROWS_PER_CHUNK = 100_000
PAIRS_PER_CHUNK = 250_000


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    piece: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Join `facts` to a lookup table with one row per key. `how` is inner, left, semi or anti.

    If the table is too large to broadcast, `facts` is read twice, so it should be materialized or cheap to compute.
    """
    if fits_broadcast(table):
        return facts.join(F.broadcast(table), list(keys), how)
    return Salting.for_lookups(facts, keys, piece).join(
        facts, prevent_broadcast(table), how
    )


def product_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], piece: int = PAIRS_PER_CHUNK
) -> DataFrame:
    """Perform a many-to-many inner join whose output can be much larger than its inputs.

    The partition count is fixed because adaptive query execution would derive it from the small input size.
    """
    tasks = get_task_count(left.sparkSession)
    if fits_broadcast(right):
        return left.repartition(tasks).join(F.broadcast(right), list(keys))
    return Salting.for_products(left, right, keys, piece).join(
        left, prevent_broadcast(right), tasks=tasks
    )


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large table to `keys_df` if it can be broadcast, so a later join does not shuffle unmatched rows."""
    if fits_broadcast(table) or not fits_broadcast(keys_df):
        return table
    return table.join(F.broadcast(keys_df.select(*keys)), list(keys), "semi")


@contextmanager
def repeated_lookup(
    facts: DataFrame, keys: Sequence[str], piece: int = ROWS_PER_CHUNK
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the same `facts` to a different lookup table on each iteration.

    `facts` is shuffled and sorted once, then cached. Lost partitions are recomputed from lineage.
    """
    salting = Salting.for_lookups(facts, keys, piece)
    tasks = get_task_count(facts.sparkSession)
    cached_facts = (
        salting.left(facts)
        .repartition(tasks, *salting.on)
        .sortWithinPartitions(*salting.on)
        .persist()
    )
    try:
        yield lambda table: salting.match(cached_facts, salting.right(table))
    finally:
        cached_facts.unpersist()


@dataclass(frozen=True)
class Salting:
    """Salting plan for a join on `keys`. `pieces` maps each skewed key's hash to its left and right chunk counts."""

    keys: Sequence[str]
    pieces: dict[int, tuple[int, int]]

    @classmethod
    def for_lookups(
        cls, facts: DataFrame, keys: Sequence[str], piece: int = ROWS_PER_CHUNK
    ) -> "Salting":
        """Plan a many-to-one join, splitting only the left side."""
        return cls._cutting_left(_count_rows_by_key(facts, keys, "n"), keys, piece)

    @classmethod
    def for_counted(
        cls,
        key_counts: DataFrame,
        keys: Sequence[str],
        count_col: str,
        piece: int = ROWS_PER_CHUNK,
    ) -> "Salting":
        """Plan a many-to-one join from the left side's precomputed row counts per key."""
        return cls._cutting_left(
            key_counts.select(_hash(keys), F.col(count_col).alias("n")), keys, piece
        )

    @classmethod
    def _cutting_left(
        cls, key_counts: DataFrame, keys: Sequence[str], piece: int
    ) -> "Salting":
        skewed_keys = _collect_skewed_keys(key_counts, F.col("n"), piece)
        return cls(
            keys,
            {key: (min(math.ceil(n / piece), MAX_CHUNKS), 1) for key, n in skewed_keys},
        )

    @classmethod
    def for_products(
        cls, left: DataFrame, right: DataFrame, keys: Sequence[str], piece: int
    ) -> "Salting":
        """Plan a many-to-many join, splitting each skewed key's output into a grid of roughly square chunks."""
        key_counts = _count_rows_by_key(left, keys, "n_left").join(
            _count_rows_by_key(right, keys, "n_right"), "_key"
        )
        chunk_counts = {}
        for key, n_left, n_right in _collect_skewed_keys(
            key_counts, F.col("n_left").cast("double") * F.col("n_right"), piece
        ):
            total_chunks = min(math.ceil(n_left * n_right / piece), MAX_CHUNKS)
            left_chunks = min(
                math.ceil(math.sqrt(total_chunks * n_left / n_right)), total_chunks
            )
            chunk_counts[key] = (left_chunks, math.ceil(total_chunks / left_chunks))
        return cls(keys, chunk_counts)

    @property
    def on(self) -> list[str]:
        return [*self.keys, "_down", "_across"] if self.pieces else list(self.keys)

    def left(self, df: DataFrame) -> DataFrame:
        return self._salt(df, "_down", "_across")

    def right(self, df: DataFrame) -> DataFrame:
        return self._salt(df, "_across", "_down")

    def match(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join two sides that are already salted."""
        if (
            self.pieces
            and left.select(*self.keys).dtypes != right.select(*self.keys).dtypes
        ):
            raise TypeError(
                f"join keys {self.keys} must have the same types on both sides"
            )
        return left.join(right, self.on, how).drop("_down", "_across")

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str = "inner",
        tasks: int | None = None,
    ) -> DataFrame:
        """Salt both sides and join them. `how` may be left, semi or anti only if the right side is not split."""
        left, right = self.left(left), self.right(right)
        if tasks:
            left = left.repartition(tasks, *self.on)
            right = right.repartition(tasks, *self.on)
        return self.match(left, right, how)

    def _salt(self, df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        if not self.pieces:
            return df
        left_chunks, right_chunks = zip(*self.pieces.values())
        skewed_keys = pa.table(
            {"_key": list(self.pieces), "_down": left_chunks, "_across": right_chunks}
        )
        # The salt is deterministic across task retries, but still spreads identical rows from different partitions.
        salt = F.xxhash64(F.spark_partition_id(), *df.columns)
        return (
            df.join(
                F.broadcast(df.sparkSession.createDataFrame(skewed_keys)),
                _hash(self.keys) == F.col("_key"),
                "left",
            )
            .withColumn(salt_col, F.pmod(salt, F.coalesce(salt_col, F.lit(1))))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.coalesce(replica_col, F.lit(1)) - 1)),
            )
            .drop("_key")
        )


def _hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(*columns)


def _count_rows_by_key(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    return df.groupBy(_hash(keys).alias("_key")).agg(F.count("*").alias(output_col))


def _collect_skewed_keys(key_counts: DataFrame, cost: Column, piece: int) -> list:
    return (
        key_counts.filter(cost > piece)
        .orderBy(cost.desc())
        .limit(MAX_SKEWED_KEYS)
        .collect()
    )
