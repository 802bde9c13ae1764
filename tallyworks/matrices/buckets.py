"""Sparse matrices bucketed by row, for reuse as the right operand of many products.

A product joins on the right operand's row index. Bucketing pre-partitions and sorts that side on the join keys, so
it is shuffled only once, at write time. Skewed rows are salted to spread them across buckets.
"""

import hashlib
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.matrices.store import ENTRY_COLUMNS, MatrixStore
from tallyworks.matrices.validation import get_valid_sparse
from tallyworks.operators.exact_sums import split
from tallyworks.operators.joins import ROWS_PER_CHUNK, Salting, product_join
from tallyworks.operators.sizing import estimate_size_bytes, get_task_count
from tallyworks.sources import files

JOIN_KEYS = ["right_id", "step"]

_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class RowBuckets:
    """Right operands stored in `count` buckets on the keys of `salting`.

    `rows` contains `right_id, step, col_no` and the split value `right`.
    """

    rows: DataFrame
    count: int
    salting: Salting
    piece: int

    @classmethod
    def write(
        cls,
        store: MatrixStore,
        folder: str,
        count: int | None = None,
        piece: int = ROWS_PER_CHUNK,
    ) -> "RowBuckets":
        """Write the store's valid sparse matrices to a new folder, with one bucket per task by default."""
        spark = store.spark
        table_name = f"rows_{uuid4().hex}"
        count = count or get_task_count(spark)
        rows = to_right_operands(get_valid_sparse(store).entries)
        salting = Salting.for_lookups(rows, JOIN_KEYS, piece)
        # Repartition to one task per bucket, so each bucket is written as a single sorted file.
        partitioned = salting.left(rows).repartition(count, *salting.on)
        writer = partitioned.write.bucketBy(count, *salting.on).sortBy(*salting.on)
        writer.saveAsTable(
            table_name,
            "parquet",
            path=f"{files.qualify_path(spark, folder)}/{table_name}",
        )
        layout = {
            "name": table_name,
            "columns": partitioned.schema.toNullable().toDDL(),
            "count": count,
            "piece": piece,
            "pieces": list(salting.pieces.items()),
            "source": _compute_fingerprint(store),
        }
        files.create_json(spark, f"{folder}/{_LAYOUT_FILE}", layout)
        return cls.open(store, folder)

    @classmethod
    def open(cls, store: MatrixStore, folder: str) -> "RowBuckets":
        """Load the buckets written for this store by any session. Raise `ValueError` if the store has changed."""
        layout = files.read_json(store.spark, f"{folder}/{_LAYOUT_FILE}")
        if layout["source"] != _compute_fingerprint(store):
            raise ValueError(
                f"the buckets in {folder} were not made from the matrices now in {store.folder}"
            )
        salting = Salting(
            JOIN_KEYS, {key: tuple(chunks) for key, chunks in layout["pieces"]}
        )
        return cls(
            _read_bucketed_table(store.spark, folder, layout, salting.on),
            layout["count"],
            salting,
            layout["piece"],
        )

    def join(self, left: DataFrame) -> DataFrame:
        """Join `left` on `right_id, step` by repartitioning it to match the buckets. `left` is read several times.

        A key that is skewed in `left` would overload its bucket, so such keys use a tiled join instead.
        Only the stored entries for those keys are shuffled.
        """
        skewed_keys = Salting.for_lookups(left, JOIN_KEYS, self.piece).pieces
        is_skewed = F.xxhash64(*JOIN_KEYS).isin(*skewed_keys)
        partitioned = self.salting.right(left.filter(~is_skewed)).repartition(
            self.count, *self.salting.on
        )
        bucket_matches = self.salting.match(self.rows, partitioned)
        if not skewed_keys:
            return bucket_matches
        skewed_right = self.rows.filter(is_skewed).select(*JOIN_KEYS, "col_no", "right")
        return bucket_matches.unionByName(
            product_join(left.filter(is_skewed), skewed_right, JOIN_KEYS)
        )


def to_right_operands(entries: DataFrame) -> DataFrame:
    return (
        entries.select(*ENTRY_COLUMNS)
        .withColumn("val", split(F.col("val")))
        .toDF(*JOIN_KEYS, "col_no", "right")
    )


def _read_bucketed_table(
    spark: SparkSession, folder: str, layout: dict, keys: list[str]
) -> DataFrame:
    """Read the files through a short-lived external table, since Spark gets bucket metadata only from its catalog."""
    table_name = layout["name"]
    keys_sql = ", ".join(keys)
    location = f"{files.qualify_path(spark, folder)}/{table_name}".replace(
        "\\", "\\\\"
    ).replace("'", "\\'")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({layout["columns"]}) USING parquet
        CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {layout["count"]} BUCKETS LOCATION '{location}'"""
    )
    df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return df


def _compute_fingerprint(store: MatrixStore) -> str:
    table_metadata = [
        (sorted(table.inputFiles()), estimate_size_bytes(table))
        for table in (store.shapes, store.entries)
    ]
    return hashlib.sha256(repr(table_metadata).encode()).hexdigest()
