"""Upsert rows into a versioned table, rewriting only the partitions that contain stale rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import prefilter_by_keys
from tallyworks.sources.versioned import VersionedTable, collect_partition_names
from tallyworks.sources.workspace import materialize


def upsert_latest(
    table: VersionedTable,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keys_move: bool = False,
) -> DataFrame:
    """Upsert `source`, keeping the row with the greatest `order_by` per key. Return the changed keys and their `outcome`.

    `source` must have one row per key. Only strictly newer rows replace existing ones, so the upsert is idempotent.
    Set `keys_move` if an update can move a key to another partition; all partitions are then scanned for matching keys.
    """
    source = materialize(source)
    target = prefilter_by_keys(
        table.read(None if keys_move else collect_partition_names(source, table.part)),
        source,
        keys,
    )
    existing_keys = target.select(
        *keys, F.struct(*order_by).alias("_age"), table.part.alias("_old_part")
    )
    is_new = F.col("_age").isNull()
    upserts = source.join(existing_keys, list(keys), "left").filter(
        is_new | (F.struct(*order_by) > F.col("_age"))
    )
    changes = materialize(upserts.select(*keys, "_old_part"))

    # New keys have no previous partition, so they are appended without rewriting existing data.
    if old_partitions := {
        partition for (partition,) in changes.select("_old_part").distinct().collect()
    }:
        stale_partitions = old_partitions - {None}
        unchanged = table.read(stale_partitions).join(changes, list(keys), "anti")
        merged = source.join(changes, list(keys), "semi").unionByName(unchanged)
        table.replace(merged.select(*source.columns), stale_partitions)
    return changes.select(
        *keys,
        F.when(F.col("_old_part").isNull(), "inserted")
        .otherwise("updated")
        .alias("outcome"),
    )
