"""Incrementally load dump lines into a typed table with schema evolution, one batch (`delivery`) at a time.

After every load, the table matches a full load of all files. Only new files are profiled, because field statistics
are additive. Adding a field needs no backfill: older rows read it as null. When a field's type or column name
changes, all batches loaded since it appeared are reparsed from their source files, so those files must be retained.
"""

import dataclasses

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.sources.dumps import DumpFiles
from tallyworks.sources.inference import (
    FieldCensus,
    get_field_signatures,
    parse_with_inferred_schema,
)
from tallyworks.sources.versioned import VersionedTable

_HISTORY_SCHEMA = "delivery long, field_path string, data_type string, n_values long, is_mixed boolean"


class TypedArchive:
    """The `typed_comments` and `field_history` tables in a folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def comments(self) -> DataFrame:
        """Return one row per parseable line loaded, with a typed column for every key seen in any line."""
        return self._rows().read()

    def fields(self) -> DataFrame:
        """Return `field_path, data_type, n_values, is_mixed` aggregated over all batches."""
        return self._history().read([str(self._rows().version)]).drop("delivery")

    def changes(self) -> DataFrame:
        """Return `delivery, field_path, previous_type, data_type` for each added field or type change.

        A new field has a null previous type. A field with values of several types is reported as `mixed`, and one
        with only nulls so far as `unknown`; both are stored as strings.
        """
        field_type = (
            F.when(F.col("is_mixed"), "mixed")
            .when(F.col("n_values") == 0, "unknown")
            .otherwise(F.col("data_type"))
        )
        previous_type = F.lag(field_type).over(
            Window.partitionBy("field_path").orderBy("delivery")
        )
        committed = (
            self._history().read().filter(F.col("delivery") <= self._rows().version)
        )
        types = committed.select(
            "delivery",
            "field_path",
            previous_type.alias("previous_type"),
            field_type.alias("data_type"),
        )
        return types.filter(~F.col("data_type").eqNullSafe(F.col("previous_type")))

    def add(self, dumps: DumpFiles) -> int | None:
        """Load the unprocessed files as the next batch and return its id, starting at 1.

        Files are identified by path. Returns None if there are no new files, or if no line so far contains a key;
        such files are deferred to a later batch. Rows are committed last, so an interrupted call is safe to retry.
        """
        table = self._rows()
        batch_id = table.version + 1
        manifest = table.notes.get("files", {})
        first_seen = table.notes.get("forms", {})
        if table.parts != manifest.keys():
            raise ValueError(
                f"the typed table in {self._folder} was loaded at once, and does not know its files"
            )
        if not (
            new_paths := sorted(dumps.files().keys() - set().union(*manifest.values()))
        ):
            return None
        lines = dataclasses.replace(dumps, paths=new_paths).lines(reread=True)
        field_stats = FieldCensus.combining(
            self.fields(), FieldCensus.of(lines).fields()
        )
        if not (schema := field_stats.schema()):
            return None

        signatures = get_field_signatures(schema)
        first_stale = min(
            (
                first_batch
                for signature, first_batch in first_seen.items()
                if signature not in signatures
            ),
            default=batch_id,
        )
        stale_partitions = [
            partition for partition in manifest if int(partition) >= first_stale
        ]
        if reload_paths := [
            path for partition in stale_partitions for path in manifest[partition]
        ]:
            lines = lines.union(
                dataclasses.replace(dumps, paths=reload_paths, pattern="*").lines()
            )
        history_rows = field_stats.fields().select(
            F.lit(batch_id).cast("long").alias("delivery"), "*"
        )
        self._history().replace(history_rows, [str(batch_id)])
        self._rows(batch_id).replace(
            parse_with_inferred_schema(lines, field_stats),
            stale_partitions,
            files={
                partition: manifest[partition]
                for partition in manifest
                if partition not in stale_partitions
            }
            | {str(batch_id): reload_paths + new_paths},
            forms={
                signature: first_seen.get(signature, batch_id)
                for signature in sorted(signatures)
            },
        )
        return batch_id

    def _rows(self, batch_id: int = 0) -> VersionedTable:
        return VersionedTable(
            self._spark,
            f"{self._folder}/typed_comments",
            schema=StructType(),
            label=str(batch_id),
        )

    def _history(self) -> VersionedTable:
        return VersionedTable(
            self._spark,
            f"{self._folder}/field_history",
            F.col("delivery"),
            _HISTORY_SCHEMA,
        )
