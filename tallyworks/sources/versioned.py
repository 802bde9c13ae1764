"""Versioned result tables with atomic full-table and partition overwrites."""

import re
from collections.abc import Collection, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tallyworks.sources import files

UNKNOWN_PARTITION = "unknown"
MAX_FOLDERS_PER_PART = 32


class EmptyResultError(ValueError):
    """Raised when a write that requires rows has none. The table is left unchanged."""


class VersionedTable:
    """A single-writer table, optionally partitioned, for example by month or day.

    Every write goes to a new folder and commits by publishing a small JSON manifest that lists the current
    folders. Until then, readers see the previous version, so a job can safely be interrupted at any point.
    No files are overwritten or deleted.

    `part` computes a row's partition: a date, or a label made of letters, digits and hyphens. If it is the name of a
    date column, filters on that column prune the other partitions without opening any of their files.
    Without it, this instance writes all rows to the partition `label`, with no shuffle.
    `schema` is needed only to read a table before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part: Column | str | None = None,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        label: str = "all",
    ) -> None:
        self.path, self._label = path, label
        self.part = (
            None
            if part is None
            else part_name(F.col(part) if isinstance(part, str) else part)
        )
        self._spark = spark
        self._schema = schema
        self._split_by = part if isinstance(part, str) else None
        self._current = {"version": 0, "format": file_format, "parts": {}, "notes": {}}
        if files.exists(spark, self._log) and (
            manifest_names := files.list_names(spark, self._log)
        ):
            self._current = files.read_json(spark, f"{self._log}/{manifest_names[-1]}")
            self._schema = StructType.fromJson(self._current["schema"])

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._current["version"]

    @property
    def notes(self) -> dict:
        """Metadata that writes recorded about their input, such as ingested files or batches."""
        return self._current["notes"]

    @property
    def metrics(self) -> dict:
        """Metrics observed during the last write: `n_rows` and any aggregates the caller requested."""
        return self._current.get("metrics", {})

    @property
    def parts(self) -> set[str]:
        return set(self._current["parts"])

    def folders(self, parts: Collection[str] | None = None) -> list[str]:
        """Return the current folders of the given partitions (default: all)."""
        selected = (
            folders
            for part, folders in self._current["parts"].items()
            if parts is None or part in parts
        )
        return [f"{self.path}/{folder}" for folders in selected for folder in folders]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all). Later writes do not affect the result."""
        upsert_config = self.notes.get("upserts")
        if not upsert_config or self._current.get("rows_added") == 0:
            return self._stored(parts)
        latest_df = _get_latest_records(
            self._stored(parts), upsert_config["keys"], upsert_config["by"]
        )
        if parts is None or not (other_parts := self.parts - set(parts)):
            return latest_df
        # Any other partition may hold a newer record, but only its key and ordering columns need to be read.
        key = F.struct(*upsert_config["keys"])
        ordering = F.struct(*upsert_config["by"])
        other_latest_df = (
            self._stored(other_parts)
            .groupBy(key.alias("_key"))
            .agg(F.max(ordering).alias("_age"))
        )
        return latest_df.join(
            other_latest_df, (key == F.col("_key")) & (ordering < F.col("_age")), "anti"
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], by: Sequence[str], **notes
    ) -> None:
        """Upsert rows so that readers see only the record with the greatest `by` for each key.

        This is merge-on-read: rows are appended and `read` filters out superseded ones. The table is compacted
        whenever it has doubled, so the amortized cost of a call scales with its own rows rather than the table size.
        """
        notes["upserts"] = {"keys": list(keys), "by": list(by)}
        if not self.parts:
            self.replace(_get_latest_records(rows, keys, by), **notes)
            return
        self.append(rows, **notes)
        if self._current["rows_added"] > self._current["rows_settled"]:
            self.replace(self.read())

    def replace(
        self,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        metrics: Mapping[str, Column] | None = None,
        needs_rows: bool = False,
        **notes,
    ) -> None:
        """Atomically drop the given partitions (default: all), add the rows and record `notes`.

        The write job also counts the rows and computes `metrics`: named aggregates, each a number, string or
        boolean. With `needs_rows`, an empty write raises EmptyResultError and leaves the table unchanged.
        A partition fragmented across many folders is compacted into one, and its rows count as written.
        """
        retained = set() if parts is None else self.parts - set(parts)
        if fragmented := {
            part
            for part in retained
            if len(self._current["parts"][part]) >= MAX_FOLDERS_PER_PART
        }:
            rows = rows.unionByName(self._stored(fragmented))
        folders_by_part = {
            part: self._current["parts"][part] for part in retained - fragmented
        }
        new_folders, write_metrics = self._write(
            rows, f"v{self.version + 1}-{uuid4().hex}", metrics or {}
        )
        if needs_rows and not write_metrics["n_rows"]:
            raise EmptyResultError(
                f"there are no rows for {', '.join(parts or ['any part'])} of {self.path}"
            )
        for part, folder in new_folders.items():
            folders_by_part[part] = [*folders_by_part.get(part, []), folder]
        self._publish(
            rows.schema, folders_by_part, notes, write_metrics, is_whole=parts is None
        )

    def clear(self, schema: StructType) -> None:
        """Commit an empty version without running a Spark job."""
        self._publish(schema, {}, {}, {"n_rows": 0}, is_whole=True)

    def append(self, rows: DataFrame, **notes) -> None:
        self.replace(rows, (), **notes)

    def superseded_folders(self) -> list[str]:
        """List folders of earlier writes that the current version does not reference, for a retention job to delete."""
        referenced = {
            folder.split("/")[0]
            for folders in self._current["parts"].values()
            for folder in folders
        }
        matches = (
            re.fullmatch(r"v(\d+)-[0-9a-f]{32}", name)
            for name in files.list_names(self._spark, self.path)
        )
        candidates = {
            match[0] for match in matches if match and int(match[1]) <= self.version
        }
        return [f"{self.path}/{name}" for name in sorted(candidates - referenced)]

    @property
    def _log(self) -> str:
        return f"{self.path}/_versions"

    def _stored(self, parts: Collection[str] | None = None) -> DataFrame:
        if self._schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        reader = (
            self._spark.read.format(self._current["format"])
            .schema(self._schema)
            .option("mode", "FAILFAST")
        )
        folders = list(map(files.literal_path, self.folders(parts)))
        partition_col = self._current.get("split_by")
        if not partition_col:
            return reader.load(folders)
        # Derive the column from the folder names so that any filter on it becomes a partition filter.
        reader = reader.schema(StructType([*self._schema]).add("part", "string"))
        df = reader.load(folders, basePath=self.path, ignoreInvalidPartitionPaths=True)
        df = df.withColumn(partition_col, F.col("part").try_cast("date")).drop("part")
        return df.withMetadata(partition_col, self._schema[partition_col].metadata)

    def _publish(
        self,
        schema: StructType,
        parts: dict,
        notes: dict,
        metrics: dict,
        is_whole: bool,
    ) -> None:
        """Commit the next version's manifest. `is_whole` marks a full overwrite rather than an incremental write."""
        is_date_partitioned = (
            self._split_by is not None and schema[self._split_by].dataType == DateType()
        )
        manifest = {
            "version": self.version + 1,
            "format": self._current["format"],
            "schema": schema.jsonValue(),
            "split_by": self._split_by if is_date_partitioned else None,
            "parts": dict(sorted(parts.items())),
            "notes": {**self.notes, **notes},
            "metrics": metrics,
            "rows_settled": (
                metrics["n_rows"] if is_whole else self._current.get("rows_settled", 0)
            ),
            "rows_added": (
                0
                if is_whole
                else self._current.get("rows_added", 0) + metrics["n_rows"]
            ),
        }
        files.create_json(
            self._spark, f"{self._log}/{manifest['version']:010d}.json", manifest
        )
        self._current, self._schema = manifest, schema

    def _write(
        self, rows: DataFrame, folder: str, metrics: Mapping[str, Column]
    ) -> tuple[dict[str, str], dict]:
        """Write rows to a new folder and return each partition's location and the observed metrics."""
        output_path = f"{self.path}/{folder}"
        file_format = self._current["format"]
        observation = Observation()
        # Observing metrics in the write stage counts each task once, even if it is retried.
        metric_cols = [
            value.alias(name)
            for name, value in {**metrics, "n_rows": F.count(F.lit(1))}.items()
        ]
        if self.part is None:
            rows.observe(observation, *metric_cols).write.save(output_path, file_format)
            return {self._label: folder}, observation.get
        # Rebalancing writes a small partition as one file and spreads a large one over many tasks.
        rebalanced_df = rows.withColumn("part", self.part).hint("rebalance", "part")
        rebalanced_df.observe(observation, *metric_cols).write.save(
            output_path, file_format, partitionBy="part"
        )
        names = files.list_names(self._spark, output_path)
        return {
            name.removeprefix("part="): f"{folder}/{name}" for name in names
        }, observation.get


def _get_latest_records(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, by))
    )
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def part_name(part: Column) -> Column:
    return F.coalesce(part.cast("string"), F.lit(UNKNOWN_PARTITION))


def collect_partition_names(rows: DataFrame, *parts: Column) -> set[str]:
    """Collect the distinct partition names the expressions produce. They are date-based, so their number is bounded."""
    return {
        name
        for (name,) in rows.select(F.explode(F.array(*map(part_name, parts))))
        .distinct()
        .collect()
    }
