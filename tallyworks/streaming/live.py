"""Base class and helpers for running streaming queries and applying each micro-batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyworks.functions import times
from tallyworks.operators.joins import prefilter_by_keys
from tallyworks.sources import files
from tallyworks.sources.versioned import VersionedTable, collect_partition_names
from tallyworks.sources.workspace import materialize, scratch_scope


class StreamingJob(ABC):
    """Base class for jobs that maintain a `result` table under `output_dir`, which also holds the checkpoint.

    Spark replays the unfinished batch after a restart, so `absorb` must be idempotent.
    `part_days` is the number of days per table partition. It should roughly match the time range of one batch
    and must be the same for every run that uses the directory.
    """

    output_mode = "append"
    result: VersionedTable

    def __init__(
        self, spark: SparkSession, output_dir: str, part_days: int = 1
    ) -> None:
        self.spark = spark
        self.folder = output_dir
        self.part_days = part_days

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), or with `availableNow` if omitted."""
        self._check_part_length()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.result.read()

    def span(self, epoch: Column) -> Column:
        return times.period_start_date(epoch, self.part_days)

    def with_neighbours(self, partitions: set[str]) -> set[str]:
        """Return the given partitions plus those immediately before and after each one."""
        offsets = [timedelta(days=sign * self.part_days) for sign in (-1, 0, 1)]
        return {
            str(date.fromisoformat(partition) + offset)
            for partition in partitions
            for offset in offsets
        }

    def table(
        self, name: str, epoch: Column | None, schema: StructType | str
    ) -> VersionedTable:
        """Return a table in the job's directory, partitioned by the time in `epoch` if given."""
        partition_col = None if epoch is None else self.span(epoch)
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", partition_col, schema
        )

    def _check_part_length(self) -> None:
        """Save `part_days` on the first run and reject later changes, which would make stored rows unreachable."""
        path = f"{self.folder}/settings.json"
        settings = {"part_days": self.part_days}
        if not files.exists(self.spark, path):
            files.create_json(self.spark, path, settings)
        elif (stored_settings := files.read_json(self.spark, path)) != settings:
            raise ValueError(
                f"{self.folder} was started with {stored_settings}, not {settings}"
            )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.absorb(materialize(batch_df, self.spark), batch_id)


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the table's commit metadata records this batch or a later one."""
    return table.notes.get("batch", -1) >= batch_id


def merge_batch_counts(
    table: VersionedTable,
    counts_df: DataFrame,
    keys: Sequence[str],
    partitions: set[str],
    batch_id: int,
) -> None:
    """Add a batch's counts, which must fall in `partitions`, to the stored totals unless already committed."""
    if not is_batch_committed(table, batch_id):
        sums = (
            F.sum(name).alias(name) for name in counts_df.columns if name not in keys
        )
        table.replace(
            table.read(partitions).unionByName(counts_df).groupBy(*keys).agg(*sums),
            partitions,
            batch=batch_id,
        )


@dataclass(frozen=True)
class DeduplicatedCounts:
    """Running `totals` over rows deduplicated against `seen`. Both tables must use the same partitioning."""

    seen: VersionedTable
    totals: VersionedTable
    keys: Sequence[str]
    count: Callable[[DataFrame], DataFrame]

    def add(self, batch_df: DataFrame, batch_id: int) -> set[str]:
        """Count the rows whose keys are not yet in `seen`, and return the partitions the batch falls in."""
        partitions = collect_partition_names(batch_df, self.seen.part)
        # `seen` is written last, so a retried batch identifies the same new rows as its first attempt.
        if not is_batch_committed(self.seen, batch_id):
            seen_df = self.seen.read(partitions)
            dedup_keys = seen_df.columns
            new_df = batch_df.dropDuplicates(dedup_keys).join(
                prefilter_by_keys(seen_df, batch_df, dedup_keys), dedup_keys, "anti"
            )
            new_df = materialize(new_df)
            merge_batch_counts(
                self.totals, self.count(new_df), self.keys, partitions, batch_id
            )
            self.seen.append(new_df.select(*dedup_keys), batch=batch_id)
        return partitions
