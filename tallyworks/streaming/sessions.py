"""Streaming sessionization of comments by author."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.sessions import (
    SESSION_GAP_SECONDS,
    get_author_events,
    sessionize,
)
from tallyworks.sources.versioned import part_name, collect_partition_names
from tallyworks.sources.workspace import materialize
from tallyworks.streaming.live import StreamingJob, is_batch_committed


class StreamingSessions(StreamingJob):
    """Maintain each author's sessions, including open ones. A late comment can extend a session or merge two.

    The time ranges covered by an author's new comments and their adjacent sessions are recomputed from the
    stored events. Only the partitions that overlap those ranges are read or rewritten.

    Sessions are partitioned by end time. The table's `reach` metadata records how early each partition's sessions
    can start, so a long session around a late comment is found without scanning all later partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        part_days: int = 1,
        gap_seconds: int = SESSION_GAP_SECONDS,
    ) -> None:
        super().__init__(spark, output_dir, part_days)
        self._gap = gap_seconds
        self._events = self.table(
            "events",
            F.col("epoch"),
            "author string, epoch long, id string, community string",
        )
        schema = "author string, started_at timestamp, ended_at timestamp, n long, n_communities long"
        self.result = self.table("sessions", F.unix_seconds("ended_at"), schema)

    def prepare(self, comments_df: DataFrame) -> DataFrame:
        return get_author_events(comments_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self._events, batch_id):
            self._events.append(batch_df, batch=batch_id)
        time_range = F.struct("since", "until")
        author_ranges_df = materialize(
            self._stretches(batch_df)
            .groupBy("author")
            .agg(F.collect_list(time_range).alias("stretches"))
        )
        partitions = self._parts_between(
            author_ranges_df.select(F.inline("stretches")),
            F.col("since"),
            F.col("until"),
        )

        def is_affected(epoch: Column) -> Column:
            return F.exists(
                "stretches",
                lambda bounds: epoch.between(bounds["since"], bounds["until"]),
            ).eqNullSafe(True)

        events_df = lookup_join(
            self._events.read(partitions), author_ranges_df, ["author"]
        ).filter(is_affected(F.col("epoch")))
        recomputed_df = materialize(
            sessionize(materialize(events_df.drop("stretches")), self._gap)
        )
        existing_df = lookup_join(
            self.result.read(partitions), author_ranges_df, ["author"], "left"
        )
        unaffected_df = existing_df.filter(
            ~is_affected(F.unix_seconds("ended_at"))
        ).drop("stretches")

        earliest_starts = dict(self.result.notes.get("reach", {}))
        min_start_partition = F.min(part_name(self.span(F.unix_seconds("started_at"))))
        for partition, start_partition in (
            recomputed_df.groupBy(self.result.part).agg(min_start_partition).collect()
        ):
            earliest_starts[partition] = (
                min(start_partition, self._reach(partition))
                if partition in self.result.parts
                else start_partition
            )
        self.result.replace(
            recomputed_df.unionByName(unaffected_df), partitions, reach=earliest_starts
        )

    def _reach(self, partition: str) -> str:
        """Return a lower bound on the start partition of any session that ends in `partition`."""
        return self.result.notes.get("reach", {}).get(partition, "")

    def _parts_between(self, df: DataFrame, since: Column, until: Column) -> set[str]:
        days = F.sequence(
            F.unix_date(self.span(since)),
            F.unix_date(self.span(until)),
            F.lit(self.part_days),
        )
        return collect_partition_names(
            df.select(F.explode(days).alias("day")), F.date_from_unix_date("day")
        )

    def _stretches(self, batch_df: DataFrame) -> DataFrame:
        """Return the range to recompute (`since`, `until`, in epoch seconds) per author and partition in the batch."""
        epoch = F.col("epoch")
        affected_partitions = self._parts_between(
            batch_df, epoch - self._gap, epoch + self._gap
        )
        candidate_partitions = {
            partition
            for partition in self.result.parts
            if any(
                self._reach(partition) <= affected <= partition
                for affected in affected_partitions
            )
        }
        existing_df = self.result.read(candidate_partitions)

        group_keys = ["author", self._events.part.alias("part")]
        batch_ranges_df = batch_df.groupBy(*group_keys).agg(
            F.min(epoch).alias("since"), F.max(epoch).alias("until")
        )
        start = F.unix_seconds("started_at")
        end = F.unix_seconds("ended_at")
        is_within_gap = (end >= F.col("since") - self._gap) & (
            start <= F.col("until") + self._gap
        )
        return (
            batch_ranges_df.join(
                existing_df,
                (batch_ranges_df["author"] == existing_df["author"]) & is_within_gap,
                "left",
            )
            .groupBy(batch_ranges_df["author"], "part")
            .agg(
                F.min(F.least("since", start)).alias("since"),
                F.max(F.greatest("until", end)).alias("until"),
            )
        )
