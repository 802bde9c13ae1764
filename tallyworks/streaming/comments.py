"""Streaming jobs for the comments table, hourly activity, monthly charts, top words and bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tallyworks.functions import text, times
from tallyworks.jobs.ingest import QUARANTINE_SCHEMA, validate_fetches
from tallyworks.jobs.ranking import StoredRanking
from tallyworks.operators import bursts, charts, words
from tallyworks.operators.comments import with_comment_date, is_gilded, with_valid_epoch
from tallyworks.operators.ordering import top_k
from tallyworks.sources import schemas
from tallyworks.sources.versioned import VersionedTable, collect_partition_names
from tallyworks.streaming.live import (
    StreamingJob,
    DeduplicatedCounts,
    merge_batch_counts,
    is_batch_committed,
)


class StreamingComments(StreamingJob):
    """Upsert the latest fetch of each comment from a stream of raw lines. Invalid lines go to `quarantine`."""

    def __init__(
        self, spark: SparkSession, output_dir: str, part_days: int = 1
    ) -> None:
        super().__init__(spark, output_dir, part_days)
        fields = {
            "line_id": schemas.LONG,
            **schemas.COMMENT_FIELDS,
            "created_at": TimestampType(),
        }
        self.result = self.table(
            "comments", F.unix_seconds("created_at"), schemas.to_struct_type(fields)
        )
        self.quarantine = self.table("quarantine", None, QUARANTINE_SCHEMA)

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select("line_id", "file_name", "raw_line")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.result, batch_id):
            return
        validated = validate_fetches(batch_df)
        if not is_batch_committed(self.quarantine, batch_id):
            self.quarantine.append(validated.quarantine, batch=batch_id)
        created_at = F.timestamp_seconds(times.parse_epoch(F.col("created_utc")))
        fetches_df = validated.comments.drop("file_name").withColumn(
            "created_at", created_at
        )
        self.result.upsert(
            fetches_df, ["id"], ["retrieved_on", "line_id"], batch=batch_id
        )


class StreamingHourlyActivity(StreamingJob):
    """Count distinct comments per hour, and how many of them were gilded in any fetch."""

    def __init__(
        self, spark: SparkSession, output_dir: str, part_days: int = 1
    ) -> None:
        super().__init__(spark, output_dir, part_days)
        epoch = F.unix_seconds("hour_start")
        self.result = self.table(
            "hourly", epoch, "hour_start timestamp, n long, n_gilded long"
        )
        seen_table = self.table(
            "seen", epoch, "hour_start timestamp, id string, as_gilded boolean"
        )
        self._counts = DeduplicatedCounts(
            seen_table, self.result, ["hour_start"], self._count
        )

    def prepare(self, comments_df: DataFrame) -> DataFrame:
        """Emit a comment event for every fetch, plus an award event if the fetch is gilded."""
        hour_start = F.timestamp_seconds(
            F.col("epoch") - F.col("epoch") % times.SECONDS_PER_HOUR
        )
        as_gilded = F.explode(F.array_distinct(F.array(F.lit(False), is_gilded())))
        return with_valid_epoch(comments_df).select(
            hour_start.alias("hour_start"), "id", as_gilded.alias("as_gilded")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.add(batch_df, batch_id)

    @staticmethod
    def _count(events_df: DataFrame) -> DataFrame:
        is_award = F.col("as_gilded")
        return events_df.groupBy("hour_start").agg(
            F.count_if(~is_award).alias("n"), F.count_if(is_award).alias("n_gilded")
        )


class StreamingMonthlyChart(StreamingJob):
    """Maintain the chart for each month. Spark keeps the running counts in state and emits those that changed."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, size: int = charts.CHART_SIZE
    ) -> None:
        super().__init__(spark, output_dir)
        self._ranking = StoredRanking(spark, output_dir)
        self._size = size
        schema = charts.ranking_to_chart(self._ranking.table.read(())).schema
        self.result = VersionedTable(
            spark, f"{output_dir}/chart", F.col("period"), schema
        )

    def prepare(self, comments_df: DataFrame) -> DataFrame:
        return charts.count_by_month(comments_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Running counts never decrease, so merging with max is idempotent.
        months = self._ranking.update(batch_df, F.max)
        self.result.replace(
            charts.ranking_to_chart(self._ranking.table.read(months), self._size),
            months,
        )


class StreamingDailyWords(StreamingJob):
    """Maintain the most frequent words per day. Texts are deduplicated per day, across batches."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stop_words: DataFrame,
        part_days: int = 1,
        size: int = 25,
    ) -> None:
        super().__init__(spark, output_dir, part_days)
        self._stop_words, self._size = stop_words, size
        epoch = F.unix_date("comment_date").cast("long") * times.SECONDS_PER_DAY
        self.result = self.table(
            "top_words", epoch, "comment_date date, pos long, word string, n long"
        )
        self._totals = self.table(
            "word_counts", epoch, "comment_date date, word string, n long"
        )
        seen_table = self.table("seen", epoch, "comment_date date, fingerprint binary")
        self._counts = DeduplicatedCounts(
            seen_table, self._totals, ["comment_date", "word"], self._count
        )

    def prepare(self, comments_df: DataFrame) -> DataFrame:
        texts_df = with_comment_date(comments_df).filter(F.col("body").isNotNull())
        return texts_df.select(
            "comment_date", text.fingerprint(F.col("body")).alias("fingerprint"), "body"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self._counts.add(batch_df, batch_id)
        top_words_df = top_k(
            self._totals.read(partitions),
            ["comment_date"],
            words.frequency_sort_order(),
            self._size,
        )
        self.result.replace(
            top_words_df.select("comment_date", "pos", "word", "n"), partitions
        )

    def _count(self, texts_df: DataFrame) -> DataFrame:
        return words.count_words(texts_df, ["comment_date"], self._stop_words)


class StreamingBursts(StreamingJob):
    """Flag one-hour windows in which a community's activity spiked. A late comment can also unflag a window."""

    def __init__(
        self, spark: SparkSession, output_dir: str, part_days: int = 1
    ) -> None:
        super().__init__(spark, output_dir, part_days)
        schema = "community string, span_start timestamp, n long, n_before long"
        self.result = self.table("bursts", F.unix_seconds("span_start"), schema)
        self._quarters = self.table(
            "quarter_hours", F.col("quarter"), "community string, quarter long, n long"
        )

    def prepare(self, comments_df: DataFrame) -> DataFrame:
        return bursts.bucket_by_quarter_hour(comments_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_counts(
            self._quarters,
            batch_df,
            ["community", "quarter"],
            collect_partition_names(batch_df, self._quarters.part),
            batch_id,
        )
        # A comment affects the windows that start up to an hour before or after it.
        affected_partitions = collect_partition_names(
            batch_df,
            *(
                self.span(F.col("quarter") + offset)
                for offset in (-times.SECONDS_PER_HOUR, times.SECONDS_PER_HOUR)
            ),
        )
        bursts_df = bursts.detect_bursts(
            self._quarters.read(self.with_neighbours(affected_partitions))
        )
        self.result.replace(
            bursts_df.filter(self.result.part.isin(*affected_partitions)),
            affected_partitions,
        )
