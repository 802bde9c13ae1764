"""Streaming jobs that maintain per-location outlooks and join lookups to subsequent forecast responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.operators.forecasts import (
    LOCATION_KEYS,
    RECENCY_COLUMNS,
    compute_outlooks,
)
from tallyworks.operators.joins import product_join
from tallyworks.sources.responses import get_geocoded_lookups, parse_forecasts
from tallyworks.sources.versioned import collect_partition_names
from tallyworks.streaming.live import StreamingJob, is_batch_committed


class StreamingOutlooks(StreamingJob):
    """Maintain each location's 24-hour outlook from its latest response. Spark keeps one state row per location."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        schema = (
            "latitude double, longitude double, response_id long, fetched_at timestamp, "
            "n_hours long, low_c long, high_c long, max_precip_pct double"
        )
        self.result = self.table("outlooks", None, schema)

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        outlooks_df = compute_outlooks(responses_df)
        latest = F.max_by(
            F.struct(*outlooks_df.drop(*LOCATION_KEYS).columns),
            F.struct(*RECENCY_COLUMNS),
        )
        return (
            outlooks_df.groupBy(*LOCATION_KEYS)
            .agg(latest.alias("latest"))
            .select(*LOCATION_KEYS, "latest.*")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.result, batch_id):
            self.result.upsert(batch_df, LOCATION_KEYS, RECENCY_COLUMNS, batch=batch_id)


class StreamingLookupMatches(StreamingJob):
    """Join each lookup to the responses for its coordinates fetched at most `within` seconds later.

    Either side may arrive first. A match is written by the batch that contains the later arrival.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, part_days: int = 1, within: int = 60
    ) -> None:
        super().__init__(spark, output_dir, part_days)
        if not 0 < within <= times.SECONDS_PER_DAY:
            raise ValueError("`within` must be between a second and a day")
        self._within = within
        schema = (
            "latitude double, longitude double, fetched_at timestamp, "
            "lookup_id long, city string, response_id long, n_records long, batch long"
        )
        self._fetches = self.table("fetches", F.unix_seconds("fetched_at"), schema)
        schema = "lookup_id long, response_id long, city string, delay_seconds long, n_records long, asked_at timestamp"
        self.result = self.table("matches", F.unix_seconds("asked_at"), schema)

    def prepare(self, lookups_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        n_records = (
            F.zeroifnull(F.array_size("records")).cast("long").alias("n_records")
        )
        geocoded_df = get_geocoded_lookups(lookups_df).select(
            *LOCATION_KEYS, "fetched_at", "lookup_id", "city"
        )
        forecasts_df = parse_forecasts(
            responses_df.dropna(subset=LOCATION_KEYS), ["time"]
        ).select(*LOCATION_KEYS, *RECENCY_COLUMNS, n_records)
        return geocoded_df.unionByName(forecasts_df, allowMissingColumns=True)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.result, batch_id):
            return
        if not is_batch_committed(self._fetches, batch_id):
            self._fetches.append(
                batch_df.withColumn("batch", F.lit(batch_id).cast("long")),
                batch=batch_id,
            )
        candidates_df = self._fetches.read(
            self.with_neighbours(collect_partition_names(batch_df, self._fetches.part))
        )
        previous_df = candidates_df.filter(F.col("batch") < batch_id)
        self.result.append(
            self._match(batch_df, candidates_df).union(
                self._match(previous_df, batch_df)
            ),
            batch=batch_id,
        )

    def _match(self, lookups_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        """Run the range join as an equi-join: a matching response is in the lookup's time bucket or the next."""
        time_bucket = times.floor_div(F.unix_seconds("fetched_at"), self._within)
        bucketed_lookups_df = (
            lookups_df.dropna(subset="lookup_id")
            .withColumn("slot", F.explode(F.array(time_bucket, time_bucket + 1)))
            .select(
                *LOCATION_KEYS,
                "slot",
                F.col("fetched_at").alias("asked_at"),
                "lookup_id",
                "city"
            )
        )
        bucketed_responses_df = responses_df.dropna(subset="response_id").select(
            *LOCATION_KEYS, time_bucket.alias("slot"), *RECENCY_COLUMNS, "n_records"
        )
        delay = times.seconds_between(F.col("asked_at"), F.col("fetched_at"))
        return (
            product_join(
                bucketed_lookups_df, bucketed_responses_df, [*LOCATION_KEYS, "slot"]
            )
            .filter(
                (F.unix_micros("fetched_at") - F.unix_micros("asked_at")).between(
                    0, self._within * times.MICROS_PER_SECOND
                )
            )
            .select(
                "lookup_id",
                "response_id",
                "city",
                delay.alias("delay_seconds"),
                "n_records",
                "asked_at",
            )
        )
