"""Test streaming jobs with out-of-order input and restarts after a mid-batch failure."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.plans import inputs, streams_sql
from tallyworks.sources.tables import read_table
from tallyworks.sources.versioned import VersionedTable
from tallyworks.streaming.comments import (
    StreamingBursts,
    StreamingComments,
    StreamingDailyWords,
    StreamingHourlyActivity,
    StreamingMonthlyChart,
)
from tallyworks.streaming.forecasts import StreamingLookupMatches, StreamingOutlooks
from tallyworks.streaming.replay import read_parquet_stream, replay_table
from tallyworks.streaming.sessions import StreamingSessions
from tests.awkward_tables import epoch
from tests.compare import assert_matches_sql, connect, collect_sorted_rows
from tests.stops import stop_before_publishing

COMMENT_TABLES = ["comment_log"]
RESPONSE_TABLES = ["forecast_responses"]

# Job class -> (input tables, last table written in each batch, SQL for the expected result).
JOBS = {
    StreamingComments: (["comment_lines"], "comments", streams_sql.LATEST_COMMENTS),
    StreamingHourlyActivity: (
        COMMENT_TABLES,
        "seen",
        streams_sql.HOURLY_DISTINCT_COMMENTS,
    ),
    StreamingMonthlyChart: (COMMENT_TABLES, "chart", streams_sql.MONTHLY_CHARTS),
    StreamingDailyWords: (
        COMMENT_TABLES,
        "top_words",
        streams_sql.DAILY_MOST_FREQUENT_WORDS,
    ),
    StreamingBursts: (COMMENT_TABLES, "bursts", streams_sql.COMMUNITY_BURSTS),
    StreamingSessions: (COMMENT_TABLES, "sessions", streams_sql.AUTHOR_SESSIONS),
    StreamingOutlooks: (RESPONSE_TABLES, "outlooks", streams_sql.LOCATION_OUTLOOKS),
    StreamingLookupMatches: (
        ["geocode_responses", *RESPONSE_TABLES],
        "matches",
        streams_sql.LOOKUP_MATCHES,
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_restart_after_failure_processes_rows_exactly_once(
    spark, awkward_dir, tmp_path, job
):
    input_tables, last_written_table, expected_sql = JOBS[job]

    def write_input_split(split_id):
        for name in input_tables:
            table = pq.read_table(f"{awkward_dir}/{name}.parquet")
            (tmp_path / name).mkdir(exist_ok=True)
            mask = np.random.default_rng(0).integers(2, size=len(table)) == split_id
            pq.write_table(table.filter(mask), tmp_path / name / f"{split_id}.parquet")

    def run_job():
        schemas = {
            name: read_table(spark, awkward_dir, name).schema for name in input_tables
        }
        streams = [
            read_parquet_stream(spark, f"{tmp_path}/{name}", schema)
            for name, schema in schemas.items()
        ]
        stop_words = (
            [inputs.stop_words(spark, awkward_dir)]
            if job is StreamingDailyWords
            else []
        )
        return job(spark, f"{tmp_path}/out", *stop_words).catch_up(*streams)

    write_input_split(0)
    run_job()
    write_input_split(1)
    with stop_before_publishing(last_written_table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_job()
    with connect(awkward_dir) as connection:
        assert_matches_sql(
            run_job().select(*connection.sql(expected_sql).columns),
            awkward_dir,
            expected_sql,
        )


def absorb(job, batch_id, *timestamps):
    rows = [
        (f"{batch_id}-{i}", "ann", "pics", str(epoch(timestamp)))
        for i, timestamp in enumerate(timestamps)
    ]
    comments = job.spark.createDataFrame(
        rows, "id string, author string, subreddit string, created_utc string"
    )
    job.absorb(job.prepare(comments), batch_id)


def test_late_comment_merges_sessions_across_midnight(spark, tmp_path):
    job = StreamingSessions(spark, str(tmp_path))
    absorb(
        job,
        0,
        "2015-03-01 23:10",
        "2015-03-01 23:30",
        "2015-03-02 00:30",
        "2015-03-02 01:00:01",
    )
    assert collect_sorted_rows(job.result.read(), "n") == [(1,), (1,), (2,)]
    for _ in range(2):
        absorb(job, 1, "2015-03-02 00:00")
        assert collect_sorted_rows(job.result.read(), "n") == [(1,), (4,)]
    absorb(job, 2)
    assert collect_sorted_rows(job.result.read(), "n") == [(1,), (4,)]


@pytest.fixture
def folders_read(monkeypatch):
    """Record the folders returned by subsequent calls to VersionedTable.folders."""
    accessed_folders = []
    original_method = VersionedTable.folders

    def folders_spy(table, parts=None):
        accessed_folders.extend(original_method(table, parts))
        return original_method(table, parts)

    monkeypatch.setattr(VersionedTable, "folders", folders_spy)
    return accessed_folders


def test_very_late_comment_reads_and_rewrites_only_its_session_partition(
    spark, tmp_path, folders_read
):
    job = StreamingSessions(spark, str(tmp_path))
    absorb(job, 0, *(f"2015-03-{day:02} 12:00" for day in range(1, 31)))
    initial_folders = set(job.result.folders())
    folders_read.clear()
    absorb(job, 1, "2015-03-02 12:10", "2015-03-30 12:10")
    assert {folder[-10:] for folder in folders_read} == {"2015-03-02", "2015-03-30"}
    assert len(initial_folders & set(job.result.folders())) == 28
    assert collect_sorted_rows(job.result.read(), "n") == [(1,)] * 28 + [(2,)] * 2


def test_late_comment_merges_into_multi_day_session(spark, tmp_path):
    job = StreamingSessions(spark, str(tmp_path))
    times_of_day = [f"{hour:02}:{minute}" for hour in range(24) for minute in (10, 40)]
    absorb(
        job,
        0,
        *(f"2015-03-0{day} {time}" for day in (1, 2, 3, 4) for time in times_of_day),
    )
    absorb(job, 1, "2015-03-01 12:00")
    assert collect_sorted_rows(job.result.read(), "n") == [(193,)]


def test_small_comment_batch_does_not_read_or_rewrite_existing_data(
    spark, tmp_path, folders_read
):
    def process_batch(batch_id, records):
        comments = (
            {"id": comment_id, "created_utc": epoch(day), "retrieved_on": retrieved_on}
            for comment_id, day, retrieved_on in records
        )
        lines = [
            (100 * batch_id + i, "dump", json.dumps(comment))
            for i, comment in enumerate(comments)
        ]
        job.absorb(
            spark.createDataFrame(
                lines, "line_id long, file_name string, raw_line string"
            ),
            batch_id,
        )

    def get_retrieval_times():
        return dict(
            collect_sorted_rows(
                read_table(spark, str(tmp_path), "comments"), "id", "retrieved_on"
            )
        )

    job = StreamingComments(spark, str(tmp_path))
    history = {f"c{day}": 5 for day in range(10, 30)}
    process_batch(
        0, [(comment_id, f"2015-03-{comment_id[1:]}", 5) for comment_id in history]
    )
    initial_folders = set(job.result.folders())
    folders_read.clear()
    process_batch(
        1,
        [("c10", "2001-01-01", 6), ("c11", "2015-03-11", 4), ("new", "2015-03-30", 1)],
    )
    assert not folders_read and initial_folders < set(job.result.folders())
    assert (
        get_retrieval_times() == history | {"c10": 6, "new": 1}
        and job.result.read().count() == 21
    )

    process_batch(
        2, [(comment_id, f"2015-03-{comment_id[1:]}", 7) for comment_id in history]
    )
    assert get_retrieval_times() == dict.fromkeys(history, 7) | {"new": 1}
    assert spark.read.parquet(*job.result.folders()).count() == 21


def test_outlook_upsert_does_not_read_or_rewrite_other_locations(
    spark, awkward_dir, tmp_path, folders_read
):
    job = StreamingOutlooks(spark, str(tmp_path))
    outlooks = job.prepare(inputs.read_responses(spark, awkward_dir))
    job.absorb(outlooks, 0)
    initial_folders = set(job.result.folders())
    folders_read.clear()
    job.absorb(
        outlooks.filter("latitude = 5").withColumn(
            "response_id", outlooks.response_id + 1000
        ),
        1,
    )
    assert not folders_read and initial_folders < set(job.result.folders())
    assert sorted(
        response_id >= 1000
        for (response_id,) in collect_sorted_rows(job.result.read(), "response_id")
    )[-2:] == [False, True]
    assert job.result.read().count() == outlooks.count()


def test_late_comments_from_previous_day_retract_bursts(spark, tmp_path):
    job = StreamingBursts(spark, str(tmp_path))
    absorb(job, 0, *["2015-03-02 00:50"] * 5)
    assert job.result.read().count() == 4
    absorb(job, 1, *["2015-03-01 23:20"] * 2)
    assert job.result.read().count() == 2


def test_restart_rejects_changed_partition_interval(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    comments = read_parquet_stream(
        spark, f"{tmp_path}/inbox", "subreddit string, created_utc string"
    )
    assert (
        StreamingBursts(spark, f"{tmp_path}/out", part_days=7)
        .catch_up(comments)
        .isEmpty()
    )
    with pytest.raises(ValueError, match="was started with"):
        StreamingBursts(spark, f"{tmp_path}/out").catch_up(comments)


def test_replay_table_produces_multiple_micro_batches(spark, small_dir, tmp_path):
    comments = inputs.comments(spark, small_dir)
    writer = replay_table(
        comments, "retrieved_on", f"{tmp_path}/inbox"
    ).writeStream.format("noop")
    query = (
        writer.option("checkpointLocation", f"{tmp_path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == comments.count()
