"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

import json
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyworks.jobs import forecasts, ingest, reports
from tallyworks.jobs.ranking import StoredRanking
from tallyworks.operators.comments import with_comment_date, filter_by_month
from tallyworks.operators.forecasts import explode_all_fields
from tallyworks.plans import activity_sql, charts_sql, forecasts_sql, inputs
from tallyworks.sources import schemas
from tallyworks.sources.documents import save_documents
from tallyworks.sources.dumps import DumpFiles
from tallyworks.sources.tables import read_table
from tallyworks.sources.versioned import VersionedTable
from tests.awkward_tables import epoch
from tests.compare import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.stops import Stopped, stop_before_publishing


def test_ingest_stores_or_quarantines_every_line_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    lines_df = inputs.lines(spark, awkward_dir)
    first_run, second_run = (ingest.ingest(lines_df, str(tmp_path)) for _ in range(2))
    processed_ids_df = first_run.comments.select("line_id").union(
        first_run.quarantine.select("line_id")
    )
    assert collect_sorted_rows(processed_ids_df) == collect_sorted_rows(
        lines_df, "line_id"
    )
    assert set(collect_sorted_rows(first_run.quarantine.drop("reason"))) <= set(
        collect_sorted_rows(lines_df)
    )
    assert collect_sorted_rows(first_run.comments) == collect_sorted_rows(
        second_run.comments
    )
    assert collect_sorted_rows(first_run.quarantine) == collect_sorted_rows(
        second_run.quarantine
    )
    assert "2015-02-01" in VersionedTable(spark, f"{tmp_path}/comment_log").parts


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    lines_df, archive = inputs.lines(spark, awkward_dir), ingest.CommentArchive(
        spark, str(tmp_path)
    )
    archive.start_from(inputs.comments(spark, awkward_dir))
    initial_rows = collect_sorted_rows(archive.table.read())
    with stop_before_publishing("comment_log"), pytest.raises(Stopped):
        archive.merge(lines_df)

    archive = ingest.CommentArchive(spark, str(tmp_path))
    assert collect_sorted_rows(archive.table.read()) == initial_rows
    assert not archive.merge(lines_df).isEmpty()
    assert archive.merge(lines_df).isEmpty()
    assert archive.table.version == 2
    reasons = {
        reason for (reason,) in collect_sorted_rows(archive.quarantine.read(), "reason")
    }
    assert reasons == {"blank", "malformed", "no_id", "no_fetch_time"}
    assert (
        archive.quarantine.read().count()
        == ingest.validate_fetches(lines_df).quarantine.count()
    )


def test_merge_rewrites_only_partitions_with_stale_comments(spark, tmp_path):
    def merge_fetches(*fetches):
        records = [
            {"id": comment_id, "retrieved_on": retrieved_on, "created_utc": epoch(day)}
            for comment_id, retrieved_on, day in fetches
        ]
        lines = [
            (line_id, "dump", json.dumps(record))
            for line_id, record in enumerate(records)
        ]
        return collect_sorted_rows(
            archive.merge(
                spark.createDataFrame(
                    lines, "line_id long, file_name string, raw_line string"
                )
            )
        )

    archive = ingest.CommentArchive(spark, str(tmp_path))
    merge_fetches(("a", 1, "2015-01-05"), ("b", 1, "2015-02-05"))
    (january_dir,) = archive.table.folders(["2015-01-01"])
    assert merge_fetches(("b", 2, "2015-03-05"), ("c", 1, "2015-01-06")) == [
        ("b", "updated"),
        ("c", "inserted"),
    ]
    assert (
        archive.table.parts == {"2015-01-01", "2015-03-01"}
        and january_dir in archive.table.folders()
    )
    assert collect_sorted_rows(archive.table.read(), "id", "retrieved_on") == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
    ]


def test_export_preserves_all_fields_and_is_idempotent(spark, awkward_dir, tmp_path):
    comments_df = (
        inputs.comments(spark, awkward_dir)
        .filter("retrieved_on = 2000")
        .select(*schemas.COMMENT_FIELDS)
    )
    ingest.export_monthly(comments_df, str(tmp_path))
    ingest.export_monthly(comments_df, str(tmp_path))
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "dumps")
    ) == collect_sorted_rows(comments_df)


def test_rerunning_one_month_replaces_only_that_month(spark, tmp_path):
    def write_dump(month, num_comments):
        line = json.dumps({"created_utc": epoch(f"2015-{month}-05"), "gilded": 0})
        (tmp_path / f"comments_2015-{month}.json").write_text(
            f"{line}\n" * num_comments
        )

    def run_report(month=None):
        series_df = reports.build_activity_report(
            DumpFiles(spark, str(tmp_path), "comments*"), f"{tmp_path}/out", month
        )
        return collect_sorted_rows(
            series_df.filter("series = 'hourly'").select(F.month("period"), "n")
        )

    write_dump("02", 1)
    write_dump("03", 2)
    assert run_report() == [(2, 1), (3, 2)]
    write_dump("02", 5)
    write_dump("03", 0)
    assert run_report(date(2015, 2, 1)) == [(2, 5), (3, 2)]
    assert run_report(date(2015, 3, 1)) == [(2, 5)]


@pytest.mark.parametrize("min_count", [5, 5000])
def test_cloud_words_table_is_written_even_when_empty(
    spark, awkward_dir, tmp_path, min_count
):
    dumps = inputs.restore_dumps(spark, awkward_dir)
    stop_words = inputs.stop_words(spark, awkward_dir)
    ranked_df = reports.build_word_report(
        dumps, stop_words, str(tmp_path), cloud_min_count=min_count
    )
    cloud_rows = collect_sorted_rows(read_table(spark, str(tmp_path), "cloud_words"))
    assert cloud_rows == collect_sorted_rows(
        ranked_df.filter("in_cloud"), "comment_date", "word", "n"
    )
    assert bool(cloud_rows) == (min_count == 5)


def test_restart_skips_completed_reports_and_reruns_interrupted_report(
    spark, awkward_dir, tmp_path
):
    def run(**overrides):
        comments_df = inputs.comments(spark, awkward_dir)
        stop_words = inputs.stop_words(spark, awkward_dir)
        return reports.run_reports(comments_df, stop_words, str(tmp_path), **overrides)

    def get_versions():
        table_names = ("chart", "hourly", "weekday", "words", "summary")
        return [
            VersionedTable(spark, f"{tmp_path}/{name}").version for name in table_names
        ]

    with stop_before_publishing("weekday"), pytest.raises(Stopped):
        run()
    assert get_versions() == [1, 1, 0, 0, 0]
    assert_matches_sql(run(), awkward_dir, activity_sql.REPORT_SIZES)
    assert get_versions() == [1, 1, 1, 1, 1]
    run(month=date(2015, 2, 1))
    assert get_versions() == [1, 2, 2, 1, 2]


def test_reports_reject_invalid_schema_before_writing(spark, awkward_dir, tmp_path):
    comments_df = (
        inputs.comments(spark, awkward_dir)
        .drop("body")
        .withColumn("created_utc", F.lit(1.5))
    )
    with pytest.raises(
        schemas.SchemaError, match="created_utc is double.*body is missing"
    ):
        reports.run_reports(
            comments_df, inputs.stop_words(spark, awkward_dir), str(tmp_path)
        )
    assert not any(tmp_path.iterdir())


def test_ranking_ingests_dumps_exactly_once_in_any_order_across_restarts(
    spark, awkward_dir, tmp_path
):
    dumps = inputs.restore_dumps(spark, awkward_dir)
    *earlier_dumps, last_dump = dumps.names()
    assert StoredRanking(spark, str(tmp_path)).take_in(
        dumps, [last_dump, earlier_dumps[2]]
    ) == [earlier_dumps[2], last_dump]
    with stop_before_publishing("ranking"), pytest.raises(Stopped):
        StoredRanking(spark, str(tmp_path)).take_in(dumps)

    ranking = StoredRanking(spark, str(tmp_path))
    assert last_dump not in ranking.take_in(dumps)
    assert ranking.take_in(dumps) == []
    assert_matches_sql(
        ranking.table.read(), awkward_dir, charts_sql.FULL_MONTHLY_RANKING
    )


def test_late_comment_updates_only_its_month_and_the_next(spark, tmp_path):
    def create_counts_df(*rows):
        dated_rows = [
            (date(2015, month, 1), community, n) for month, community, n in rows
        ]
        return spark.createDataFrame(
            dated_rows, "period date, community string, n long"
        )

    ranking = StoredRanking(spark, str(tmp_path))
    ranking.update(
        create_counts_df(
            *(
                (month, community, n)
                for month in (1, 2, 3, 4)
                for community, n in (("a", 3), ("b", 2))
            )
        ),
        F.sum,
    )
    unaffected_dirs = ranking.table.folders(["2015-01-01", "2015-04-01"])
    assert ranking.update(create_counts_df((2, "b", 2)), F.sum) == {
        "2015-02-01",
        "2015-03-01",
    }
    rank_history_df = (
        ranking.table.read()
        .filter("community = 'b'")
        .select(F.month("period"), "pos", "prev_pos")
    )
    assert collect_sorted_rows(rank_history_df) == [
        (1, 2, None),
        (2, 1, 2),
        (3, 2, 1),
        (4, 2, 2),
    ]
    assert ranking.table.folders(["2015-01-01", "2015-04-01"]) == unaffected_dirs


def test_forecast_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    responses_df = inputs.read_responses(spark, awkward_dir)
    archive = forecasts.ForecastArchive(spark, str(tmp_path))
    archive.merge(responses_df.filter("response_id >= 60"))
    with stop_before_publishing("forecasts"), pytest.raises(Stopped):
        archive.merge(responses_df.filter("response_id < 70"))
    archive.merge(responses_df.filter("response_id < 70"))
    assert archive.merge(responses_df).isEmpty()
    assert_matches_sql(
        archive.table.read(), awkward_dir, forecasts_sql.LATEST_HOURLY_FORECASTS
    )


def test_failed_lookups_and_invalid_responses_are_quarantined(
    spark, awkward_dir, tmp_path
):
    def read_statuses(table_name):
        return {
            status
            for (status,) in collect_sorted_rows(
                read_table(spark, str(tmp_path), table_name), "status"
            )
        }

    forecasts.locate_cities(inputs.read_lookups(spark, awkward_dir), str(tmp_path))
    forecasts.flatten_forecasts(
        inputs.read_responses(spark, awkward_dir), str(tmp_path)
    )
    assert read_statuses("failed_lookups") == {
        "no_city",
        "malformed",
        "no_coordinates",
        "out_of_range",
    }
    assert read_statuses("unusable_responses") == {"malformed", "no_hourly", "empty"}


def test_build_series_filters_by_city_and_metrics(spark, awkward_dir, tmp_path):
    job_args = (
        inputs.read_lookups(spark, awkward_dir),
        inputs.read_responses(spark, awkward_dir),
        str(tmp_path),
    )
    series_df = forecasts.build_series(*job_args, city="Cape,ZZ", metrics=["wind"])
    expected_sql = f"FROM ({forecasts_sql.FORECAST_SERIES}) WHERE city = 'Cape,ZZ' AND metric IN ('temperature', 'wind')"
    assert not series_df.isEmpty()
    assert_matches_sql(series_df, awkward_dir, expected_sql)
    with pytest.raises(ValueError, match="snow"):
        forecasts.build_series(*job_args, metrics=["snow"])


def test_merge_is_idempotent_across_input_split_sizes(spark, tmp_path, configure):
    # The malformed lines are synthetic. Both fetches of each id have the same retrieved_on timestamp.
    lines = [
        json.dumps({"id": f"c{index % 20}", "retrieved_on": 1, "score": index})
        for index in range(40)
    ]
    lines += [f"damaged {index % 8}" for index in range(10)]
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / "comments_2015-03.json").write_text(
        "\n".join(sorted(lines, key=lambda line: line[-2:]))
    )
    archive = ingest.CommentArchive(spark, f"{tmp_path}/archive")
    snapshots = []
    for split_bytes in ("1m", "300"):
        configure("spark.sql.files.maxPartitionBytes", split_bytes)
        archive.merge(DumpFiles(spark, f"{tmp_path}/dumps").lines())
        snapshots.append(
            (
                collect_sorted_rows(archive.table.read()),
                collect_sorted_rows(archive.quarantine.read()),
            )
        )
    assert snapshots[0] == snapshots[1]
    assert tuple(map(len, snapshots[0])) == (20, 10)


def test_forecast_reports_skip_completed_tables_on_restart(
    spark, awkward_dir, tmp_path
):
    input_dirs = [f"{tmp_path}/lookups", f"{tmp_path}/responses"]
    output_dir = f"{tmp_path}/out"
    save_documents(inputs.read_lookups(spark, awkward_dir), input_dirs[0])
    save_documents(inputs.read_responses(spark, awkward_dir), input_dirs[1])
    with stop_before_publishing("series"), pytest.raises(Stopped):
        forecasts.run_reports(spark, *input_dirs, output_dir)
    assert_matches_sql(
        forecasts.run_reports(spark, *input_dirs, output_dir),
        awkward_dir,
        forecasts_sql.CITY_OUTCOMES,
    )
    table_names = (
        "failed_lookups",
        "unusable_responses",
        "locations",
        "city_hours",
        "series",
        "outcomes",
    )
    assert {
        VersionedTable(spark, f"{output_dir}/{name}").version for name in table_names
    } == {1}


@pytest.mark.parametrize("job", ["load", "merges"])
def test_date_filters_prune_month_partitions(spark, tmp_path, job):
    timestamps = [
        "2015-02-14",
        "2015-02-28 23:59:59",
        "2015-03-01",
        "2015-03-31 23:59:59",
        "2015-04-01",
        "2015-06-01",
    ]
    raw_lines = [
        json.dumps(
            {"id": timestamp, "retrieved_on": 1, "created_utc": epoch(timestamp)}
        )
        for timestamp in timestamps
    ]
    raw_lines.append('{"id": "untimed", "retrieved_on": 1}')
    lines_df = spark.createDataFrame(
        list(enumerate(raw_lines)), "line_id long, raw_line string"
    )
    lines_df = lines_df.withColumn("file_name", F.lit("dump"))
    if job == "load":
        ingest.ingest(lines_df, str(tmp_path))
    for batch_filter in ("line_id < 3", "line_id >= 3") if job == "merges" else ():
        ingest.CommentArchive(spark, str(tmp_path)).merge(lines_df.filter(batch_filter))
    (june_file,) = tmp_path.glob("comment_log/*/part=2015-06-01/*.parquet")
    june_file.write_text("ruined for the test")

    comments_df = read_table(spark, str(tmp_path), "comment_log")
    for filtered_df, expected in (
        (filter_by_month(comments_df, date(2015, 3, 1)), timestamps[2:4]),
        (
            filter_by_month(comments_df, date(2015, 3, 1), "America/New_York"),
            timestamps[3:5],
        ),
        (
            with_comment_date(comments_df, [date(2015, 2, 14), date(2015, 4, 1)]),
            timestamps[0:5:4],
        ),
    ):
        assert re.search(
            r"PartitionFilters: \[[^\]]*part#", get_physical_plan(filtered_df)
        )
        assert collect_sorted_rows(filtered_df, "id") == [
            (timestamp,) for timestamp in expected
        ]


def test_filter_by_month_ignores_user_defined_period_column(spark):
    comments_df = spark.sql(
        f"SELECT '{epoch('2015-03-02')}' AS created_utc, DATE '2020-01-01' AS period"
    )
    assert filter_by_month(comments_df, date(2015, 3, 1)).count() == 1


def test_converts_extreme_temperature_to_celsius(spark):
    payload = json.dumps({"hourly": {"data": [{"temperature": 1e300}]}})
    fields_df = explode_all_fields(
        spark.createDataFrame([(1, payload)], "response_id long, payload string")
    )
    assert collect_sorted_rows(fields_df, "number_value") == [((1e300 - 32) * (5 / 9),)]
