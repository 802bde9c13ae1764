import json
import shlex

import numpy as np
import pytest

from tallyworks import cli
from tallyworks.matrices.store import MatrixStore
from tallyworks.sources.tables import read_table
from tests.awkward_tables import epoch
from tests.compare import collect_sorted_rows
from tests.matrix_cases import collect_arrays, create_matrix_store


@pytest.fixture
def dumps(tmp_path):
    dumps_dir = tmp_path / "dumps"
    dumps_dir.mkdir()
    for month in ("01", "02"):
        comment = {
            "id": month,
            "retrieved_on": 1,
            "subreddit": "Pics",
            "created_utc": epoch(f"2015-{month}-14"),
        }
        (dumps_dir / f"comments_2015-{month}.json").write_text(
            json.dumps({**comment, "body": "Probably roses"}) + "\n"
        )
    return dumps_dir


def test_list_prints_queries(capsys):
    cli.main(["list"])
    assert "monthly_chart" in capsys.readouterr().out


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["chart", "--output", "somewhere"])
    assert "--dumps" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "table", "column", "values"),
    [
        ("chart", "chart", "status", ["TIE"]),
        ("refresh-ranking --pattern *01.json", "ranking", "n", [1]),
        ("activity --month 2015-02", "activity", "day_no", [6, 14]),
        ("words --days 2015-01-14 --min-count 1", "cloud_words", "word", ["roses"]),
        ("archive-activity --month 2015-01", "monthly_activity", "day_no", [3, 14]),
        ("load-typed", "typed_comments", "retrieved_on", [1, 1]),
        (
            "sql --table posts --sql 'SELECT max(id) AS last FROM posts'",
            "answer",
            "last",
            ["02"],
        ),
        ("merge-dumps", "comment_log", "id", ["01", "02"]),
    ],
)
def test_commands_on_dumps(spark, dumps, tmp_path, command, table, column, values):
    cli.main(shlex.split(f"{command} --dumps {dumps} --output {tmp_path}"), spark)
    assert collect_sorted_rows(read_table(spark, str(tmp_path), table), column) == [
        (value,) for value in values
    ]


def test_load_dumps_output_is_queryable(spark, dumps, tmp_path):
    cli.main(f"load-dumps --dumps {dumps} --output {tmp_path}".split(), spark)
    cli.main(
        f"query --name overall_chart --data {tmp_path} --output {tmp_path}".split(),
        spark,
    )
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "overall_chart")) == [
        (1, "pics", 2)
    ]


def test_builds_history_from_multiple_dump_paths(spark, dumps, tmp_path):
    cli.main(
        f"load-dumps --dumps {dumps}/*-01.json {tmp_path}/*/*-02.json --output {tmp_path}".split(),
        spark,
    )
    cli.main(f"history --data {tmp_path} --output {tmp_path}".split(), spark)
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "comment_history"), "id", "version_no"
    ) == [("01", 1), ("02", 1)]


def test_multiplies_bucketed_matrices(spark, tmp_path):
    create_matrix_store(spark, tmp_path, {1: np.diag([2.0, 3.0])})
    request_df = spark.sql(
        "SELECT 7 AS request_id, 'multiply' AS task, 1 AS left_id, 1 AS right_id"
    )
    request_df.write.parquet(f"{tmp_path}/matrix_requests.parquet")
    cli.main(
        f"bucket-matrices --data {tmp_path} --output {tmp_path}/buckets --count 2".split(),
        spark,
    )
    cli.main(
        f"multiply --data {tmp_path} --buckets {tmp_path}/buckets --output {tmp_path}/out".split(),
        spark,
    )
    np.testing.assert_equal(
        collect_arrays(MatrixStore(spark, f"{tmp_path}/out")), {7: np.diag([4.0, 9.0])}
    )


def test_follow_processes_available_files_and_stops(spark, tmp_path):
    spark.sql("SELECT 'a' AS id, '7200' AS created_utc, 1L AS gilded").write.parquet(
        f"{tmp_path}/inbox"
    )
    cli.main(
        f"follow --job hourly-activity --inboxes {tmp_path}/inbox --output {tmp_path}".split(),
        spark,
    )
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "hourly"), "n", "n_gilded"
    ) == [(1, 1)]


def test_builds_city_forecast_series_from_saved_responses(spark, tmp_path):
    forecast = {
        "latitude": 1,
        "longitude": 2,
        "hourly": {"data": [{"time": 0, "temperature": 50, "windSpeed": 3}]},
    }
    for name, document in {
        "lookups/Town.json": {"coord": {"lat": 1, "lon": 2}},
        "saved/1.json": forecast,
    }.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(json.dumps(document))
    input_args = f"--lookups {tmp_path}/lookups --responses {tmp_path}/saved"
    cli.main(f"load-responses {input_args} --output {tmp_path}".split(), spark)
    cli.main(
        f"forecast --data {tmp_path} --output {tmp_path} --city Town --metrics wind".split(),
        spark,
    )
    series_df = read_table(spark, str(tmp_path), "series")
    assert collect_sorted_rows(series_df, "metric", "reading") == [
        ("temperature", 10),
        ("wind", 3),
    ]
    cli.main(f"nearest-forecast --data {tmp_path} --output {tmp_path}".split(), spark)
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "nearest_forecasts"), "city", "distance_km"
    ) == [("Town", 0)]
