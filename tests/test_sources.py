import gzip
import json
from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyworks.sources import stop_words, versioned, workspace
from tallyworks.sources.documents import save_documents
from tallyworks.sources.dumps import (
    DumpFiles,
    parse_custom_fields,
    prefilter_lines_by_date,
    parse_lines,
)
from tallyworks.sources.responses import (
    get_geocoded_lookups,
    read_saved_forecasts,
    read_saved_lookups,
)
from tallyworks.sources.tables import read_table, read_table_metrics, write_table
from tallyworks.sources.versioned import EmptyResultError, VersionedTable
from tests.compare import collect_sorted_rows


def create_lines_df(spark, raw_lines):
    return spark.createDataFrame(
        list(enumerate(raw_lines)), "line_id long, raw_line string"
    )


def test_parse_lines_requires_exactly_one_valid_json_object(spark):
    # The malformed lines are synthetic test data.
    expected_faults = {
        ' {"id": "a"}\t': None,
        '{"id": "a", "score": "high", "other": [{"id": 1}]}': None,
        "  ": "blank",
        '{"id": "a",}': "malformed",
        '{"id": "a", "score": NaN}': "malformed",
        '{"id": "a", "score": 01}': "malformed",
        '{"id": "a"} trailing': "malformed",
        '{"id": "a"}]': "malformed",
        '{"id": "a"}],"x":[1': "malformed",
        '{"id": "a"}],"closed":true} junk': "malformed",
        '{"id": "a", "score": "high"},{}]} junk': "malformed",
        '{"id": "a"},{"id": "a"}': "malformed",
        '{"id": "a", "score": "high", "body": "cut': "malformed",
        '{"id": "a", "other": [1,}': "malformed",
        '{"id": "\\q"}': "malformed",
    }
    parsed = parse_lines(create_lines_df(spark, expected_faults), ["id", "score"])
    assert collect_sorted_rows(parsed, "line_id", "fault", "id") == [
        (line_id, fault, None if fault else "a")
        for line_id, fault in enumerate(expected_faults.values())
    ]


def test_edited_accepts_boolean_or_timestamp(spark):
    lines = create_lines_df(
        spark,
        [json.dumps({"edited": value}) for value in (False, True, 1423915200, None)],
    )
    assert collect_sorted_rows(parse_lines(lines, ["edited"]), "line_id", "edited") == [
        (0, False),
        (1, True),
        (2, True),
        (3, None),
    ]


def test_prefilter_drops_other_dates_and_keeps_escaped_timestamps(spark):
    lines = create_lines_df(
        spark,
        ['"1423872000"', '"1423958399"', '"14\\u00323900000"', '"1425000000"', None],
    )
    assert collect_sorted_rows(
        prefilter_lines_by_date(lines, [date(2015, 2, 14)]), "line_id"
    ) == [(0,), (1,), (2,)]


def test_reads_plain_and_compressed_dumps_matching_glob(spark, tmp_path):
    (tmp_path / "comments 1+[a].json").write_text("one\ntwo\n")
    (tmp_path / "comments_2.json.gz").write_bytes(gzip.compress(b"three\n"))
    (tmp_path / "notes.txt").write_text("four\n")
    dumps = DumpFiles(spark, str(tmp_path), "comments*")
    assert collect_sorted_rows(dumps.lines(), "file_name", "raw_line") == [
        ("comments 1+[a].json", "one"),
        ("comments 1+[a].json", "two"),
        ("comments_2.json", "three"),
    ]
    assert collect_sorted_rows(dumps.lines(["comments_2.json"]), "raw_line") == [
        ("three",)
    ]
    assert dumps.lines(["absent.json"]).isEmpty()


def test_reads_multiline_json_documents(spark, tmp_path):
    document = {"coord": {"lon": 11.5, "lat": 48}, "latitude": 48, "longitude": 11.5}
    (tmp_path / "Old Town,XX.json").write_text(json.dumps(document, indent=2))
    lookups = get_geocoded_lookups(read_saved_lookups(spark, str(tmp_path)))
    assert collect_sorted_rows(lookups, "city", "latitude", "longitude") == [
        ("Old Town,XX", 48.0, 11.5)
    ]
    assert collect_sorted_rows(
        read_saved_forecasts(spark, str(tmp_path)), "latitude", "longitude"
    ) == [(48.0, 11.5)]


def test_write_table_overwrites_data_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "keep.txt").write_text("not ours")
    write_table(spark.range(3), str(tmp_path), "numbers")
    write_table(spark.range(5, 7), str(tmp_path), "numbers")
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "numbers")) == [
        (5,),
        (6,),
    ]
    assert (tmp_path / "numbers" / "keep.txt").exists()


def test_write_collects_metrics_without_extra_spark_job(spark, tmp_path):
    def count_jobs(action):
        job_group = uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "counted")
        action()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    metrics = {"greatest": F.max("id"), "n_odd": F.count_if(F.col("id") % 2 == 1)}
    assert (
        count_jobs(
            lambda: write_table(
                spark.range(9), str(tmp_path), "numbers", metrics=metrics
            )
        )
        == 1
    )
    assert read_table_metrics(spark, str(tmp_path), "numbers") == {
        "n_rows": 9,
        "greatest": 8,
        "n_odd": 4,
    }
    table = VersionedTable(spark, f"{tmp_path}/numbers")
    assert count_jobs(lambda: table.upsert(spark.range(3), ["id"], ["id"])) == 1
    assert table.metrics == {"n_rows": 3}
    write_table(
        spark.range(0).withColumn("day", F.current_date()),
        str(tmp_path),
        "numbers",
        "day",
        metrics,
    )
    assert read_table_metrics(spark, str(tmp_path), "numbers") == {
        "n_rows": 0,
        "greatest": None,
        "n_odd": 0,
    }


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), F.col("id") % 2)
        table.replace(spark.range(4), source="first")
        return table

    def test_partition_overwrite_does_not_affect_other_partitions_or_existing_readers(
        self, spark, table
    ):
        snapshot = table.read()
        even_folders = table.folders(["0"])
        table.replace(spark.range(7, 8), ["1"])
        assert collect_sorted_rows(table.read()) == [(0,), (2,), (7,)]
        assert table.folders(["0"]) == even_folders
        assert snapshot.count() == 4

    def test_failed_write_preserves_last_version(self, spark, table):
        with pytest.raises(SparkRuntimeException):
            table.replace(
                spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()),
                source="second",
            )
        reopened = VersionedTable(spark, table.path)
        assert (reopened.read().count(), reopened.notes) == (4, {"source": "first"})

    def test_rejects_concurrent_writer(self, spark, table):
        stale_table = VersionedTable(spark, table.path)
        table.append(spark.range(1))
        with pytest.raises(FileExistsError):
            stale_table.replace(spark.range(1))

    def test_compacts_fragmented_partitions(self, spark, table, monkeypatch):
        monkeypatch.setattr(versioned, "MAX_FOLDERS_PER_PART", 2)
        table.append(spark.range(4, 6))
        table.append(spark.range(6, 8))
        assert collect_sorted_rows(table.read()) == [(row_id,) for row_id in range(8)]
        assert (len(table.folders()), len(table.superseded_folders())) == (2, 2)

    def test_empty_write_is_not_committed_when_rows_are_required(self, spark, table):
        with pytest.raises(EmptyResultError):
            table.replace(
                spark.range(4).filter("id > rand() + 9"), ["1"], needs_rows=True
            )
        assert (VersionedTable(spark, table.path).version, table.read().count()) == (
            1,
            4,
        )

    def test_partition_read_excludes_rows_superseded_in_other_partitions(
        self, spark, tmp_path
    ):
        table = VersionedTable(spark, str(tmp_path), F.col("day"))
        for rows in (
            [("a", 1, 1), (None, 1, 1), ("c", 1, 1), ("d", 1, 1)],
            [("a", 2, 2), (None, 2, 2), ("c", 0, 2)],
        ):
            table.upsert(
                spark.createDataFrame(rows, "key string, age int, day int"),
                ["key"],
                ["age"],
            )
        assert [collect_sorted_rows(table.read([day]), "key") for day in "12"] == [
            [("c",), ("d",)],
            [(None,), ("a",)],
        ]

    def test_reading_unwritten_table_requires_schema(self, spark, tmp_path):
        assert VersionedTable(spark, str(tmp_path), schema="id long").read().isEmpty()
        with pytest.raises(FileNotFoundError):
            VersionedTable(spark, str(tmp_path)).read()


def test_materialized_tables_stay_in_checkpoint_dir_until_scope_exit(spark):
    outer_scope_df = workspace.materialize(spark.range(1))
    with workspace.scratch_scope(spark):
        scratch_file = Path(
            workspace.materialize(spark.range(1)).inputFiles()[0].removeprefix("file:")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists()
    assert outer_scope_df.count() == 1


def test_default_stop_words_include_common_words(spark):
    assert {("about",), ("probably",)} <= set(
        collect_sorted_rows(stop_words.default_stop_words(spark))
    )


def test_parse_custom_fields_enforces_schema_types(spark):
    lines = [
        '{"id": "s\\u0031\\"", "n": 7, "heat": 2, "on": true,'
        ' "media": {"kind": "gif", "kind": "gif", "tags": ["a", 1]}}',
        '{"id": 12, "n": 7.0, "heat": "2", "media": {"kind": 5, "tags": []}, "on": "true"}',
        '{"ID": "a", "n": 9223372036854775808, "heat": 1e2, "media": "{\\"kind\\": \\"gif\\"}", "n": 1e2}',
        "{}",
        "[]",
    ]
    schema = "id string, n long, heat double, media struct<kind: string, tags: array<string>>, on boolean"
    assert collect_sorted_rows(
        parse_custom_fields(create_lines_df(spark, lines), schema)
    ) == [
        (0, ('s1"', 7, 2.0, ("gif", ["a", None]), True)),
        (1, (None, None, None, (None, []), None)),
        (2, (None, None, 100.0, None, None)),
        (3, (None,) * 5),
    ]


def test_parse_custom_fields_without_schema_returns_all_fields(spark):
    lines = create_lines_df(
        spark,
        [
            '{"id": "sa", "new": {"z": ["s\\"s", 1], "a": null}, "n": 1, "n": 1, "": null}'
        ],
    )
    assert parse_custom_fields(lines).first().fields == {
        "id": "sa",
        "new": '{"z":["s\\"s",1],"a":null}',
        "n": "1",
        "": None,
    }


def test_responses_round_trip_through_multi_document_files(
    spark, awkward_dir, tmp_path
):
    responses = read_table(spark, awkward_dir, "forecast_responses")
    save_documents(responses, f"{tmp_path}/all")
    assert len(list(tmp_path.glob("all/part-*"))) < responses.count() / 2
    assert collect_sorted_rows(
        read_saved_forecasts(spark, f"{tmp_path}/all"), *responses.columns
    ) == collect_sorted_rows(responses)
    save_documents(responses.limit(0), f"{tmp_path}/none")
    assert read_saved_forecasts(spark, f"{tmp_path}/none").isEmpty()
