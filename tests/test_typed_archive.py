"""Compare incremental loads of a typed table with a full load. All input lines are synthetic."""

import json

import pytest

from tallyworks import cli
from tallyworks.jobs import exploration
from tallyworks.jobs.typed_archive import TypedArchive
from tallyworks.sources.dumps import DumpFiles
from tests.compare import collect_sorted_rows
from tests.stops import Stopped, stop_before_publishing


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes a new dump (always with the same file name) and returns all dumps so far."""

    def write_dump(*lines):
        folder = tmp_path / "dumps" / str(len(list(tmp_path.glob("dumps/*"))))
        folder.mkdir(parents=True)
        (folder / "dump.json").write_text("\n".join(lines))
        return DumpFiles(spark, f"{tmp_path}/dumps")

    return write_dump


@pytest.fixture
def archive(spark, tmp_path):
    return TypedArchive(spark, f"{tmp_path}/archive")


def assert_matches_full_load(archive, dumps, output_dir):
    def collect_sorted_json(df):
        return sorted(json.dumps(row.asDict(recursive=True)) for row in df.collect())

    full_load = exploration.load_typed(dumps, f"{output_dir}/whole")
    assert archive.comments().dtypes == full_load.comments.dtypes
    assert collect_sorted_json(archive.comments()) == collect_sorted_json(
        full_load.comments
    )
    assert collect_sorted_rows(archive.fields()) == collect_sorted_rows(
        full_load.fields
    )


def test_new_fields_do_not_rewrite_existing_files(archive, deliver, tmp_path):
    assert (
        archive.add(
            deliver(
                '{"id": "a", "media": {"width": 1}, "tags": [{"x": 1}], "note": "text"}',
                "cut {",
            )
        )
        == 1
    )
    initial_files = set(archive.comments().inputFiles())
    dumps = deliver(
        '{"id": "b", "media": {"kind": "clip"}, "tags": [{"y": true}], "note": 1.50, "part": 7}'
    )
    assert archive.add(dumps) == 2 and archive.add(dumps) is None
    assert initial_files < set(archive.comments().inputFiles())
    assert_matches_full_load(archive, dumps, tmp_path)


def test_type_change_reloads_only_batches_since_field_was_added(
    archive, deliver, tmp_path
):
    archive.add(deliver('{"id": "a"}'))
    initial_files = set(archive.comments().inputFiles())
    archive.add(
        deliver('{"ups": 3, "edited": false, "flair": null, "media": {"width": 1.0}}')
    )
    dumps = deliver(
        '{"ups": 0.5, "edited": 1423915200.0, "flair": [2], "media": "none"}'
    )
    archive.add(dumps)
    assert initial_files < set(archive.comments().inputFiles())
    assert_matches_full_load(archive, dumps, tmp_path)
    assert collect_sorted_rows(
        archive.changes().filter("delivery = 3").drop("delivery")
    ) == [
        ("/edited", "boolean", "mixed"),
        ("/flair", "unknown", "array"),
        ("/flair/*", None, "bigint"),
        ("/media", "struct", "mixed"),
        ("/ups", "bigint", "double"),
    ]


def test_interrupted_load_with_column_renames_is_atomic_and_retryable(
    archive, deliver, tmp_path
):
    archive.add(deliver('{"a": 1, "A": 2}'))
    dumps = deliver('{"A_2": 3}')
    with stop_before_publishing("typed_comments"), pytest.raises(Stopped):
        archive.add(dumps)
    assert (
        archive.comments().count(),
        archive.fields().count(),
        archive.changes().count(),
    ) == (1, 2, 2)
    assert archive.add(dumps) == 2
    assert_matches_full_load(archive, dumps, tmp_path)


def test_load_is_deferred_until_schema_has_a_column(spark, archive, deliver, tmp_path):
    assert archive.add(deliver("{}", "[]", "")) is None
    assert archive.changes().isEmpty()
    deliver('{"id": "a"}')
    cli.main(
        [
            "add-typed",
            "--dumps",
            f"{tmp_path}/dumps",
            "--output",
            f"{tmp_path}/archive",
        ],
        spark,
    )
    assert collect_sorted_rows(archive.comments()) == [(None,), ("a",)]


def test_incremental_load_rejects_table_created_by_full_load(
    archive, deliver, tmp_path
):
    dumps = deliver('{"id": "a"}')
    exploration.load_typed(dumps, f"{tmp_path}/archive")
    with pytest.raises(ValueError, match="does not know its files"):
        archive.add(dumps)
