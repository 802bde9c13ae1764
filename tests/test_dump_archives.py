"""Tests for reading dumps across directories, naming schemes and compression codecs. All comments are synthetic."""

import bz2
import gzip
import json
import zlib
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyworks.jobs import reports
from tallyworks.operators.audits import audit_dump_files
from tallyworks.sources import text_files
from tallyworks.sources.dumps import DumpFiles, parse_comments
from tallyworks.sources.tables import read_table
from tallyworks.sources.versioned import EmptyResultError
from tests.awkward_tables import epoch
from tests.compare import get_physical_plan, collect_sorted_rows

COMPRESSORS = {".gz": gzip.compress, ".bz2": bz2.compress, ".deflate": zlib.compress}
MARCH = date(2015, 3, 1)


def write_dump(path, month=3, size=3):
    start = epoch(f"2015-{month:02}-01")
    comments = (
        {"created_utc": start + 997 * n, "gilded": n % 3, "subreddit": f"c{n % 7}"}
        for n in range(size)
    )
    text = (
        "".join(f"{json.dumps(comment)}\n" for comment in comments) + "not a comment\n"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(COMPRESSORS.get(path.suffix, bytes)(text.encode()))


def collect_monthly_totals(series_df):
    return collect_sorted_rows(
        series_df.filter("series = 'hourly'").groupBy(F.month("period")).sum("n")
    )


@pytest.mark.parametrize("suffix", COMPRESSORS)
def test_compressed_and_uncompressed_dumps_produce_same_reports(
    spark, tmp_path, suffix
):
    results = []
    for subdir, name in (
        ("plain", "comments_2015-03.json"),
        ("packed", f"comments_2015-03.json{suffix}"),
    ):
        write_dump(tmp_path / subdir / name, size=500)
        dumps = DumpFiles(spark, f"{tmp_path}/{subdir}", "*.json")
        series_df = reports.build_activity_report(
            dumps, f"{tmp_path}/out-{subdir}", MARCH
        )
        results.append(
            [
                collect_sorted_rows(df)
                for df in (series_df, dumps.lines(), audit_dump_files(dumps.lines()))
            ]
        )
    assert results[0] == results[1] and all(results[0])


def test_single_gzip_file_is_repartitioned_before_parsing(spark, tmp_path):
    write_dump(tmp_path / "odd name+%41 [1]" / "march.json.gz", size=2000)
    comments_df = parse_comments(
        DumpFiles(spark, str(tmp_path)).lines(), ["gilded"]
    ).filter("gilded = 1")
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in comments_df.select(F.spark_partition_id()).collect()
    )
    assert (
        len(partition_sizes) >= 8
        and max(partition_sizes.values()) < partition_sizes.total() / 4
    )
    post_shuffle_plan, pre_shuffle_plan = get_physical_plan(comments_df).split(
        "Exchange RoundRobinPartitioning"
    )
    assert "from_json" in post_shuffle_plan and "from_json" not in pre_shuffle_plan


def test_only_oversized_unsplittable_files_are_shuffled(spark, tmp_path):
    for i in range(100):
        write_dump(tmp_path / "even" / f"{i}.gz", size=20)
    assert "Exchange" not in get_physical_plan(
        DumpFiles(spark, f"{tmp_path}/even").lines()
    )
    for name in ("large.gz", "splittable.bz2", "plain"):
        write_dump(tmp_path / name, size=20_000 if name == "large.gz" else 2000)
    (oversized_path,) = text_files.find_oversized_files(
        spark, text_files.glob_files(spark, [str(tmp_path)])
    )
    assert oversized_path.endswith("/large.gz")
    assert (
        DumpFiles(spark, str(tmp_path)).lines().count() == 100 * 21 + 20_001 + 2 * 2001
    )


def test_reread_stages_decompressed_lines(spark, tmp_path):
    write_dump(tmp_path / "march.gz", size=100)
    dumps = DumpFiles(spark, str(tmp_path))
    staged_df = dumps.lines(reread=True)
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(dumps.lines())
    assert not any(path.endswith(".gz") for path in staged_df.inputFiles())


def test_globs_span_directories_and_deduplicate_files(spark, tmp_path):
    included = [
        "dumps/2015/comments_a.json",
        "dumps/2016/comments_a.json",
        "dumps/2016/comments_b.json.gz",
    ]
    excluded = [
        "dumps/2016/comments_a.json.bak",
        "dumps/comments_c.json",
        "backup/2015/comments_a.json",
    ]
    for name in [
        *included,
        *excluded,
        "more/deep/down/late",
        "more/_SUCCESS",
        "more/.late.tmp",
    ]:
        write_dump(tmp_path / name, size=1)
    patterns = [
        f"{tmp_path}/{path}"
        for path in ("dumps/*/comments_*.{json,json.gz}", "dumps/2015", "more")
    ]
    lines_df = DumpFiles(spark, patterns).lines()
    assert collect_sorted_rows(lines_df.groupBy("file_name").count()) == [
        ("comments_a.json", 4),
        ("comments_b.json", 2),
        ("late", 2),
    ]
    with pytest.raises(AnalysisException, match="mistyped"):
        DumpFiles(spark, [*patterns, f"{tmp_path}/mistyped/*"]).lines()


def test_rejects_dump_with_compressed_duplicate(spark, tmp_path):
    write_dump(tmp_path / "march.json")
    write_dump(tmp_path / "march.json.gz")
    with pytest.raises(ValueError, match="count twice"):
        DumpFiles(spark, str(tmp_path)).lines()
    assert DumpFiles(spark, str(tmp_path), "*.gz").lines().count() == 4


def test_supports_custom_naming_and_preserves_output_when_dump_is_missing(
    spark, tmp_path
):
    write_dump(tmp_path / "dumps" / "03.2015-posts.gz")
    write_dump(tmp_path / "dumps" / "3.2015-posts")
    dumps = DumpFiles(spark, f"{tmp_path}/dumps")
    output_dir = f"{tmp_path}/out"
    with pytest.warns(UserWarning, match="3.2015-posts"):
        published_rows = collect_sorted_rows(
            reports.build_activity_report(dumps, output_dir, naming="%m.%Y-posts")
        )
    for month, naming in (
        (MARCH, "other_%Y-%m"),
        (None, "other_%Y-%m"),
        (date(2015, 4, 1), "%m.%Y-posts"),
    ):
        with pytest.raises(FileNotFoundError):
            reports.build_activity_report(dumps, output_dir, month, naming)
    assert (
        collect_sorted_rows(read_table(spark, output_dir, "activity")) == published_rows
    )
    assert collect_monthly_totals(
        read_table(spark, output_dir, "activity").filter("subset = 'all'")
    ) == [(3, 3)]


def test_archive_groups_by_event_month_and_overwrites_only_selected_month(
    spark, tmp_path
):
    def archive_and_collect_totals(month=None):
        dumps = DumpFiles(spark, f"{tmp_path}/in/*/*")
        return collect_monthly_totals(
            reports.archive_activity(dumps, f"{tmp_path}/out", month)
        )

    write_dump(tmp_path / "in" / "a" / "first", 2)
    write_dump(tmp_path / "in" / "b" / "comments_2015-02.json.gz", 3)
    assert archive_and_collect_totals() == [(2, 3), (3, 3)]
    write_dump(tmp_path / "in" / "c" / "late.bz2", 2, size=10)
    write_dump(tmp_path / "in" / "c" / "into april", 3, size=2700)
    assert archive_and_collect_totals(date(2015, 3, 15)) == [(2, 3), (3, 3 + 2687)]
    with pytest.raises(EmptyResultError):
        archive_and_collect_totals(date(2015, 5, 1))
    assert collect_monthly_totals(
        read_table(spark, f"{tmp_path}/out", "monthly_activity")
    ) == [(2, 3), (3, 3 + 2687)]
