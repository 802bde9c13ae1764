"""Comment analysis tests on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from tallyworks.operators import activity, charts, sql_views, words
from tallyworks.operators.comments import is_gilded
from tallyworks.plans import inputs
from tests.awkward_tables import epoch
from tests.compare import collect_sorted_rows

FEBRUARY = date(2015, 2, 1)
MARCH = date(2015, 3, 1)


@pytest.fixture
def three_months(spark):
    subreddits_by_month = {
        "01": "aaaaabbbbcccdd",
        "02": "bbbBBBeeeeeccccaaa",
        "03": "dddaabb",
    }
    rows = [
        (name, str(epoch(f"2015-{month}-10")))
        for month, names in subreddits_by_month.items()
        for name in names
    ]
    return spark.createDataFrame(rows, "subreddit string, created_utc string")


def test_monthly_chart_rank_changes(three_months):
    assert collect_sorted_rows(charts.monthly_chart(three_months)) == [
        (FEBRUARY, 1, "b", 6, "UP", 1),
        (FEBRUARY, 2, "e", 5, "NEW", 2),
        (FEBRUARY, 3, "c", 4, "TIE", 0),
        (FEBRUARY, 4, "a", 3, "DOWN", -3),
        (MARCH, 1, "d", 3, "NEW", 1),
        (MARCH, 2, "a", 2, "UP", 2),
        (MARCH, 3, "b", 2, "DOWN", -2),
    ]


def test_entry_previously_ranked_outside_top_n_is_not_new(three_months):
    assert (MARCH, 2, "a", 2, "UP", 2) in collect_sorted_rows(
        charts.monthly_chart(three_months, size=3)
    )


def test_include_first_marks_first_month_entries_as_new(three_months):
    chart_df = charts.monthly_chart(three_months, include_first=True)
    assert (
        collect_sorted_rows(chart_df.filter("month(period) = 1"), "status")
        == [("NEW",)] * 4
    )


@pytest.fixture
def around_march(spark):
    awards = [
        ("2015-02-28 23:59:59", 1),
        ("2015-03-02 10:00:00", 0),
        ("2015-03-02 10:00:00", 0),
        ("2015-03-02 10:59:59", 0),
        ("2015-03-09 10:30:00", 1),
        ("2015-03-15 23:00:00", 2),
    ]
    return spark.createDataFrame(
        [(str(epoch(time)), n) for time, n in awards], "created_utc string, gilded long"
    )


def test_hourly_series(around_march):
    expected = [
        (date(2015, 3, 2), 10, 3, 1),
        (date(2015, 3, 9), 10, 1, 2),
        (date(2015, 3, 15), 23, 1, 3),
    ]
    assert (
        collect_sorted_rows(activity.compute_hourly_activity(around_march, MARCH))
        == expected
    )
    assert collect_sorted_rows(
        activity.compute_hourly_activity(around_march.filter(is_gilded()), MARCH)
    ) == [(date(2015, 3, 9), 10, 1, 1)]


def test_month_filter_excludes_timestamps_matching_only_lexicographically(spark):
    comments_df = spark.createDataFrame(
        [("1426", 0), ("142600000", 0)], "created_utc string, gilded long"
    )
    assert activity.compute_hourly_activity(comments_df, MARCH).isEmpty()


def test_time_zone_shifts_month_boundaries(around_march):
    profile_df = activity.compute_weekday_profile(around_march, MARCH, "Asia/Tokyo")
    assert collect_sorted_rows(profile_df, "mark", "n") == [
        ("Monday Hour: 19", 4),
        ("Monday Hour: 8", 1),
        ("Sunday Hour: 8", 1),
    ]


def test_weekday_totals(around_march):
    profile_df = activity.compute_weekday_profile(around_march, MARCH)
    assert collect_sorted_rows(profile_df, "pos", "mark", "n") == [
        (1, "Monday Hour: 10", 4),
        (2, "Sunday Hour: 23", 1),
    ]


def test_word_counts_with_and_without_text_deduplication(spark):
    duplicates_df = spark.createDataFrame(
        [(str(epoch("2015-02-14")), "[deleted]")] * 3, "created_utc string, body string"
    )
    assert collect_sorted_rows(
        words.count_all_words(duplicates_df), "word", "n", "n_in_distinct"
    ) == [("deleted", 3, 1)]
    for count_copies, expected_count in ((False, 1), (True, 3)):
        counts_df = words.count_daily_words(
            duplicates_df,
            spark.sql("SELECT 'about' AS word"),
            count_copies=count_copies,
        )
        assert collect_sorted_rows(counts_df, "word", "n") == [
            ("deleted", expected_count)
        ]


def test_query_comments_accepts_custom_sql(around_march):
    result_df = sql_views.query_comments(
        around_march, "SELECT count(*) FROM talk WHERE weekday = 'Monday'", view="talk"
    )
    assert collect_sorted_rows(result_df) == [(4,)]


def test_month_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    activity.compute_hourly_activity(inputs.comments(spark, small_dir), MARCH).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(created_utc,1425168000)" in plan
    assert "ReadSchema: struct<created_utc:string>" in plan
