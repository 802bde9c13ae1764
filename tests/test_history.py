import pytest

from tallyworks.operators.history import build_change_history
from tallyworks.plans import ingest_sql, inputs
from tests.compare import assert_matches_sql, collect_sorted_rows

FETCH_SCHEMA = "id string, retrieved_on long, author string, body string, gilded long, score long, ups long"


@pytest.mark.parametrize("piece", [1000, 2], ids=["in_one_task", "across_tasks"])
def test_change_history_returns_expected_versions(spark, as_if_large, piece):
    # Synthetic comment. The two spellings of café differ only in Unicode normalization form.
    original = ("ann", "café", None, 1)
    decomposed = ("ann", "café", 0, 1)
    states = [
        (10, original),
        (10, original),
        (20, original),
        (30, decomposed),
        (40, original),
        (50, original),
        (60, original),
    ]
    fetches = [
        ("a", retrieved_on, *state, retrieved_on)
        for retrieved_on, state in reversed(states)
    ] + [("b", 5, None, None, None, None, None)]
    assert collect_sorted_rows(
        build_change_history(spark.createDataFrame(fetches, FETCH_SCHEMA), piece)
    ) == [
        ("a", 1, 10, 30, 2, *original, None),
        ("a", 2, 30, 40, 1, *decomposed, "body,gilded"),
        ("a", 3, 40, None, 3, *original, "body,gilded"),
        ("b", 1, 5, None, 1, None, None, None, None, None),
    ]


def test_change_history_matches_sql_when_comments_span_tasks(
    spark, awkward_dir, as_if_large
):
    history_df = build_change_history(inputs.comments(spark, awkward_dir), piece=1)
    assert_matches_sql(history_df, awkward_dir, ingest_sql.CHANGE_HISTORY)
