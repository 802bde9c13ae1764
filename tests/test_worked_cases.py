"""Small test cases with hand-computed results, each covering a tie or boundary condition. All rows are synthetic."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from tallyworks.plans import activity, charts, forecasts, ingest, matrices, words
from tallyworks.sources import schemas
from tests.awkward_tables import (
    LINE_FIELDS,
    LOOKUP_FIELDS,
    RESPONSE_FIELDS,
    epoch,
    write_rows,
)

TABLE_FIELDS = {
    "comment_log": schemas.COMMENT_FIELDS,
    "comment_lines": LINE_FIELDS,
    "stop_words": {"word": schemas.STRING},
    "matrix_shapes": schemas.MATRIX_SHAPE_FIELDS,
    "sparse_entries": schemas.SPARSE_ENTRY_FIELDS,
    "dense_rows": schemas.DENSE_ROW_FIELDS,
    "geocode_responses": LOOKUP_FIELDS,
    "forecast_responses": RESPONSE_FIELDS,
}
JAN, FEB, MAR, APR = (date(2015, month, 1) for month in (1, 2, 3, 4))
MIDNIGHT, HOUR = epoch("2015-12-07"), 3600
LOCATION = (48.0, 11.5)

CASES = {}


def register_case(query, tables, expected):
    CASES[query] = tables, expected


def comment(moment, subreddit="a", **fields):
    return {
        "created_utc": str(epoch(f"2015-{moment}")),
        "subreddit": subreddit,
        **fields,
    }


def build_comment_log_tables(*comments):
    rows = [
        {"id": f"c{i}", "retrieved_on": 1, **fields}
        for i, fields in enumerate(comments)
    ]
    return {"comment_log": rows, "stop_words": [("about",)]}


def build_dump_tables(*lines):
    return {
        "comment_lines": [
            (line_id, "comments_2015-03.json", line)
            for line_id, line in enumerate(lines)
        ]
    }


def at(offset_seconds):
    return datetime.fromtimestamp(MIDNIGHT + offset_seconds, UTC)


def build_hourly_record(offset_seconds, **metrics):
    return {"time": MIDNIGHT + offset_seconds, **metrics}


def build_weather_tables(*responses, lookups=(0,)):
    """Build weather tables for one city. Each response is (fetch offset in seconds, hourly records or raw payload)."""
    geocode_payload = json.dumps({"coord": {"lat": LOCATION[0], "lon": LOCATION[1]}})
    payloads = (
        data if isinstance(data, str) else json.dumps({"hourly": {"data": data}})
        for _, data in responses
    )
    return {
        "geocode_responses": [
            (i, "Town", at(offset), geocode_payload) for i, offset in enumerate(lookups)
        ],
        "forecast_responses": [
            (i, *LOCATION, at(responses[i][0]), payload)
            for i, payload in enumerate(payloads)
        ],
    }


def build_forecast_tables(*records):
    return build_weather_tables((0, list(records)))


def build_sparse_matrix_tables(shape, *entries):
    rows = [(1, pos, *entry) for pos, entry in enumerate(entries)]
    return {
        "matrix_shapes": [(1, "sparse", *shape)],
        "sparse_entries": rows,
        "dense_rows": [],
    }


# c24 loses the tie-break for the last chart position to the new entry a, and c00 has no comments in February.
register_case(
    charts.chart_dropouts,
    build_comment_log_tables(
        *(comment("01-31 23:59:59", f"c{i:02}") for i in range(25)),
        *(
            comment("02-01", name)
            for name in ("a", "b", *(f"c{i:02}" for i in range(1, 25)))
        ),
    ),
    [(FEB, "c00", 1, 1, None, 0), (FEB, "c24", 25, 1, 26, 1)],
)
register_case(
    charts.chart_history,
    build_comment_log_tables(
        comment("01-01", "a"),
        *(comment(day, "B") for day in ("01-01", "02-01", "04-01")),
    ),
    [("a", 1, JAN, JAN, 1, JAN, 1), ("b", 3, JAN, APR, 1, FEB, 2)],
)
register_case(
    charts.rolling_week_chart,
    build_comment_log_tables(
        comment("03-01", "b"), comment("03-07 23:59:59", "a"), comment("03-08", "a")
    ),
    [
        (MAR, 1, "b", 1),
        (date(2015, 3, 7), 1, "a", 1),
        (date(2015, 3, 7), 2, "b", 1),
        (date(2015, 3, 8), 1, "a", 2),
    ],
)
# In New York, April begins at 04:00 UTC because of daylight saving time.
register_case(
    charts.monthly_chart_local_zone,
    build_dump_tables(
        *map(
            json.dumps,
            [
                comment("04-01 03:59:59", "b"),
                comment("04-01 04:00", "b"),
                comment("04-01 04:00", "a"),
            ],
        )
    ),
    [(APR, 1, "a", 1, "NEW", 1), (APR, 2, "b", 1, "DOWN", -1)],
)
register_case(
    charts.community_trends,
    build_comment_log_tables(
        comment("01-01", "a"), comment("03-01", "a"), comment("03-01", "b")
    ),
    [("a", 2, 2, -0.25, -1 / 3), ("b", 1, 1, 0.25, 1.0)],
)
# 1 March 2015 was a Sunday.
register_case(
    charts.community_peak_hours,
    build_comment_log_tables(
        *map(
            comment, ("03-01 23:59:59", "03-02 05:00", "03-02 09:00", "03-06 23:59:59")
        )
    ),
    [("a", 4, 1, 5, 1, 0.25)],
)
register_case(
    charts.community_gilding_rates,
    build_comment_log_tables(
        comment("01-01", gilded=1, author="ann"),
        comment("02-01", gilded=2, author="ann"),
        comment("02-01", author="[deleted]"),
    ),
    [
        ("community", "a", None, 3, 1, 1 / 3, 1),
        ("community_month", "a", JAN, 1, 1, 1.0, 1),
        ("community_month", "a", FEB, 2, 0, 0.0, 1),
        ("month", None, JAN, 1, 1, 1.0, 1),
        ("month", None, FEB, 2, 0, 0.0, 1),
        ("total", None, None, 3, 1, 1 / 3, 1),
    ],
)
register_case(
    charts.community_author_retention,
    build_comment_log_tables(
        *(comment(day, author="ann") for day in ("01-01", "02-01", "02-02", "04-01")),
        comment("01-01", author="bob"),
    ),
    [
        ("a", JAN, 2, 2, 0, 0, 0),
        ("a", FEB, 1, 0, 1, 0, 1),
        ("a", MAR, 0, 0, 0, 0, 1),
        ("a", APR, 1, 0, 0, 1, 0),
    ],
)
register_case(
    ingest.thread_summary,
    build_comment_log_tables(
        comment(
            "12-07 00:01:00", link_id="t", parent_id="t1_c0", author="ann", gilded=1
        ),
        comment("12-07 00:00:00", link_id="t", parent_id="t1_c0", author="ann"),
        comment("12-07 00:01:05", link_id="t", parent_id="t1_c0", author="[deleted]"),
        {"link_id": "t", "parent_id": "t1_c0"},
        {"link_id": "u", "parent_id": "t1_c0"},
    ),
    [("t", 4, 1, 1, at(0), at(65), 3, -27.5), ("u", 1, 0, 0, None, None, 0, None)],
)
# The Monday counts are exactly 1.5x and 0.5x their median.
register_case(
    activity.unusual_days,
    build_comment_log_tables(
        *[comment("03-02")] * 3, comment("03-09"), comment("03-10")
    ),
    [
        (date(2015, 3, 2), "Monday", 3, 2.0, 1.5, "USUAL"),
        (date(2015, 3, 3), "Tuesday", 0, 0.5, 0.0, "LOW"),
        *(
            (date(2015, 3, day), f"{date(2015, 3, day):%A}", 0, 0.0, None, "USUAL")
            for day in range(4, 9)
        ),
        (date(2015, 3, 9), "Monday", 1, 2.0, 0.5, "USUAL"),
        (date(2015, 3, 10), "Tuesday", 1, 0.5, 2.0, "HIGH"),
    ],
)
register_case(
    activity.hourly_activity_smoothed,
    build_comment_log_tables(comment("12-07 00:59:59"), comment("12-14 00:00")),
    [
        (at(0), 1, 1.0, None),
        *(
            (at(hour * HOUR), 0, 1 / (hour + 1) if hour < 24 else 0.0, None)
            for hour in range(1, 168)
        ),
        (at(168 * HOUR), 1, 1 / 24, 1),
    ],
)
register_case(
    activity.gilded_profile_comparison,
    build_comment_log_tables(
        comment("03-01 23:59:59", gilded=2),
        comment("03-02", gilded=1),
        comment("03-09"),
        comment("04-06"),
    ),
    [(1, 0, 3, 1, 0.75, 1.0, 4 / 3), (7, 23, 1, 0, 0.25, 0.0, 0.0)],
)
# Exactly five occurrences and a lift of exactly three. The baseline includes the seventh prior day but not the eighth.
register_case(
    words.word_bursts,
    build_comment_log_tables(
        comment("03-01", body="rose " * 9),
        comment("03-02", body="tulip " * 3),
        comment("03-09", body="rose " * 5),
    ),
    [(date(2015, 3, 9), "rose", 5, 0, 3.0)],
)
register_case(
    words.community_keywords,
    build_comment_log_tables(
        *[comment("03-01", "a", body="tulip rose both about")] * 2,
        comment("03-01", "b", body="both"),
    ),
    [
        ("a", 1, "rose", 1, 1, math.log(2)),
        ("a", 2, "tulip", 1, 1, math.log(2)),
        ("a", 3, "both", 1, 2, 0.0),
        ("b", 1, "both", 1, 2, 0.0),
    ],
)
register_case(
    words.frequent_phrases,
    build_comment_log_tables(*[comment("03-01", body="Wild, about a rose. " * 5)] * 2),
    [("wild", "rose", 5, 5 * 9 / 25)],
)
register_case(
    words.day_word_contrast,
    build_comment_log_tables(
        comment("02-14 23:59:59", body="rose rose"),
        comment("02-15", body="late"),
        comment("02-02", body="work"),
    ),
    [
        ("rose", 2, 0, math.log((3 / 4) / (1 / 3))),
        ("work", 0, 1, math.log((1 / 4) / (2 / 3))),
    ],
)
register_case(
    words.day_vocabulary_similarity,
    build_comment_log_tables(
        comment("01-01", body="rose " * 3 + "lily " * 4),
        comment("02-01", body="rose"),
        comment("03-01", body="work"),
    ),
    [(JAN, FEB, 1, 0.6), (JAN, MAR, 0, 0.0), (FEB, MAR, 0, 0.0)],
)
register_case(
    words.word_cooccurrence,
    build_comment_log_tables(
        *(
            {"body": f"rose lily rose {'fern' * (n < 4)} {n}"}
            for n in (0, 0, 1, 2, 3, 4)
        ),
        {"body": "rose"},
    ),
    [("lily", "rose", 5, 5, 6)],
)
register_case(
    forecasts.metric_range,
    build_weather_tables(
        (0, [build_hourly_record(0, temperature=99)]),
        (
            0,
            [
                build_hourly_record(0, temperature=36.5, pressure=1000, windSpeed=4),
                build_hourly_record(1, temperature=27.5, precipProbability=0.25),
            ],
        ),
    ),
    [
        ("Town", "precipitation", 25.0, 25.0, 0.0, 35.0),
        ("Town", "pressure", 1000.0, 1000.0, 990.0, 1010.0),
        ("Town", "temperature", -2.0, 2.0, -2.0, 2.0),
        ("Town", "wind", 4.0, 4.0, 0.0, 14.0),
    ],
)
register_case(
    forecasts.forecast_daily_summary,
    build_forecast_tables(
        build_hourly_record(-1, windSpeed=3),
        build_hourly_record(0, temperature=0),
        build_hourly_record(0, temperature=50, humidity=0.5),
        build_hourly_record(1, humidity=1),
    ),
    [
        ("Town", date(2015, 12, 6), 1, None, None, None, None, 3.0),
        ("Town", date(2015, 12, 7), 2, 10, 10, None, 75.0, None),
    ],
)
# The rainy record at 00:30 forms a separate spell and does not split the spell formed by the adjacent records.
register_case(
    forecasts.forecast_rain_spells,
    build_forecast_tables(
        *(
            build_hourly_record(n * 1800, precipProbability=p)
            for n, p in ((0, 0.5), (1, 1), (2, 0.75), (4, 0.49), (6, 1))
        )
    ),
    [
        (*LOCATION, at(0), at(7200), 2, 75.0),
        (*LOCATION, at(1800), at(5400), 1, 100.0),
        (*LOCATION, at(10800), at(14400), 1, 100.0),
    ],
)
register_case(
    forecasts.hourly_forecast,
    build_forecast_tables(
        *(
            {"time": time}
            for time in (float(MIDNIGHT), MIDNIGHT * 10**6, MIDNIGHT + 0.5, "noon")
        )
    ),
    [
        (0, pos, *LOCATION, at(0) if pos == 1 else None, *[None] * 7)
        for pos in (1, 2, 3, 4)
    ],
)
register_case(
    forecasts.forecast_all_fields,
    build_forecast_tables(
        '{"a": 1}',
        {"time": -1, "uv": {"max": [1, "s"]}, "icon": "x"},
        build_hourly_record(0.0, temperature=36.5, humidity="1", Time=None),
    ),
    [
        (0, 2, "uv", None, None, '{"max":[1,"s"]}'),
        (0, 3, "Time", at(0), None, None),
        (0, 3, "humidity", at(0), None, "1"),
        (0, 3, "temperature", at(0), 2.0, None),
    ],
)
# The last two responses share a fetch time: the higher id is the final forecast, and the other is not compared with it.
register_case(
    forecasts.forecast_revision_drift,
    build_weather_tables(
        *(
            (offset, [build_hourly_record(HOUR, temperature=temp_f)])
            for offset, temp_f in ((-1, 59), (0, 32), (1, 59), (9, 0), (9, 50))
        )
    ),
    [(1, 2, 2.5, 7.5, 10.0), (2, 1, -5.0, 5.0, 5.0)],
)
register_case(
    forecasts.forecast_as_of_lookup,
    build_weather_tables(
        (0, [build_hourly_record(HOUR)]),
        (0, [build_hourly_record(0)]),
        (5, []),
        lookups=(0, HOUR - 0.5, HOUR),
    ),
    [
        (0, "Town", None, None, False),
        (1, "Town", 1, HOUR - 1, True),
        (2, "Town", 1, HOUR, False),
    ],
)
register_case(
    forecasts.forecast_response_audit,
    build_weather_tables(
        (0, '{"hourly": '),
        (0, '{"hourly": {"data": {}}}'),
        (0, []),
        (
            0,
            [
                build_hourly_record(3 * HOUR),
                build_hourly_record(HOUR - 1),
                build_hourly_record(HOUR - 1),
                {},
            ],
        ),
    ),
    [
        (0, "malformed", *[0] * 5),
        (1, "no_hourly", *[0] * 5),
        (2, "empty", *[0] * 5),
        (3, "ok", 4, 1, 1, 2, 4),
    ],
)
register_case(
    matrices.matrix_norms,
    build_sparse_matrix_tables((2, 2), (1, 1, -1.0), (1, 2, 2.0), (2, 2, -2.0)),
    [(1, 3, 0.75, 3.0, 3.0, 4.0, -3.0)],
)
# Node 1 links to node 2, a dangling node, so each iteration updates node 1's rank x to 0.5 - 0.425x.
FIRST_NODE_PAGERANK = 0.5 / 1.425 + (0.5 - 0.5 / 1.425) * 0.425**10
register_case(
    matrices.matrix_pagerank,
    build_sparse_matrix_tables((3, 3), (1, 2, -7.0)),
    [(1, 1, FIRST_NODE_PAGERANK), (1, 2, 1 - FIRST_NODE_PAGERANK)],
)
# For a square matrix, the Gram matrix is computed over columns (A^T A). Here the off-diagonal entries cancel to zero.
register_case(
    matrices.matrix_gram,
    build_sparse_matrix_tables(
        (2, 2), (1, 1, 1.0), (1, 2, 2.0), (2, 1, 1.0), (2, 2, -2.0)
    ),
    [(1, 1, 1, 2.0), (1, 2, 2, 8.0)],
)
register_case(
    ingest.dump_file_audit,
    build_dump_tables(
        *(None, "  "),
        *("\t", '{"created_utc":"1425168000"}],"x":[1'),
        "{}",
        '{"created_utc":1425167999}',
        *['{"created_utc":1425168000}'] * 2,
    ),
    [("comments_2015-03.json", 8, 2, 2, 1, 1, 2, 1, 36)],
)
register_case(
    ingest.json_schema_profile,
    build_dump_tables(
        "[]", '{"a": "1", "A": null}', '{"\\u0061": 1, "b": {"a": true}}', '{"a": 2.5}'
    ),
    [
        ("A", "null", 1, 1, 1),
        ("a", "number", 2, 1, 2),
        ("a", "string", 1, 1, 1),
        ("b", "object", 1, 1, 2),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected case. Cases run concurrently because Spark is mostly idle on such small data."""
    selected_queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {}
        for query in selected_queries:
            folder = tmp_path_factory.mktemp("case")
            for name, rows in CASES[query][0].items():
                write_rows(folder / f"{name}.parquet", rows, TABLE_FIELDS[name])
            futures[query] = pool.submit(
                lambda run_query=query, folder=folder: run_query(
                    spark, str(folder)
                ).toArrow()
            )
        yield futures


@pytest.mark.parametrize("query", CASES)
def test_query_matches_hand_computed_result(results, query):
    table = results[query].result()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    actual = [tuple(row.values()) for row in table.to_pylist()]
    assert actual == [
        tuple(
            pytest.approx(value, abs=1e-12) if isinstance(value, float) else value
            for value in row
        )
        for row in CASES[query][1]
    ]
