"""DuckDB SQL for the intermediate steps of reading and filtering comments."""

from tallyworks.plans.inputs_sql import (
    RAW_COMMENTS_CTE,
    IN_STUDY_MONTH,
    COMMENT_LOG_CTE,
    ON_STUDY_DAYS,
)

_ANALYSIS_COLUMNS = "id, subreddit, created_utc, gilded, body"


def _build_per_fetch_query(columns: str) -> str:
    return f"WITH {COMMENT_LOG_CTE} SELECT id, retrieved_on, {columns} FROM comments"


def _build_filter_query(condition: str) -> str:
    return f"WITH {COMMENT_LOG_CTE} SELECT {_ANALYSIS_COLUMNS} FROM comments WHERE {condition}"


DUMP_LINES = "SELECT file_name, replace(coalesce(raw_line, ''), chr(10), chr(13)) AS raw_line FROM comment_lines"

MARCH_DUMP = f"""
WITH {RAW_COMMENTS_CTE} SELECT {_ANALYSIS_COLUMNS} FROM lines WHERE fault IS NULL AND file_name = 'comments_2015-03.json'
"""

MATCHING_DUMPS = f"""
WITH {RAW_COMMENTS_CTE} SELECT file_name, {_ANALYSIS_COLUMNS} FROM lines WHERE fault IS NULL AND file_name GLOB 'comments_*.json'
"""

LINE_FIELDS = f"WITH {RAW_COMMENTS_CTE} SELECT line_id, created_utc, body FROM lines"
TABLE_SHAPE = "SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE comment_log)) AS n_columns FROM comment_log"
CHART_INPUT = "SELECT subreddit, created_utc FROM comment_log"

GILDED_COMMENTS = _build_filter_query("gilded = 1")
STUDY_MONTH_COMMENTS = _build_filter_query(IN_STUDY_MONTH)
STUDY_DAY_COMMENTS = _build_filter_query(ON_STUDY_DAYS)

EPOCHS = _build_per_fetch_query("created_utc, epoch")
CHART_KEYS = _build_per_fetch_query("period, community")
FORMATTED_TIMESTAMPS = _build_per_fetch_query(
    "strftime(created_at, '%Y-%m-%d %H:%M:%S') AS time_text"
)
TIMESTAMPS = _build_per_fetch_query("created_at")
DATES = _build_per_fetch_query("comment_date")
DATE_PARTS = _build_per_fetch_query(
    "month(created_at) AS month_no, day(created_at) AS day_no, hour_no"
)
WEEKDAYS = _build_per_fetch_query("dayname(created_at) AS weekday")
