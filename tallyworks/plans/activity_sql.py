"""DuckDB reference SQL for the activity queries."""

from tallyworks.plans.inputs_sql import (
    RAW_COMMENTS_CTE,
    IN_STUDY_MONTH,
    COMMENT_LOG_CTE,
    MONTHLY_RANKING_CTE,
    ON_STUDY_DAYS,
    word_counts,
)

_COUNT_AGGREGATES = "count(*) AS n, count(*) FILTER (is_gilded) AS n_gilded"


def _build_hourly_query(condition: str, comments_cte: str = COMMENT_LOG_CTE) -> str:
    return f"""
    WITH {comments_cte}
    SELECT comment_date, hour_no, count(*) AS n, row_number() OVER (ORDER BY comment_date, hour_no) AS pos
    FROM timed WHERE {condition} GROUP BY comment_date, hour_no
    """


def _build_weekday_query(condition: str) -> str:
    return f"""
    WITH {COMMENT_LOG_CTE}
    SELECT weekday_no, hour_no, dayname(created_at) AS weekday, count(*) AS n, weekday || ' Hour: ' || hour_no AS mark,
        row_number() OVER (ORDER BY weekday_no, hour_no) AS pos
    FROM timed WHERE {condition} GROUP BY weekday_no, hour_no, weekday
    """


HOURLY_ACTIVITY = _build_hourly_query(IN_STUDY_MONTH)
RAW_HOURLY_ACTIVITY = _build_hourly_query(
    f"{IN_STUDY_MONTH} AND id IS NOT NULL", RAW_COMMENTS_CTE
)
GILDED_HOURLY_ACTIVITY = _build_hourly_query(f"{IN_STUDY_MONTH} AND is_gilded")
WEEKDAY_PROFILE = _build_weekday_query(IN_STUDY_MONTH)
GILDED_WEEKDAY_PROFILE = _build_weekday_query(f"{IN_STUDY_MONTH} AND is_gilded")

ACTIVITY_REPORT = f"""
WITH {RAW_COMMENTS_CTE}
SELECT period, subset, series, CASE series WHEN 'hourly' THEN day(created_at) ELSE weekday_no END AS day_no, hour_no,
    count(*) AS n, row_number() OVER (PARTITION BY period, subset, series ORDER BY day_no, hour_no) AS pos
FROM timed, (VALUES ('all'), ('gilded')) subsets(subset), (VALUES ('hourly'), ('weekday')) kinds(series)
WHERE file_name = strftime(period, 'comments_%Y-%m.json') AND (subset = 'all' OR is_gilded)
GROUP BY period, subset, series, day_no, hour_no
"""

REPORT_SIZES = f"""
WITH {COMMENT_LOG_CTE}, {MONTHLY_RANKING_CTE}, {word_counts("comment_date")}
SELECT 'chart' AS report, count(*) AS n_rows, coalesce(sum(n), 0)::BIGINT AS n_total
FROM ranks WHERE pos <= 25 AND period > (SELECT min(period) FROM counts)
UNION ALL SELECT 'hourly', count(DISTINCT (comment_date, hour_no)), count(*) FROM timed WHERE {IN_STUDY_MONTH}
UNION ALL SELECT 'weekday', count(DISTINCT (weekday_no, hour_no)), count(*) FROM timed WHERE {IN_STUDY_MONTH}
UNION ALL SELECT 'words', count(*), coalesce(sum(n), 0)::BIGINT FROM word_counts WHERE {ON_STUDY_DAYS}
"""

GILDED_PROFILE_COMPARISON = f"""
WITH {COMMENT_LOG_CTE}
SELECT *, n / sum(n) OVER () AS share_all, n_gilded / nullif(sum(n_gilded) OVER (), 0) AS share_gilded,
    share_gilded / share_all AS lift
FROM (SELECT weekday_no, hour_no, {_COUNT_AGGREGATES} FROM timed GROUP BY ALL)
"""

COUNT_BY_SECOND = f"WITH {COMMENT_LOG_CTE} SELECT created_at, {_COUNT_AGGREGATES} FROM timed GROUP BY ALL"

LOCAL_HOURLY_ACTIVITY = f"""
WITH {COMMENT_LOG_CTE}
SELECT wall_clock::DATE AS local_date, hour(wall_clock) AS hour_no, {_COUNT_AGGREGATES}
FROM (SELECT timezone('America/New_York', to_timestamp(epoch)) AS wall_clock, is_gilded FROM timed) GROUP BY ALL
"""

SMOOTHED_HOURLY_ACTIVITY = f"""
WITH {COMMENT_LOG_CTE},
counts AS (SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS n FROM timed GROUP BY ALL),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counts)
SELECT *, avg(n) OVER (ORDER BY hour_start ROWS 23 PRECEDING) AS mean_24h,
    lag(n, 168) OVER (ORDER BY hour_start) AS n_week_before
FROM (SELECT hour_start, coalesce(n, 0) AS n FROM hours LEFT JOIN counts USING (hour_start))
"""

ANOMALOUS_DAYS = f"""
WITH {COMMENT_LOG_CTE},
days AS (
    SELECT unnest(generate_series(min(comment_date), max(comment_date), INTERVAL 1 DAY))::DATE AS comment_date
    FROM timed
),
counts AS (
    SELECT comment_date, dayname(comment_date) AS weekday, count(epoch) AS n
    FROM days LEFT JOIN timed USING (comment_date) GROUP BY ALL
)
SELECT *, median(n) OVER (PARTITION BY weekday) AS typical, n / nullif(typical, 0) AS ratio,
    CASE WHEN n > 1.5 * typical THEN 'HIGH' WHEN n < 0.5 * typical THEN 'LOW' ELSE 'USUAL' END AS verdict
FROM counts
"""
