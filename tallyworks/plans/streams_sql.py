"""DuckDB SQL for the final state of each streaming job."""

from tallyworks.plans.inputs_sql import (
    RAW_COMMENTS_CTE,
    FORECASTS_CTE,
    COMMENT_LOG_CTE,
    MONTHLY_RANKING_CTE,
    to_celsius,
    word_counts,
)

LATEST_COMMENTS = f"""
WITH {RAW_COMMENTS_CTE}
SELECT id, line_id, retrieved_on, created_at, subreddit, body, gilded, score
FROM comments WHERE id IS NOT NULL AND retrieved_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, line_id DESC) = 1
"""

HOURLY_DISTINCT_COMMENTS = f"""
WITH {COMMENT_LOG_CTE}
SELECT date_trunc('hour', created_at) AS hour_start, count(DISTINCT id) AS n,
    count(DISTINCT id) FILTER (is_gilded) AS n_gilded
FROM timed GROUP BY ALL
"""

MONTHLY_CHARTS = f"WITH {COMMENT_LOG_CTE}, {MONTHLY_RANKING_CTE} SELECT * FROM movements WHERE pos <= 25"

DAILY_MOST_FREQUENT_WORDS = f"""
WITH {COMMENT_LOG_CTE}, {word_counts("comment_date")}
SELECT comment_date, row_number() OVER (PARTITION BY comment_date ORDER BY n DESC, word) AS pos, word, n
FROM word_counts QUALIFY pos <= 25
"""

COMMUNITY_BURSTS = f"""
WITH {COMMENT_LOG_CTE},
spans AS (
    SELECT community, (epoch // 900 - back) * 900 AS start, count(*) AS n FROM placed, range(4) steps(back) GROUP BY ALL
)
SELECT now.community, make_timestamp(now.start * 1000000) AS span_start, now.n, coalesce(before.n, 0) AS n_before
FROM spans now LEFT JOIN spans before ON before.community = now.community AND before.start = now.start - 3600
WHERE now.n >= 5 AND now.n >= 3 * n_before
"""

AUTHOR_SESSIONS = f"""
WITH {COMMENT_LOG_CTE},
events AS (
    SELECT author, epoch, created_at, id, community,
        (epoch - lag(epoch) OVER (PARTITION BY author ORDER BY epoch) > 1800) IS TRUE AS opens_session
    FROM timed WHERE author <> '[deleted]'
)
SELECT author, min(created_at) AS started_at, max(created_at) AS ended_at, count(DISTINCT id) AS n,
    count(DISTINCT community) AS n_communities
FROM (SELECT *, sum(opens_session::INT) OVER (PARTITION BY author ORDER BY epoch) AS session_no FROM events)
GROUP BY author, session_no
"""

LOCATION_OUTLOOKS = f"""
WITH {FORECASTS_CTE}
SELECT latitude, longitude, response_id, timezone('UTC', fetched_at) AS fetched_at,
    count(*) FILTER (is_ahead) AS n_hours,
    {to_celsius("min(temperature) FILTER (is_ahead)")} AS low_c, {to_celsius("max(temperature) FILTER (is_ahead)")} AS high_c,
    max(precip) FILTER (is_ahead) * 100 AS max_precip_pct
FROM (SELECT *, time * 1000000 - epoch_us(fetched_at) BETWEEN 0 AND 86399999999 AS is_ahead FROM current_records)
GROUP BY ALL
"""

LOOKUP_MATCHES = f"""
WITH {FORECASTS_CTE}
SELECT lookup_id, response_id, city, (epoch_us(r.fetched_at) - epoch_us(l.fetched_at)) // 1000000 AS delay_seconds,
    coalesce(len(data), 0) AS n_records
FROM lookups l JOIN responses r USING (latitude, longitude)
WHERE epoch_us(r.fetched_at) - epoch_us(l.fetched_at) BETWEEN 0 AND 60000000
"""
