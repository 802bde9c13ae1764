"""DuckDB reference SQL for the community ranking and profile queries."""

from tallyworks.plans.inputs_sql import (
    RAW_COMMENTS_CTE,
    COMMENT_LOG_CTE,
    MONTHLY_RANKING_CTE,
    QUALIFY_LATEST_FETCH,
)

MONTHLY_CHART = f"""
WITH {RAW_COMMENTS_CTE}, {MONTHLY_RANKING_CTE}
SELECT * FROM movements WHERE pos <= 25 AND period > (SELECT min(period) FROM counts)
"""

NEW_YORK_MONTHLY_CHART = f"""
WITH placed AS (
    WITH {RAW_COMMENTS_CTE}
    SELECT community, date_trunc('month', timezone('America/New_York', to_timestamp(epoch)))::DATE AS period FROM placed
), {MONTHLY_RANKING_CTE}
SELECT * FROM movements WHERE pos <= 25 AND period > (SELECT min(period) FROM counts)
"""

FULL_MONTHLY_RANKING = (
    f"WITH {RAW_COMMENTS_CTE}, {MONTHLY_RANKING_CTE} SELECT * FROM ranking"
)

OVERALL_CHART = f"""
WITH {COMMENT_LOG_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, community) AS pos, community, count(*) AS n
FROM comments WHERE community IS NOT NULL GROUP BY community QUALIFY pos <= 25
"""

ROLLING_WEEK_CHART = f"""
WITH {COMMENT_LOG_CTE}
SELECT chart_date, row_number() OVER (PARTITION BY chart_date ORDER BY count(*) DESC, community) AS pos,
    community, count(*) AS n
FROM (SELECT DISTINCT comment_date AS chart_date FROM placed)
JOIN placed ON comment_date BETWEEN chart_date - 6 AND chart_date
GROUP BY chart_date, community QUALIFY pos <= 25
"""

CHART_DROPOUTS = f"""
WITH {COMMENT_LOG_CTE}, {MONTHLY_RANKING_CTE},
charted_before AS (
    SELECT (period + INTERVAL 1 MONTH)::DATE AS period, community, pos AS prev_pos, n AS prev_n
    FROM ranks WHERE pos <= 25
)
SELECT period, community, prev_pos, prev_n, pos, coalesce(n, 0) AS n
FROM charted_before LEFT JOIN ranks USING (period, community)
WHERE period IN (SELECT period FROM counts) AND (pos IS NULL OR pos > 25)
"""

CHART_HISTORY = f"""
WITH RECURSIVE {COMMENT_LOG_CTE}, {MONTHLY_RANKING_CTE},
charted AS (SELECT * FROM ranks WHERE pos <= 25),
runs AS (
    SELECT community, period, 1::BIGINT AS months FROM charted
    UNION ALL
    SELECT community, charted.period, months + 1 FROM runs JOIN charted USING (community)
    WHERE charted.period = runs.period + INTERVAL 1 MONTH
)
SELECT community, count(*) AS months_charted, min(period) AS first_period, max(period) AS last_period,
    min(pos) AS best_pos, first(period ORDER BY pos, period) AS best_period,
    (SELECT max(months) FROM runs WHERE runs.community = charted.community) AS longest_run
FROM charted GROUP BY community
"""

COMMUNITY_TRENDS = f"""
WITH {COMMENT_LOG_CTE}, {MONTHLY_RANKING_CTE},
shares AS (
    SELECT community, 12 * year(period) + month(period) AS month_no, n, coalesce(n, 0) / total AS share
    FROM (SELECT DISTINCT community FROM counts)
    CROSS JOIN (SELECT period, sum(n) AS total FROM counts GROUP BY ALL)
    LEFT JOIN counts USING (community, period)
)
SELECT community, sum(n)::BIGINT AS n, count(n) AS n_months,
    CASE WHEN count(*) > 1 THEN regr_slope(share, month_no) END AS slope, slope / avg(share) AS growth
FROM shares GROUP BY community
"""

COMMUNITY_PEAK_HOURS = f"""
WITH {COMMENT_LOG_CTE},
hours AS (SELECT community, weekday_no, hour_no, count(*) AS n_peak FROM placed GROUP BY ALL),
totals AS (SELECT community, count(*) AS n, avg((weekday_no >= 6)::INT) AS weekend_share FROM placed GROUP BY ALL)
SELECT community, n, weekday_no, hour_no, n_peak, weekend_share FROM hours JOIN totals USING (community)
QUALIFY row_number() OVER (PARTITION BY community ORDER BY n_peak DESC, weekday_no, hour_no) = 1
"""

COMMUNITY_GILDING_RATES = f"""
WITH {COMMENT_LOG_CTE}
SELECT ['community_month', 'community', 'month', 'total'][grouping(community, period) + 1] AS grain, community, period,
    count(*) AS n, count(*) FILTER (is_gilded) AS n_gilded, n_gilded / n AS gilded_rate,
    count(DISTINCT nullif(author, '[deleted]')) AS n_authors
FROM placed GROUP BY CUBE (community, period) HAVING n > 0
"""

COMMUNITY_AUDIENCE_OVERLAP = f"""
WITH {COMMENT_LOG_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY community) AS audience
    FROM (SELECT DISTINCT community, author FROM comments WHERE community IS NOT NULL AND author <> '[deleted]')
)
SELECT a.community, row_number() OVER (PARTITION BY a.community ORDER BY count(*) DESC, b.community) AS pos,
    b.community AS other_community, count(*) AS n_shared, count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM members a JOIN members b ON a.author = b.author AND a.community <> b.community
GROUP BY a.community, b.community, a.audience, b.audience QUALIFY pos <= 5
"""

AUTHOR_RETENTION = f"""
WITH {COMMENT_LOG_CTE},
present AS (
    SELECT DISTINCT community, author, period, min(period) OVER (PARTITION BY community, author) AS first_period
    FROM (SELECT * FROM comments {QUALIFY_LATEST_FETCH})
    WHERE community IS NOT NULL AND period IS NOT NULL AND author <> '[deleted]'
),
earlier AS (SELECT community, author, (period + INTERVAL 1 MONTH)::DATE AS period, true AS was_there FROM present)
SELECT community, period, count(first_period) AS n_authors, count(*) FILTER (first_period = period) AS n_new,
    count(first_period) FILTER (was_there) AS n_stayed,
    count(*) FILTER (first_period < period AND was_there IS NULL) AS n_returned,
    count(*) FILTER (first_period IS NULL) AS n_left
FROM present FULL JOIN earlier USING (community, author, period)
WHERE period <= (SELECT max(period) FROM present) GROUP BY community, period
"""
