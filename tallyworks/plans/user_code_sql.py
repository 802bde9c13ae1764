"""DuckDB SQL equivalents of the example mapper and reducer."""

from tallyworks.plans.inputs_sql import (
    RAW_COMMENTS_CTE,
    COMMENT_LOG_CTE,
    ON_STUDY_DAYS,
    TOKENS_EXPR,
)

LINE_TOKENS = f"""
WITH {RAW_COMMENTS_CTE}
SELECT line_id, generate_subscripts(tokens, 1) AS token_no, comment_date, unnest(tokens) AS token
FROM (SELECT line_id, comment_date, {TOKENS_EXPR} AS tokens FROM timed WHERE {ON_STUDY_DAYS})
"""

TOKENS_BY_DUMP = f"""
SELECT file_name, comment_date, token, count(*) AS n
FROM ({LINE_TOKENS}) JOIN comment_lines USING (line_id) GROUP BY ALL
"""

COMMUNITY_SCORES = f"""
WITH {COMMENT_LOG_CTE}
SELECT community, coalesce(sum(score), 0)::BIGINT AS total, count(score) AS n_values, avg(score) AS mean_score
FROM comments WHERE community IS NOT NULL GROUP BY ALL
"""
