"""DuckDB SQL for the text analytics tables."""

from tallyworks.plans.inputs_sql import (
    RAW_COMMENTS_CTE,
    COMMENT_LOG_CTE,
    NOT_A_STOP_WORD,
    ON_STUDY_DAYS,
    TOKENS_EXPR,
    WORDS_EXPR,
    word_counts,
)

_TEXT_WORDS_CTE = f"""
    uses AS (
        SELECT * FROM (
            SELECT text_no, generate_subscripts(words, 1) AS place, unnest(words) AS word
            FROM (SELECT row_number() OVER (ORDER BY body) AS text_no, {WORDS_EXPR} AS words FROM comment_log GROUP BY body)
        ) WHERE {NOT_A_STOP_WORD}
    )"""

DAILY_TOP_WORDS = f"""
WITH {RAW_COMMENTS_CTE}, {word_counts("comment_date")}
SELECT *, row_number() OVER (PARTITION BY comment_date ORDER BY n DESC, word) AS pos, n >= 5000 AS in_cloud
FROM word_counts WHERE {ON_STUDY_DAYS}
"""

COUNT_BY_DAY_BODY = f"""
WITH {RAW_COMMENTS_CTE}
SELECT comment_date, body, count(*) AS n FROM timed WHERE body IS NOT NULL AND {ON_STUDY_DAYS} GROUP BY ALL
"""

COUNT_BY_DAY_TOKENS = f"""
WITH {RAW_COMMENTS_CTE}
SELECT comment_date, coalesce(array_to_string({TOKENS_EXPR}, ' '), '') AS tokens, count(*) AS n
FROM timed WHERE body IS NOT NULL AND {ON_STUDY_DAYS} GROUP BY ALL
"""

WORD_COUNT = f"""
WITH {COMMENT_LOG_CTE},
numbered AS (SELECT comment_date, body, row_number() OVER (PARTITION BY comment_date, body) AS copy_no FROM timed)
SELECT comment_date, word, count(*) AS n, count(*) FILTER (copy_no = 1) AS n_in_distinct
FROM (SELECT comment_date, copy_no, unnest({WORDS_EXPR}) AS word FROM numbered) GROUP BY ALL
"""

DAY_WORD_CONTRAST = f"""
WITH {COMMENT_LOG_CTE}, {word_counts("comment_date")},
sides AS (
    SELECT word, coalesce(sum(n) FILTER (day(comment_date) = 14), 0)::BIGINT AS n_holiday,
        coalesce(sum(n) FILTER (day(comment_date) <> 14), 0)::BIGINT AS n_baseline
    FROM word_counts WHERE {ON_STUDY_DAYS} GROUP BY ALL
)
SELECT *, ln(((n_holiday + 1) / (sum(n_holiday) OVER () + count(*) OVER ()))
           / ((n_baseline + 1) / (sum(n_baseline) OVER () + count(*) OVER ()))) AS log_ratio
FROM sides
"""

DAY_VOCABULARY_SIMILARITY = f"""
WITH {COMMENT_LOG_CTE}, {word_counts("comment_date")},
days AS (SELECT comment_date, sqrt(sum(n * n)) AS length FROM word_counts GROUP BY ALL),
shared AS (
    SELECT a.comment_date AS one, b.comment_date AS other, count(*) AS n_words, sum(a.n * b.n) AS dot
    FROM word_counts a JOIN word_counts b ON a.word = b.word AND a.comment_date < b.comment_date GROUP BY ALL
)
SELECT a.comment_date AS date_a, b.comment_date AS date_b, coalesce(n_words, 0) AS n_shared,
    coalesce(dot, 0) / (a.length * b.length) AS cosine
FROM days a JOIN days b ON a.comment_date < b.comment_date
LEFT JOIN shared ON one = a.comment_date AND other = b.comment_date
"""

WORD_BURSTS = f"""
WITH {COMMENT_LOG_CTE}, {word_counts("comment_date")},
days AS (SELECT comment_date, sum(n) AS total FROM word_counts GROUP BY ALL),
compared AS (
    SELECT *,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM word_counts earlier
         WHERE earlier.word = today.word AND today.comment_date - earlier.comment_date BETWEEN 1 AND 7) AS n_before,
        (SELECT sum(total) FROM days earlier WHERE today.comment_date - earlier.comment_date BETWEEN 1 AND 7) AS week
    FROM (SELECT * FROM word_counts JOIN days USING (comment_date) WHERE n >= 5) today
)
SELECT comment_date, word, n, n_before, (n * week) / ((n_before + 1) * total) AS lift
FROM compared WHERE n * week >= 3 * (n_before + 1) * total
"""

COMMUNITY_KEYWORDS = f"""
WITH {COMMENT_LOG_CTE}, {word_counts("community")},
weighted AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_communities,
        n * ln((SELECT count(DISTINCT community) FROM word_counts) / n_communities) AS weight
    FROM word_counts
)
SELECT community, row_number() OVER (PARTITION BY community ORDER BY round(weight, 6) DESC, word) AS pos,
    word, n, n_communities, weight
FROM weighted QUALIFY pos <= 10
"""

FREQUENT_PHRASES = f"""
WITH {_TEXT_WORDS_CTE},
phrases AS (
    SELECT first_word, second_word, count(*) AS n
    FROM (SELECT word AS first_word, lead(word) OVER (PARTITION BY text_no ORDER BY place) AS second_word FROM uses)
    WHERE second_word IS NOT NULL GROUP BY ALL
)
SELECT *, n * sum(n) OVER () / (sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word)) AS lift
FROM phrases QUALIFY n >= 5
"""

WORD_COOCCURRENCE = f"""
WITH {_TEXT_WORDS_CTE},
held AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n FROM (SELECT DISTINCT text_no, word FROM uses) QUALIFY n >= 5
)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
FROM held a JOIN held b ON a.text_no = b.text_no AND a.word < b.word
GROUP BY ALL HAVING n_both >= 5
"""

COMMUNITY_TERM_MATRIX = f"""
WITH {COMMENT_LOG_CTE}, {word_counts("community")}
SELECT dense_rank() OVER (ORDER BY community) AS row_no, dense_rank() OVER (ORDER BY word) AS col_no,
    n::DOUBLE AS val, row_number() OVER (ORDER BY community, word) AS pos, community, word
FROM word_counts
"""
