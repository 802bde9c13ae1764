"""DuckDB SQL for the text cleaning and word count steps."""

from tallyworks.plans.inputs_sql import (
    COMMENT_LOG_CTE,
    TOKENS_EXPR,
    WORDS_EXPR,
    word_counts,
)


def _build_per_fetch_query(expression: str, alias: str = "cleaned") -> str:
    return f"SELECT id, retrieved_on, {expression} AS {alias} FROM comment_log"


def _build_replace_query(pattern: str, replacement: str) -> str:
    return _build_per_fetch_query(
        f"regexp_replace(body, '{pattern}', '{replacement}', 'g')"
    )


LOWER_CASE = _build_per_fetch_query("lower(body)")
WITHOUT_DASHES = _build_per_fetch_query("translate(body, '-—', '  ')")
LETTERS_ONLY = _build_replace_query(r"[^\p{L}\s\v''’`]", "")
PRINTABLE_ONLY = _build_replace_query(r"[\p{Z}\p{Cc}]", " ")
WITHOUT_DIGITS = _build_replace_query("[0-9]", "")
WITHOUT_PUNCTUATION = _build_replace_query(r"\p{P}", "")
COLLAPSED_WHITESPACE = _build_replace_query(r"[ \t][ \t]+", " ")
TRIMMED = _build_replace_query(r"^[\s\v]+|[\s\v]+$", "")
TOKEN_LISTS = _build_per_fetch_query(TOKENS_EXPR, "tokens")
WORD_LISTS = _build_per_fetch_query(WORDS_EXPR, "words")
WORD_OCCURRENCES = _build_per_fetch_query(f"unnest({WORDS_EXPR})", "word")

DAILY_TEXT_COUNTS = f"""
WITH {COMMENT_LOG_CTE} SELECT comment_date, body, count(*) AS n FROM timed WHERE body IS NOT NULL GROUP BY ALL
"""

DAILY_WORDS = (
    f"WITH {COMMENT_LOG_CTE}, {word_counts('comment_date')} SELECT * FROM word_counts"
)
FREQUENT_DAILY_WORDS = f"{DAILY_WORDS} WHERE n >= 5"
