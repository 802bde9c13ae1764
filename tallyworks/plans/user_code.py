"""Examples of a user-defined mapper and reducer."""

import json
import re
import string
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.comments import with_community
from tallyworks.operators.user_code import (
    Reducer,
    flat_map,
    reduce_by_key,
    register_mapper,
)
from tallyworks.operators.words import STUDY_DAYS
from tallyworks.plans import inputs

_TOKEN_SCHEMA = "line_id long, token_no long, comment_date date, token string"
_ALLOWED_NON_ALPHA_CHARS = frozenset("'’`" + string.whitespace)


def user_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the raw lines from the three study days with a Python mapper."""
    lines = inputs.lines(spark, data_dir).select("line_id", "raw_line")
    return flat_map(lines, _tokenize_line, _TOKEN_SCHEMA)


def user_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per dump and study day by calling a Python mapper in a SQL lateral join."""
    register_mapper(spark, "tokens_of_line", _tokenize_line, _TOKEN_SCHEMA)
    return spark.sql(
        """
        SELECT lines.file_name, comment_date, token, count(*) AS n
        FROM {lines} AS lines, LATERAL tokens_of_line(struct(line_id, raw_line))
        GROUP BY ALL
        """,
        lines=inputs.lines(spark, data_dir),
    )


def user_grouped_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's total and mean score with a Python reducer."""
    scores = with_community(inputs.comments(spark, data_dir)).select(
        "community", "score"
    )
    score_reducer = Reducer(
        start=lambda: (0, 0),
        step=_accumulate_scores,
        finish=_finalize_score_stats,
        merge=_merge_states,
    )
    return reduce_by_key(
        scores,
        ["community"],
        score_reducer,
        "total long, n_values long, mean_score double",
    )


def _tokenize_line(line: dict) -> Iterator[tuple]:
    try:
        # Keep integers as strings, and use int() to reject NaN and Infinity, which are not valid JSON.
        comment = json.loads(line["raw_line"], parse_int=str, parse_constant=int)
        epoch_match = re.fullmatch("[0-9]{1,10}", comment["created_utc"])
        body = str.lower(comment["body"])
    except (KeyError, RecursionError, TypeError, ValueError):
        return
    comment_date = (
        epoch_match and datetime.fromtimestamp(int(epoch_match[0]), UTC).date()
    )
    if comment_date in STUDY_DAYS:
        cleaned_body = "".join(
            char
            for char in re.sub("[-—]", " ", body)
            if char.isalpha() or char in _ALLOWED_NON_ALPHA_CHARS
        )
        for token_no, token in enumerate(cleaned_body.split(), 1):
            yield line["line_id"], token_no, comment_date, token


def _accumulate_scores(
    state: tuple[int, int], batch: pa.RecordBatch
) -> tuple[int, int]:
    return _merge_states(
        state,
        (pc.sum(batch["score"], min_count=0).as_py(), pc.count(batch["score"]).as_py()),
    )


def _merge_states(one: tuple[int, int], other: tuple[int, int]) -> tuple[int, int]:
    return one[0] + other[0], one[1] + other[1]


def _finalize_score_stats(state: tuple[int, int]) -> tuple:
    total, n_values = state
    return total, n_values, total / n_values if n_values else None
