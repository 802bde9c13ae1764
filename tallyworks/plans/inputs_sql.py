"""DuckDB CTEs and expressions that parse the input tables, shared by the other SQL modules."""

from tallyworks.functions.times import VALID_EPOCH_RANGE


def epoch(text_expr: str) -> str:
    return f"CASE WHEN regexp_full_match({text_expr}, '[0-9]{{1,10}}') THEN CAST({text_expr} AS BIGINT) END"


def json_object(text_expr: str) -> str:
    return f"CASE WHEN json_type(TRY_CAST({text_expr} AS JSON)) = 'OBJECT' THEN TRY_CAST({text_expr} AS JSON) END"


def json_integer(json_expr: str, path: str) -> str:
    is_integer = f"json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN TRY_CAST({json_expr} ->> '{path}' AS BIGINT) END"
    )


def json_number(json_expr: str, path: str) -> str:
    is_number = f"json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN CAST({json_expr} ->> '{path}' AS DOUBLE) END"


def whole_seconds(expr: str, min_epoch: int, max_epoch: int) -> str:
    return f"CASE WHEN ({expr}) BETWEEN {min_epoch} AND {max_epoch} AND ({expr}) % 1 = 0 THEN ({expr})::BIGINT END"


def to_celsius(fahrenheit: str) -> str:
    return f"CAST(round_even(({fahrenheit} - 32) * (5::DOUBLE / 9), 0) AS BIGINT)"


WORDS_EXPR = r"""list_filter(
    string_split(regexp_replace(lower(regexp_replace(
        regexp_replace(body, '[\p{Z}\p{Cc}]', ' ', 'g'), '[0-9]', '', 'g')), '\p{P}', '', 'g'), ' '),
    lambda piece: length(piece) > 3)"""

TOKENS_EXPR = r"""regexp_extract_all(
    regexp_replace(regexp_replace(lower(body), '[-—]', ' ', 'g'), '[^\p{L}\s\v''’`]', '', 'g'), '[^\s\v]+')"""

NOT_A_STOP_WORD = "word NOT IN (SELECT word FROM stop_words)"
ON_STUDY_DAYS = (
    "comment_date IN (DATE '2015-02-02', DATE '2015-02-14', DATE '2015-02-27')"
)
QUALIFY_LATEST_FETCH = (
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1"
)
IN_STUDY_MONTH = "period = DATE '2015-03-01'"


def _build_comments_cte(source_table: str) -> str:
    return f"""
    comments AS (
        SELECT *, lower(subreddit) AS community, coalesce(gilded = 1, false) AS is_gilded,
            {epoch("created_utc")} AS epoch, make_timestamp(epoch * 1000000) AS created_at,
            created_at::DATE AS comment_date, date_trunc('month', created_at)::DATE AS period,
            hour(created_at) AS hour_no, isodow(created_at) AS weekday_no
        FROM {source_table}
    ),
    timed AS (SELECT * FROM comments WHERE epoch IS NOT NULL),
    placed AS (SELECT * FROM timed WHERE community IS NOT NULL)"""


# Both define the CTEs `comments`, `timed` (valid epoch) and `placed` (valid epoch and non-null community).
COMMENT_LOG_CTE = _build_comments_cte("comment_log")
RAW_COMMENTS_CTE = f"""
    lines AS (
        SELECT *, {json_object("raw_line")} AS doc,
            CASE WHEN regexp_full_match(coalesce(raw_line, ''), ' *') THEN 'blank'
                 WHEN doc IS NULL THEN 'malformed' END AS fault,
            doc ->> 'id' AS id, doc ->> 'subreddit' AS subreddit, doc ->> 'author' AS author,
            doc ->> 'body' AS body, doc ->> 'created_utc' AS created_utc,
            {json_integer("doc", "$.retrieved_on")} AS retrieved_on,
            {json_integer("doc", "$.gilded")} AS gilded,
            {json_integer("doc", "$.score")} AS score
        FROM comment_lines
    ),{_build_comments_cte("lines")}"""

MONTHLY_RANKING_CTE = """
    counts AS (SELECT period, community, count(*) AS n FROM placed GROUP BY ALL),
    ranks AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY n DESC, community) AS pos FROM counts),
    ranking AS (
        SELECT now.*, before.pos AS prev_pos
        FROM ranks now
        LEFT JOIN ranks before ON before.community = now.community AND before.period + INTERVAL 1 MONTH = now.period
    ),
    movements AS (
        SELECT period, pos, community, n,
            CASE WHEN prev_pos IS NULL THEN 'NEW' WHEN pos < prev_pos THEN 'UP'
                 WHEN pos > prev_pos THEN 'DOWN' ELSE 'TIE' END AS status,
            coalesce(prev_pos - pos, pos) AS change
        FROM ranking
    )"""


def word_counts(group_column: str) -> str:
    """Build the `word_counts` CTE over each group's distinct comment bodies, excluding stop words."""
    return f"""
    word_counts AS (
        SELECT {group_column}, word, count(*) AS n
        FROM (SELECT {group_column}, unnest({WORDS_EXPR}) AS word FROM (SELECT DISTINCT {group_column}, body FROM comments))
        WHERE {group_column} IS NOT NULL AND {NOT_A_STOP_WORD}
        GROUP BY ALL
    )"""


MATRICES_CTE = """
    cell_order AS (
        SELECT matrix_id, count(*) = count(DISTINCT cell) AS cells_ok, bool_and(before <= cell) AS order_ok
        FROM (
            SELECT matrix_id, [row_no, col_no] AS cell, lag(cell) OVER (PARTITION BY matrix_id ORDER BY pos) AS before
            FROM sparse_entries WHERE row_no IS NOT NULL AND col_no IS NOT NULL
        ) GROUP BY ALL
    ),
    sparse_checks AS (
        SELECT *, shape_ok AND index_ok AND values_ok AND cells_ok AND order_ok AS is_valid
        FROM (
            SELECT matrix_id, count(pos) AS n_entries, bool_and((nrow > 0 AND ncol > 0) IS TRUE) AS shape_ok,
                bool_and(pos IS NULL OR (row_no BETWEEN 1 AND nrow AND col_no BETWEEN 1 AND ncol) IS TRUE) AS index_ok,
                bool_and(pos IS NULL OR (isfinite(val) AND val <> 0) IS TRUE) AS values_ok,
                bool_and(cell_order.cells_ok IS NOT FALSE) AS cells_ok,
                bool_and(cell_order.order_ok IS NOT FALSE) AS order_ok
            FROM matrix_shapes FULL JOIN sparse_entries USING (matrix_id) LEFT JOIN cell_order USING (matrix_id)
            WHERE coalesce(layout, 'sparse') = 'sparse' GROUP BY ALL
        )
    ),
    dense_checks AS (
        SELECT *, shape_ok AND rows_ok AND width_ok AND values_ok AS is_valid
        FROM (
            SELECT matrix_id, count(row_no) AS n_rows, bool_and((nrow > 0 AND ncol > 0) IS TRUE) AS shape_ok,
                bool_and((row_no BETWEEN 1 AND nrow) IS TRUE)
                    AND count(row_no) = max(nrow) AND count(DISTINCT row_no) = max(nrow) AS rows_ok,
                bool_and(row_no IS NULL OR (len(vals) = ncol) IS TRUE) AS width_ok,
                bool_and((len(list_filter(vals, lambda v: isfinite(v))) = len(vals)) IS NOT FALSE) AS values_ok
            FROM matrix_shapes FULL JOIN dense_rows USING (matrix_id)
            WHERE coalesce(layout, 'dense') = 'dense' GROUP BY ALL
        )
    ),
    valid AS (
        SELECT * FROM matrix_shapes
        WHERE matrix_id IN (SELECT matrix_id FROM sparse_checks WHERE is_valid)
           OR matrix_id IN (SELECT matrix_id FROM dense_checks WHERE is_valid)
    ),
    cells AS (
        SELECT valid.*, row_no, col_no, val FROM valid JOIN sparse_entries USING (matrix_id) WHERE layout = 'sparse'
        UNION ALL
        SELECT * FROM (
            SELECT valid.*, row_no, generate_subscripts(vals, 1) AS col_no, unnest(vals) AS val
            FROM valid JOIN dense_rows USING (matrix_id) WHERE layout = 'dense'
        ) WHERE val <> 0
    )"""

FORECASTS_CTE = f"""
    lookups AS (
        SELECT lookup_id, city, fetched_at,
            {json_number("doc", "$.coord.lat")} AS latitude, {json_number("doc", "$.coord.lon")} AS longitude
        FROM (SELECT *, {json_object("payload")} AS doc FROM geocode_responses)
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    ),
    cities AS (
        SELECT city, latitude, longitude, lookup_id FROM lookups WHERE city IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, lookup_id DESC) = 1
    ),
    responses AS (
        SELECT * EXCLUDE (payload), {json_object("payload")} AS doc,
            CASE WHEN json_type(doc, '$.hourly.data') = 'ARRAY' THEN doc -> '$.hourly.data[*]' END AS data
        FROM forecast_responses
    ),
    elements AS (
        SELECT * EXCLUDE (element), {whole_seconds(json_number("element", "$.time"), *VALID_EPOCH_RANGE)} AS time,
            make_timestamp(time * 1000000) AS forecast_time, element ->> '$.summary' AS summary,
            {json_number("element", "$.precipProbability")} AS precip,
            {json_number("element", "$.temperature")} AS temperature,
            {json_number("element", "$.apparentTemperature")} AS apparent,
            {json_number("element", "$.humidity")} AS humidity,
            {json_number("element", "$.windSpeed")} AS wind,
            {json_number("element", "$.pressure")} AS pressure
        FROM (SELECT * EXCLUDE (doc, data), generate_subscripts(data, 1) AS pos, unnest(data) AS element FROM responses)
    ),
    records AS (
        SELECT * FROM elements WHERE time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY response_id, time ORDER BY pos DESC) = 1
    ),
    placed_records AS (SELECT * FROM records WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
    current_records AS (
        SELECT * FROM placed_records
        QUALIFY rank() OVER (PARTITION BY latitude, longitude ORDER BY fetched_at DESC, response_id DESC) = 1
    ),
    city_records AS (SELECT * FROM cities JOIN current_records USING (latitude, longitude))"""
