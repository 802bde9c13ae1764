"""DuckDB SQL for the comment ingestion, upsert, export and profiling queries."""

from tallyworks.plans.inputs_sql import (
    RAW_COMMENTS_CTE,
    COMMENT_LOG_CTE,
    QUALIFY_LATEST_FETCH,
    json_integer,
    json_number,
)

COMMENT_INGEST = f"""
WITH {RAW_COMMENTS_CTE},
judged AS (
    SELECT *,
        coalesce(fault, CASE WHEN id IS NULL THEN 'no_id' WHEN epoch IS NULL THEN 'bad_time' ELSE 'ok' END) AS status
    FROM comments
)
SELECT line_id, status, id, subreddit, author, body, gilded, score, created_at, period FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'ok'
"""

INGEST_SUMMARY = f"""
SELECT epoch(min(created_at))::BIGINT AS first_second, epoch(max(created_at))::BIGINT AS last_second,
    count(*) FILTER (status = 'bad_time') AS n_bad_time, count(*) FILTER (status = 'blank') AS n_blank,
    count(*) FILTER (status = 'ok') AS n_comments, count(*) FILTER (status = 'malformed') AS n_malformed,
    count(*) FILTER (status = 'no_id') AS n_no_id, count(*) FILTER (status <> 'ok') AS n_set_aside
FROM ({COMMENT_INGEST})
"""

_VALUE_TYPES_CTE = """
nodes AS (
    SELECT file_name, '' AS field_path, doc AS value FROM lines WHERE fault IS NULL
    UNION ALL
    SELECT file_name,
        field_path || '/' || coalesce(replace(replace(unnest(json_keys(value)), '~', '~0'), '/', '~1'), '*'),
        unnest(CASE json_type(value) WHEN 'OBJECT' THEN value -> '$.*' WHEN 'ARRAY' THEN value -> '$[*]' END)
    FROM nodes
),
kinds AS (
    SELECT file_name, field_path, CASE json_type(value)
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'struct'
        WHEN 'ARRAY' THEN 'array' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
        WHEN 'UBIGINT' THEN if(TRY_CAST(value AS BIGINT) IS NULL, 'double', 'bigint') END AS kind
    FROM nodes WHERE field_path <> ''
)"""

FIELD_TYPES = f"""
WITH RECURSIVE {RAW_COMMENTS_CTE}, {_VALUE_TYPES_CTE},
merged AS (
    SELECT field_path, count(kind) AS n_values, count(DISTINCT replace(kind, 'bigint', 'double')) > 1 AS is_mixed,
        CASE WHEN is_mixed OR n_values = 0 THEN 'string' ELSE max(kind) END AS data_type
    FROM kinds GROUP BY field_path
)
SELECT field_path, data_type, n_values, is_mixed FROM merged
WHERE NOT EXISTS (FROM merged AS above WHERE above.is_mixed AND starts_with(merged.field_path, above.field_path || '/'))
"""

SCHEMA_CHANGES = f"""
WITH RECURSIVE {RAW_COMMENTS_CTE}, {_VALUE_TYPES_CTE},
so_far AS (
    SELECT dumps.file_name, field_path,
        if(count(DISTINCT replace(kind, 'bigint', 'double')) > 1, 'mixed', coalesce(max(kind), 'unknown')) AS data_type
    FROM (SELECT DISTINCT file_name FROM kinds) AS dumps
    JOIN (SELECT DISTINCT * FROM kinds) AS seen ON seen.file_name <= dumps.file_name
    GROUP BY ALL
)
SELECT file_name, field_path, lag(data_type) OVER dumps AS previous_type, data_type FROM so_far
WHERE NOT EXISTS (
    FROM so_far AS above WHERE above.file_name = so_far.file_name AND above.data_type = 'mixed'
        AND starts_with(so_far.field_path, above.field_path || '/')
)
WINDOW dumps AS (PARTITION BY field_path ORDER BY file_name)
QUALIFY previous_type IS DISTINCT FROM data_type
"""

EDITING_BY_COMMUNITY = f"""
WITH {RAW_COMMENTS_CTE}
SELECT community, doc ->> 'distinguished' AS distinguished, count(*) AS n,
    count(*) FILTER ((doc -> 'edited') = 'true' OR {json_number("doc", "$.edited")} IS NOT NULL) AS n_edited,
    count(*) FILTER ((doc -> 'score_hidden') = 'true') AS n_hidden,
    avg({json_number("doc", "$.ups")}) AS mean_ups, avg({json_number("doc", "$.heat")}) AS mean_heat,
    max({json_number("doc", "$.media.width")}) AS max_width
FROM comments WHERE fault IS NULL GROUP BY ALL
"""

CHANGE_HISTORY = """
WITH compared AS (
    SELECT *, CASE WHEN row_number() OVER fetches > 1 THEN concat_ws(',',
        CASE WHEN author IS DISTINCT FROM lag(author) OVER fetches THEN 'author' END,
        CASE WHEN body IS DISTINCT FROM lag(body) OVER fetches THEN 'body' END,
        CASE WHEN gilded IS DISTINCT FROM lag(gilded) OVER fetches THEN 'gilded' END,
        CASE WHEN score IS DISTINCT FROM lag(score) OVER fetches THEN 'score' END
    ) END AS changed
    FROM (SELECT DISTINCT id, retrieved_on, author, body, gilded, score FROM comment_log)
    WINDOW fetches AS (PARTITION BY id ORDER BY retrieved_on)
),
versioned AS (
    SELECT *, count(*) FILTER (changed IS DISTINCT FROM '') OVER (PARTITION BY id ORDER BY retrieved_on) AS version_no
    FROM compared
)
SELECT id, version_no, min(retrieved_on) AS valid_from,
    lead(min(retrieved_on)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS n_fetches, author, body, gilded, score, nullif(max(changed), '') AS changed
FROM versioned GROUP BY id, version_no, author, body, gilded, score
"""

COMMENT_UPSERT = f"""
WITH {RAW_COMMENTS_CTE},
versions AS (
    SELECT id, retrieved_on, subreddit, created_utc, gilded, score, body, NULL AS line_id FROM comment_log
    UNION ALL
    SELECT id, retrieved_on, subreddit, created_utc, gilded, score, body, line_id FROM comments
    WHERE id IS NOT NULL AND retrieved_on IS NOT NULL
)
SELECT id,
    CASE WHEN line_id IS NULL THEN 'kept' WHEN id IN (SELECT id FROM comment_log) THEN 'updated'
         ELSE 'inserted' END AS outcome,
    retrieved_on, subreddit, created_utc, gilded, score, body
FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, line_id DESC NULLS FIRST) = 1
"""

COMMENT_EXPORT_MONTHLY = f"""
WITH {COMMENT_LOG_CTE}
SELECT coalesce(strftime(period, '%Y-%m'), 'unknown') AS month_label, count(*) AS n,
    count(*) - count(body) AS n_null_bodies, coalesce(sum(length(body)), 0)::BIGINT AS body_chars,
    min(id) AS first_id, max(id) AS last_id
FROM (SELECT * FROM comments {QUALIFY_LATEST_FETCH})
GROUP BY ALL
"""

DUMP_FILE_AUDIT = f"""
WITH {RAW_COMMENTS_CTE}
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (fault = 'blank') AS n_blank,
    count(*) FILTER (fault = 'malformed') AS n_malformed,
    count(*) FILTER (fault IS NULL AND epoch IS NULL) AS n_bad_time,
    count(*) FILTER (file_name <> strftime(period, 'comments_%Y-%m.json')) AS n_other_month,
    count(*) FILTER (file_name = strftime(period, 'comments_%Y-%m.json')) AS n_good,
    count(raw_line) - count(DISTINCT raw_line) AS n_repeats, max(length(raw_line)) AS longest_line
FROM comments GROUP BY ALL
"""

JSON_SCHEMA_PROFILE = f"""
WITH {RAW_COMMENTS_CTE},
fields AS (
    SELECT line_id, file_name, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind FROM lines
)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(DISTINCT line_id) AS n_lines, count(DISTINCT file_name) AS n_files, min(line_id) AS first_line_id
FROM fields GROUP BY ALL
"""

COMMENT_CALENDAR = f"""
WITH {COMMENT_LOG_CTE}
SELECT id, retrieved_on, subreddit, gilded, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS time_text,
    month(created_at) AS month_no, day(created_at) AS day_no, hour_no, dayname(created_at) AS weekday
FROM comments
"""

THREAD_DEPTH = f"""
WITH RECURSIVE replies AS MATERIALIZED (SELECT id, parent_id FROM comment_log {QUALIFY_LATEST_FETCH}),
reached AS (
    SELECT id, id AS root_id, 0::BIGINT AS depth, starts_with(parent_id, 't3_') IS NOT TRUE AS is_orphaned
    FROM replies WHERE parent_id IS NULL OR parent_id NOT IN (SELECT 't1_' || id FROM replies)
    UNION ALL
    SELECT replies.id, root_id, depth + 1, is_orphaned FROM reached JOIN replies ON parent_id = 't1_' || reached.id
)
SELECT id, root_id, depth, coalesce(is_orphaned, true) AS is_orphaned FROM replies LEFT JOIN reached USING (id)
"""

CUSTOM_FIELDS = f"""
WITH {RAW_COMMENTS_CTE}
SELECT line_id, CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN id END AS id,
    {json_integer("doc", "$.edited")} AS edited_seconds, {json_number("doc", "$.heat")} AS heat,
    CASE WHEN json_type(doc, '$.media.kind') = 'VARCHAR' THEN doc ->> '$.media.kind' END AS media_kind,
    {json_integer("doc", "$.media.width")} AS media_width,
    CASE WHEN json_type(doc, '$.reports') = 'ARRAY' THEN json_array_length(doc, '$.reports')::BIGINT END AS n_reports
FROM lines WHERE fault IS NULL
"""

THREAD_SUMMARY = f"""
WITH {COMMENT_LOG_CTE},
posts AS (SELECT * FROM comments {QUALIFY_LATEST_FETCH})
SELECT post.link_id, count(*) AS n, count(*) FILTER (post.is_gilded) AS n_gilded,
    count(DISTINCT nullif(post.author, '[deleted]')) AS n_authors,
    min(post.created_at) AS first_at, max(post.created_at) AS last_at,
    count(parent.id) AS n_replies, median(post.epoch - parent.epoch) AS median_wait
FROM posts post LEFT JOIN posts parent
    ON post.parent_id = 't1_' || parent.id AND post.link_id = parent.link_id AND post.id <> parent.id
WHERE post.link_id IS NOT NULL GROUP BY post.link_id
"""
