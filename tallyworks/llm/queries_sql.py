"""Brute-force DuckDB reference queries that define the expected results of the indexed searches."""

from tallyworks.llm.scripts import UNSPACED_CHARACTER

BENCHMARK_LEAKS = rf"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION
    SELECT true, item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS text_no,
        regexp_extract_all(regexp_replace(lower(text), '{UNSPACED_CHARACTER}', ' \0 ', 'g'), '[\pL\pN\pM]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, text_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT is_item, id, text_no, string_agg(word, ' ') OVER five_words AS shingle
    FROM placed
    WINDOW five_words AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= n_words - 4
), items AS (
    SELECT id, text_no, shingle, count(*) OVER (PARTITION BY text_no) AS item_shingles FROM shingles WHERE is_item
)
SELECT docs.id AS doc_id, items.id AS item_id, count(*) AS shared_shingles, item_shingles,
    count(*) / item_shingles AS containment
FROM shingles AS docs JOIN items USING (shingle)
WHERE NOT docs.is_item
GROUP BY docs.id, docs.text_no, items.id, items.text_no, item_shingles
HAVING containment >= 0.8
UNION ALL
SELECT docs.id, items.id, 1, 1, 1
FROM worded AS docs JOIN worded AS items ON NOT docs.is_item AND items.is_item AND len(items.words) BETWEEN 1 AND 4
WHERE contains(' ' || array_to_string(docs.words, ' ') || ' ', ' ' || array_to_string(items.words, ' ') || ' ')
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable AS a JOIN usable AS b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
"""

BENCHMARK_SEARCH_RESULTS = r"""
WITH terms AS MATERIALIZED (
    SELECT is_item, id, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
        count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word
        FROM (
            SELECT false AS is_item, doc_id AS id, text FROM documents
            UNION ALL
            SELECT true, item_id, text FROM benchmark
        )
    )
    GROUP BY ALL
), postings AS (
    SELECT id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT id) OVER () AS all_docs, sum(tf) OVER () AS all_words
    FROM terms WHERE NOT is_item
), scores AS (
    SELECT items.id AS item_id, docs.id AS doc_id, sum(
        floor(1000 * ln((2 * all_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * docs.tf // (1000 * docs.tf + 8 * (10 + 90 * n * all_docs // all_words)))
    )::BIGINT AS score
    FROM postings AS docs JOIN terms AS items ON items.is_item AND items.term = docs.term
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""
