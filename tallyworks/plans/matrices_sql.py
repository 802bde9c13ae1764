"""DuckDB SQL for the matrix queries that have exact results."""

from tallyworks.plans.inputs_sql import MATRICES_CTE

_ROW_MAJOR_POSITION = (
    "row_number() OVER (PARTITION BY matrix_id ORDER BY row_no, col_no) AS pos"
)

_PRODUCTS_CTE = """
    accepted AS (
        SELECT request_id, left_id, right_id, a.layout AS left_layout, b.layout AS right_layout, a.nrow, b.ncol
        FROM matrix_requests JOIN valid a ON a.matrix_id = left_id JOIN valid b ON b.matrix_id = right_id
        WHERE task = 'multiply' AND a.ncol = b.nrow
    ),
    results AS (
        SELECT request_id, a.row_no, b.col_no, sum(a.val * b.val) AS val
        FROM accepted
        JOIN cells a ON a.matrix_id = left_id
        JOIN cells b ON b.matrix_id = right_id AND b.row_no = a.col_no
        GROUP BY ALL HAVING sum(a.val * b.val) <> 0
    )"""

_GRAPHS_CTE = """
    links AS MATERIALIZED (SELECT matrix_id, row_no, col_no, val FROM cells WHERE layout = 'sparse' AND nrow = ncol),
    nodes AS MATERIALIZED (SELECT DISTINCT matrix_id, unnest([row_no, col_no]) AS node FROM links)"""

REQUESTED_GRID_CTE = """
    grid AS (
        SELECT matrix_id, row_no, unnest(generate_series(1, ncol)) AS col_no
        FROM (
            SELECT *, unnest(generate_series(1, nrow)) AS row_no FROM valid
            WHERE layout = 'sparse' AND matrix_id IN (SELECT left_id FROM matrix_requests WHERE task = 'to_dense')
        )
    )"""


def _build_dense_rows_query(requests_sql: str) -> str:
    return f"""
    SELECT request_id, row_no, list(coalesce(val, 0) ORDER BY col_no) AS vals
    FROM (
        SELECT *, unnest(generate_series(1, ncol)) AS col_no
        FROM (SELECT request_id, ncol, unnest(generate_series(1, nrow)) AS row_no FROM {requests_sql})
    ) LEFT JOIN results USING (request_id, row_no, col_no)
    GROUP BY ALL
    """


def _build_dense_product_query(left_layout: str, right_layout: str) -> str:
    requests_sql = f"accepted WHERE left_layout = '{left_layout}' AND right_layout = '{right_layout}'"
    return (
        f"WITH {MATRICES_CTE}, {_PRODUCTS_CTE} {_build_dense_rows_query(requests_sql)}"
    )


SPARSE_CHECKS = f"WITH {MATRICES_CTE} SELECT * FROM sparse_checks"
DENSE_CHECKS = f"WITH {MATRICES_CTE} SELECT * FROM dense_checks"

REPAIRED_ENTRIES = f"""
SELECT matrix_id, row_no, col_no, val, {_ROW_MAJOR_POSITION}, source_pos
FROM (
    SELECT matrix_id, row_no, col_no, arg_max(val, pos) AS val, max(pos) AS source_pos
    FROM sparse_entries JOIN matrix_shapes USING (matrix_id)
    WHERE layout = 'sparse' AND row_no BETWEEN 1 AND nrow AND col_no BETWEEN 1 AND ncol AND isfinite(val)
    GROUP BY ALL
) WHERE val <> 0
"""

SPARSE_TO_DENSE = f"""
WITH {MATRICES_CTE},
accepted AS (
    SELECT * FROM matrix_requests JOIN valid ON matrix_id = left_id WHERE task = 'to_dense' AND layout = 'sparse'
),
results AS (SELECT request_id, row_no, col_no, val FROM accepted JOIN cells USING (matrix_id))
{_build_dense_rows_query("accepted")}
"""

DENSE_TO_SPARSE = f"""
WITH {MATRICES_CTE} SELECT matrix_id, row_no, col_no, val, {_ROW_MAJOR_POSITION} FROM cells WHERE layout = 'dense'
"""

CELL_GRID = f"""
WITH {MATRICES_CTE}, {REQUESTED_GRID_CTE}
SELECT matrix_id, row_no, col_no, coalesce(val, 0) AS val, cells.val IS NOT NULL AS is_stored
FROM grid LEFT JOIN cells USING (matrix_id, row_no, col_no)
"""

TRANSPOSES = f"""
WITH {MATRICES_CTE}
SELECT matrix_id, row_no, col_no, val, {_ROW_MAJOR_POSITION}, nrow, ncol
FROM (SELECT matrix_id, col_no, row_no, val, ncol, nrow FROM cells WHERE layout = 'sparse')
    AS turned(matrix_id, row_no, col_no, val, nrow, ncol)
"""

SPARSE_SPARSE_PRODUCTS = f"""
WITH {MATRICES_CTE}, {_PRODUCTS_CTE}
SELECT results.*, row_number() OVER (PARTITION BY request_id ORDER BY row_no, col_no) AS pos
FROM results JOIN accepted USING (request_id) WHERE left_layout = 'sparse' AND right_layout = 'sparse'
"""

DENSE_SPARSE_PRODUCTS = _build_dense_product_query("dense", "sparse")
SPARSE_DENSE_PRODUCTS = _build_dense_product_query("sparse", "dense")
DENSE_DENSE_PRODUCTS = _build_dense_product_query("dense", "dense")

PRODUCT_OUTCOMES = f"""
WITH {MATRICES_CTE}, {_PRODUCTS_CTE},
served AS (
    SELECT request_id, least(left_layout, right_layout) AS layout, nrow, ncol,
        count(val) AS n_nonzero, coalesce(sum(abs(val)), 0) AS abs_sum
    FROM accepted LEFT JOIN results USING (request_id) GROUP BY ALL
),
known AS (SELECT matrix_id FROM matrix_shapes),
usable AS (SELECT matrix_id FROM valid)
SELECT request_id,
    CASE WHEN right_id IS NULL OR left_id NOT IN (FROM known) OR right_id NOT IN (FROM known) THEN 'unknown_operand'
         WHEN left_id NOT IN (FROM usable) OR right_id NOT IN (FROM usable) THEN 'invalid_operand'
         WHEN layout IS NULL THEN 'shape_mismatch' ELSE 'ok' END AS status,
    layout, nrow, ncol, n_nonzero, abs_sum
FROM matrix_requests LEFT JOIN served USING (request_id) WHERE task = 'multiply'
"""

GRAM_MATRICES = f"""
WITH {MATRICES_CTE},
tall AS (
    SELECT matrix_id, val,
        if(ncol <= nrow, row_no, col_no) AS long_index, if(ncol <= nrow, col_no, row_no) AS short_index
    FROM cells WHERE layout = 'sparse'
)
SELECT matrix_id, a.short_index AS row_no, b.short_index AS col_no, sum(a.val * b.val) AS val
FROM tall a JOIN tall b USING (matrix_id, long_index) GROUP BY ALL HAVING sum(a.val * b.val) <> 0
"""

MATRIX_CUBES = f"""
WITH {MATRICES_CTE}, {_GRAPHS_CTE}
SELECT a.matrix_id, a.row_no, c.col_no, sum(a.val * b.val * c.val) AS val
FROM links a
JOIN links b ON b.matrix_id = a.matrix_id AND b.row_no = a.col_no
JOIN links c ON c.matrix_id = b.matrix_id AND c.row_no = b.col_no
GROUP BY ALL HAVING sum(a.val * b.val * c.val) <> 0
"""

NORMS = f"""
WITH {MATRICES_CTE},
totalled AS (
    SELECT matrix_id, row_no, col_no, val, sum(abs(val)) OVER (PARTITION BY matrix_id, row_no) AS row_sum,
        sum(abs(val)) OVER (PARTITION BY matrix_id, col_no) AS col_sum
    FROM cells
)
SELECT matrix_id, count(val) AS n_nonzero, count(val) / (nrow::DOUBLE * ncol) AS density,
    coalesce(sqrt(sum(val * val)), 0) AS frobenius,
    coalesce(max(row_sum), 0) AS max_row_sum, coalesce(max(col_sum), 0) AS max_col_sum,
    CASE WHEN nrow = ncol THEN coalesce(sum(val) FILTER (row_no = col_no), 0) END AS trace
FROM valid LEFT JOIN totalled USING (matrix_id) GROUP BY matrix_id, nrow, ncol
"""

PAGERANK = f"""
WITH RECURSIVE {MATRICES_CTE}, {_GRAPHS_CTE},
shares AS MATERIALIZED (SELECT *, abs(val) / sum(abs(val)) OVER (PARTITION BY matrix_id, row_no) AS share FROM links),
ranks AS (
    SELECT matrix_id, node, (matrix_id, node) IN (SELECT (matrix_id, row_no) FROM links) AS has_links,
        count(*) OVER (PARTITION BY matrix_id) AS n_nodes, 1 / n_nodes AS importance, 0 AS pass
    FROM nodes
    UNION ALL
    SELECT matrix_id, node, has_links, n_nodes,
        0.15 / n_nodes + 0.85 * (
            coalesce(received, 0) + sum(if(has_links, 0, importance)) OVER (PARTITION BY matrix_id) / n_nodes),
        pass + 1
    FROM ranks LEFT JOIN (
        SELECT ranks.matrix_id, col_no AS node, sum(share * importance) AS received
        FROM ranks JOIN shares ON shares.matrix_id = ranks.matrix_id AND row_no = ranks.node GROUP BY ALL
    ) USING (matrix_id, node)
    WHERE pass < 10
)
SELECT matrix_id, node, importance FROM ranks WHERE pass = 10
"""
