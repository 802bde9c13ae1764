"""DuckDB SQL for the intermediate steps of the matrix operations."""

from tallyworks.plans.inputs_sql import MATRICES_CTE
from tallyworks.plans.matrices_sql import REQUESTED_GRID_CTE

ENTRY_ORDINALS = f"""
WITH {MATRICES_CTE}
SELECT matrix_id, row_no, col_no, val, row_number() OVER (PARTITION BY matrix_id ORDER BY row_no, col_no) AS pos
FROM cells WHERE layout = 'sparse'
"""

GRID_CELLS = f"WITH {MATRICES_CTE}, {REQUESTED_GRID_CTE} SELECT * FROM grid"

GRID_WITH_ENTRIES = f"""
WITH {MATRICES_CTE}, {REQUESTED_GRID_CTE} SELECT grid.*, val FROM grid LEFT JOIN cells USING (matrix_id, row_no, col_no)
"""

GRID_WITH_ZEROS = (
    f"SELECT * REPLACE (coalesce(val, 0) AS val) FROM ({GRID_WITH_ENTRIES})"
)

MATRIX_SQUARE_TERMS = f"""
WITH {MATRICES_CTE}
SELECT a.matrix_id, a.row_no, a.col_no AS step, b.col_no, a.val AS "left", b.val AS "right"
FROM cells a JOIN cells b ON a.matrix_id = b.matrix_id AND a.col_no = b.row_no
WHERE a.layout = 'sparse' AND a.nrow = a.ncol
"""
