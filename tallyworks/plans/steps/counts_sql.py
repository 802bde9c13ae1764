"""DuckDB SQL for the counting, ranking and sorting steps."""

from tallyworks.plans.inputs_sql import COMMENT_LOG_CTE, MONTHLY_RANKING_CTE

_WITH_CLAUSE = f"""
WITH {COMMENT_LOG_CTE}, {MONTHLY_RANKING_CTE},
hours AS (SELECT period, comment_date, hour_no, count(*) AS n FROM timed GROUP BY ALL),
weekdays AS (SELECT period, weekday_no, dayname(created_at) AS weekday, hour_no, count(*) AS n FROM timed GROUP BY ALL)
"""

MONTHLY_COUNTS = f"{_WITH_CLAUSE} SELECT * FROM counts"
MONTHLY_COUNTS_BY_PART = f"{_WITH_CLAUSE} SELECT *, period::VARCHAR AS part FROM counts"
DESCENDING_COUNTS = f"{_WITH_CLAUSE} SELECT *, row_number() OVER (ORDER BY n DESC, community, period) AS pos FROM counts"
POSITIONS = f"{_WITH_CLAUSE} SELECT * FROM ranks"
TOP_POSITIONS = f"{_WITH_CLAUSE} SELECT * FROM ranks WHERE pos <= 25"
PREVIOUS_POSITIONS = f"{_WITH_CLAUSE} SELECT * FROM ranking"
RANK_STATUS = f"{_WITH_CLAUSE} SELECT ranking.*, status FROM ranking JOIN movements USING (period, community)"
RANK_CHANGE = f"{_WITH_CLAUSE} SELECT ranking.*, change FROM ranking JOIN movements USING (period, community)"

HOURLY_COUNTS = f"{_WITH_CLAUSE} SELECT comment_date, hour_no, n FROM hours"
WEEKDAY_COUNTS = (
    f"{_WITH_CLAUSE} SELECT weekday_no, hour_no, count(*) AS n FROM timed GROUP BY ALL"
)
WEEKDAY_LABELS = f"{_WITH_CLAUSE} SELECT period, weekday || ' Hour: ' || hour_no AS mark, n FROM weekdays"

HOUR_ORDINALS = f"""{_WITH_CLAUSE}
SELECT period, comment_date, hour_no, row_number() OVER (PARTITION BY period ORDER BY comment_date, hour_no) AS pos
FROM hours
"""

ORDERED_HOURS = f"""{_WITH_CLAUSE}
SELECT comment_date, hour_no, n, row_number() OVER (ORDER BY comment_date, hour_no) AS pos FROM hours
"""

ORDERED_WEEKDAYS = f"""{_WITH_CLAUSE}
SELECT period, weekday, hour_no, n, row_number() OVER (PARTITION BY period ORDER BY weekday_no, hour_no) AS pos
FROM weekdays
"""
