"""Querying the comments with SQL text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import times

CALENDAR_QUERY = """
SELECT id, retrieved_on, subreddit, gilded, time_text, month_no, day_no, hour_no, weekday
FROM IDENTIFIER(:view)
"""


def with_calendar_columns(comments: DataFrame) -> DataFrame:
    """Add the UTC calendar columns to every comment; they are null where the time is unusable."""
    epoch, day = F.col("epoch"), F.col("comment_date")
    return (
        comments.withColumn("epoch", times.parse_epoch(F.col("created_utc")))
        .withColumn("comment_date", times.epoch_to_date(epoch))
        .withColumns(
            {
                "created_at": F.timestamp_seconds(epoch),
                "time_text": times.time_text(epoch),
                "month_no": F.month(day).cast("long"),
                "day_no": F.dayofmonth(day).cast("long"),
                "hour_no": times.hour_of_day(epoch),
                "weekday": times.weekday_name(times.weekday_number(day)),
            }
        )
    )


def query_comments(
    comments: DataFrame, sql: str = CALENDAR_QUERY, view: str = "comments"
) -> DataFrame:
    """Register the comments with their calendar columns as `view` and run `sql`.

    The text may name the view directly or as `IDENTIFIER(:view)`.
    """
    with_calendar_columns(comments).createOrReplaceTempView(view)
    return comments.sparkSession.sql(sql, args={"view": view})
