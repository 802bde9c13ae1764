"""Time-based train/test split of comments to prevent data leakage."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import times

CUTOFF = date(2015, 5, 1)


def split_by_cutoff(comments: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split comments by `epoch` into those before the cutoff and those on or after it."""
    is_before_cutoff = F.col("epoch") < times.day_start(cutoff)
    return comments.filter(is_before_cutoff), comments.filter(~is_before_cutoff)
