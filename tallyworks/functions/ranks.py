"""Expressions that compare a rank with the previous one. A null previous rank marks a new entry."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rank_status(rank: Column, previous_rank: Column) -> Column:
    """Classify the rank change as NEW, UP, DOWN or TIE."""
    return (
        F.when(previous_rank.isNull(), "NEW")
        .when(rank < previous_rank, "UP")
        .when(rank > previous_rank, "DOWN")
        .otherwise("TIE")
    )


def rank_change(rank: Column, previous_rank: Column) -> Column:
    """Return the number of positions gained (negative for a drop), or the current rank for a new entry."""
    return F.coalesce(previous_rank - rank, rank)
