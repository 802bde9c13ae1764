"""Comment change history (SCD Type 2), with validity intervals derived from fetch timestamps."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import ROWS_PER_CHUNK, Salting
from tallyworks.operators.ordering import number_rows

TRACKED_FIELDS = ("author", "body", "gilded", "score")

# Given a sort order and a value, adds the row number within each id as `place` and the next row's value as `neighbour`.
Sequencer = Callable[[DataFrame, Column, Column], DataFrame]


def build_change_history(fetches: DataFrame, piece: int = ROWS_PER_CHUNK) -> DataFrame:
    """Return one row per comment and `version_no`, covering `n_fetches` consecutive fetches with equal `TRACKED_FIELDS`.

    A version is valid from its first fetch until the next version's first fetch. `changed` lists the fields that
    differ from the previous version. Comparisons are exact and null-safe, and duplicate fetches are counted once.

    A comment's fetches are normally sorted in one task. Comments with more than `piece` fetches are split across tasks.
    """
    skewed_keys = Salting.for_lookups(fetches, ["id"], piece).pieces
    deduplicated = fetches.select("id", "retrieved_on", *TRACKED_FIELDS).distinct()
    is_skewed = F.xxhash64("id").isin(*skewed_keys)
    history = _build_versions(deduplicated.filter(~is_skewed), _sequence_in_one_task)
    return (
        history.union(
            _build_versions(deduplicated.filter(is_skewed), _sequence_across_tasks)
        )
        if skewed_keys
        else history
    )


def _build_versions(fetches: DataFrame, sequencer: Sequencer) -> DataFrame:
    neighbour = F.col("neighbour")
    changed_fields = (
        F.when(~neighbour[name].eqNullSafe(F.col(name)), name)
        for name in TRACKED_FIELDS
    )
    # In descending order, a fetch's row number counts that fetch and all later ones.
    version_starts = (
        sequencer(fetches, F.desc("retrieved_on"), F.struct(*TRACKED_FIELDS))
        .withColumn(
            "changed", F.when(neighbour.isNotNull(), F.concat_ws(",", *changed_fields))
        )
        .filter(~F.col("changed").eqNullSafe(""))
        .withColumnRenamed("place", "onwards")
        .drop("neighbour")
    )
    return sequencer(
        version_starts, F.asc("retrieved_on"), F.struct("retrieved_on", "onwards")
    ).select(
        "id",
        F.col("place").alias("version_no"),
        F.col("retrieved_on").alias("valid_from"),
        neighbour["retrieved_on"].alias("valid_to"),
        (F.col("onwards") - F.zeroifnull(neighbour["onwards"])).alias("n_fetches"),
        *TRACKED_FIELDS,
        "changed",
    )


def _sequence_in_one_task(rows: DataFrame, order: Column, value: Column) -> DataFrame:
    window = Window.partitionBy("id").orderBy(order)
    row_number = F.row_number().over(window).cast("long")
    next_value = F.lead(value).over(window)
    return rows.withColumns({"place": row_number, "neighbour": next_value})


def _sequence_across_tasks(rows: DataFrame, order: Column, value: Column) -> DataFrame:
    numbered = number_rows(rows, ["id"], [order], "place")
    next_values = numbered.select(
        "id", (F.col("place") - 1).alias("place"), value.alias("neighbour")
    )
    return numbered.join(next_values, ["id", "place"], "left")
