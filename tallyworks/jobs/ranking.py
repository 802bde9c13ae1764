"""Incrementally maintain the full monthly ranking of all communities."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.charts import count_by_month, build_monthly_ranking
from tallyworks.sources.dumps import DumpFiles, parse_comments
from tallyworks.sources.versioned import VersionedTable, part_name
from tallyworks.sources.workspace import materialize


class StoredRanking:
    """A table of `n`, `pos` and `prev_pos` keyed by `period` and `community`, partitioned by month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "period date, community string, n long, pos long, prev_pos long"
        self.table = VersionedTable(spark, f"{folder}/ranking", "period", schema)

    def take_in(
        self, dumps: DumpFiles, candidates: Collection[str] | None = None
    ) -> list[str]:
        """Ingest the unprocessed dumps among `candidates` (all dumps by default) and return their names.

        The names are committed atomically with the counts, so an interrupted run cannot skip or double-count a dump.
        """
        processed = self.table.notes.get("dumps", [])
        pending = [
            name
            for name in dumps.names()
            if name not in processed and (candidates is None or name in candidates)
        ]
        if pending:
            counts = count_by_month(
                parse_comments(dumps.lines(pending), ["subreddit", "created_utc"])
            )
            self.update(materialize(counts), F.sum, dumps=processed + pending)
        return pending

    def update(
        self, counts: DataFrame, agg_func: Callable[[str], Column], **metadata
    ) -> set[str]:
        """Merge counts into the table and return the rewritten partitions: each input month and the month after it."""
        month_columns = [
            part_name(F.add_months("period", offset)) for offset in (-1, 0, 1)
        ]
        months = counts.select(*month_columns).distinct().collect()
        affected = {month for _, *changed in months for month in changed}
        existing = self.table.read(
            affected | {previous for previous, *_ in months}
        ).select("period", "community", "n")
        totals = (
            existing.unionByName(counts)
            .groupBy("period", "community")
            .agg(agg_func("n").alias("n"))
        )
        self.table.replace(
            build_monthly_ranking(totals).filter(self.table.part.isin(*affected)),
            affected,
            **metadata,
        )
        return affected
