"""Cache each ticker's latest bars in a small table so incremental runs avoid full history scans."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barwright.operators.bars import get_latest_records
from barwright.operators.windows import repartition_by_ticker
from barwright.schemas import DAILY_KEY
from barwright.sources.catalog import Table
from barwright.sources.store import Store


class RecentBars(NamedTuple):
    """A cache of each ticker's latest ``count`` bars in ``source``, regardless of age.

    The selected ``columns`` are stored in ``table``.
    """

    source: Table
    table: Table
    columns: tuple[str, ...]
    count: int

    def read(self, store: Store) -> DataFrame:
        """Return the cached bars plus any source rows added since. May contain duplicates.

        Returns the full source if the cache has not been built yet or the source was overwritten.
        """
        changes = store.changes(self.source, since_build_of=self.table)
        new_bars = changes.rows.select(*self.columns)
        return (
            new_bars
            if changes.is_whole_table
            else new_bars.union(store.read(self.table))
        )

    def advance(self, store: Store) -> None:
        """Update the cache with new source bars. Skipping this affects performance, not results."""
        source_versions = store.version_numbers(self.source)
        if (
            store.exists(self.source)
            and source_versions != store.version(self.table).built_from
        ):
            recency_rank = expr(
                "dense_rank() OVER (PARTITION BY ticker ORDER BY date DESC)"
            )
            recent = (
                repartition_by_ticker(self.read(store))
                .withColumn("age", recency_rank)
                .filter(f"age <= {self.count}")
            )
            bars = get_latest_records(recent.drop("age"), DAILY_KEY, "updated")
            store.replace(self.table, bars, built_from=source_versions)
