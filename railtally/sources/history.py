"""The trip history table, partitioned by date and sorted by train within each date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railtally import schemas
from railtally.operators.conform import add_missing_columns
from railtally.operators.days import collect_distinct_dates
from railtally.sources import files
from railtally.sources.partitions import PartitionedTable

PUBLISH_SORT_COLUMNS = ["trip_start_date", "advertised_train_ident"]


class HistoryTable:
    """Trips with their source `file_name`, which is the tiebreaker in later merges."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._dates = PartitionedTable(
            spark, path, schemas.HISTORY, ["trip_start_date"]
        )
        # Table readers ignore directories that start with an underscore.
        self._staged_rows = f"{path}/_rewrite/rows"
        self._state = f"{path}/_rewrite/state"

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read trips for the given dates, or all trips. `merge_action` defaults to 'kept' for trips never merged."""
        return self._dates.read(dates).fillna({"merge_action": "kept"})

    def overwrite(self, trips: DataFrame, dates: Iterable[date] | None = None) -> None:
        """Overwrite the whole table. The old data stays readable until the new data is fully written.

        The range-partitioned sort spreads a skewed date across tasks. Pass `dates` to avoid evaluating `trips` twice.
        """
        self.recover()
        if stale_dates := set(self._dates.folders()):
            stale_dates -= set(
                map(
                    str,
                    (
                        collect_distinct_dates(trips, "trip_start_date")
                        if dates is None
                        else dates
                    ),
                )
            )
        self._dates.replace(
            add_missing_columns(trips, schemas.HISTORY).orderBy(PUBLISH_SORT_COLUMNS),
            regroup=False,
        )
        self._dates.replace_with_nothing(stale_dates)

    def rewrite_dates(self, trips: DataFrame) -> None:
        """Overwrite date partitions with trips derived from this table.

        Partition overwrite is not atomic, so an interruption could lose the only copy of those trips.
        The new rows are fully staged first so that `recover` can complete the write.
        """
        trips.orderBy(PUBLISH_SORT_COLUMNS).write.parquet(
            self._staged_rows, "overwrite"
        )
        files.write_text(self.spark, self._state, "staged")
        self._publish()

    def recover(self) -> None:
        """Complete an interrupted rewrite. Call this before reading the table for the next rewrite."""
        if files.read_text(self.spark, self._state) == "staged":
            self._publish()

    def _publish(self) -> None:
        staged = self.spark.read.schema(schemas.HISTORY).parquet(self._staged_rows)
        self._dates.replace(
            staged.sortWithinPartitions(PUBLISH_SORT_COLUMNS), regroup=False
        )
        files.write_text(self.spark, self._state, "published")
