"""Select the dates that a job processes."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The upstream service keeps correcting data for about this many days, so each nightly run refetches them.
LOOKBACK_DAYS = 2


def days_before(as_of: date, lookback_days: int = LOOKBACK_DAYS) -> list[date]:
    """Return the `lookback_days` dates before `as_of`, oldest first."""
    return [as_of - timedelta(days=offset) for offset in range(lookback_days, 0, -1)]


def collect_distinct_dates(df: DataFrame, date_col: str = "ingest_date") -> list[date]:
    """Return a column's distinct non-null dates, sorted. Dates have low cardinality, so collecting them is safe."""
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())


def filter_by_dates(
    df: DataFrame, dates: Sequence[date] | None, date_col: str = "ingest_date"
) -> DataFrame:
    """Filter rows to `dates`, or return all rows if it is None. The filter prunes partitions at planning time."""
    return df if dates is None else df.filter(F.col(date_col).isin(list(dates)))
