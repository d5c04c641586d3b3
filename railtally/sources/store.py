"""Definitions of the tables that the jobs maintain under one root directory."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from railtally import schemas
from railtally.functions.envelope import PLANNED_RECORD_SCHEMA
from railtally.runtime import new_scratch_path
from railtally.schemas import BIGINT, DATE, INT, STRING, TIME, struct
from railtally.sources.history import HistoryTable
from railtally.sources.partitions import PartitionedTable

_WINDOW_EVENTS = struct(
    struct(fetched_at=TIME, ingest_date=DATE, window_hour=INT), schemas.EVENT
)
_PLANNED_RECORDS = struct(
    struct(document_id=BIGINT, record_no=INT, snapshot_date=DATE, source=STRING),
    PLANNED_RECORD_SCHEMA,
)
_SNAPSHOT_SAVES = struct(
    snapshot_date=DATE,
    source=STRING,
    documents=BIGINT,
    total_records=BIGINT,
    modified_at=TIME,
)

# Standard CSV that preserves whitespace, newlines and microseconds. Null is an empty field; an empty string is "".
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Spark also reads "" as null by default, so set `nullValue` to a sentinel that never occurs in the data.
_LOSSLESS_CSV_READ_OPTIONS = {"multiLine": "true", "nullValue": "\x00null\x00"}


class Store:
    """Catalog of table locations and partitioning. `root` is any path or URI that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

        self.raw_days = self.table(
            "raw/announcements", schemas.RAW_DAYS, "ingest_date", "kind"
        )
        self.window_events = self.table(
            "raw/in_window", _WINDOW_EVENTS, "ingest_date", "fetched_at"
        )
        self.quarantine = self.table(
            "raw/quarantine", schemas.DELIVERIES, "ingest_date", "fetched_at"
        )
        self.snapshots = self.table(
            "raw/planned",
            _PLANNED_RECORDS,
            "snapshot_date",
            "source",
            file_format="json",
        )
        self.snapshot_saves = self.table(
            "raw/planned_saves", _SNAPSHOT_SAVES, "snapshot_date", "source"
        )

        self.daily_trips = self.table(
            "curated/daily_trips", schemas.DAILY_TRIPS, "ingest_date"
        )
        self.canceled_trips = self.table(
            "curated/canceled_trips", schemas.DAILY_TRIPS, "ingest_date"
        )
        self.day_files_path = f"{self.root}/curated/day_files"
        self.history = HistoryTable(spark, f"{self.root}/curated/trip_history.parquet")
        self.planned_trips = self.table(
            "curated/planned_trips.parquet", schemas.PLANNED_TRIPS, "snapshot_date"
        )
        self.latest_planned_path = f"{self.root}/curated/planned_trips_latest.parquet"

        self.report_path = f"{self.root}/reports/punctuality"
        self.model_path = f"{self.root}/models/delay"
        self.predictions = self.table(
            "curated/past_predictions.parquet", schemas.SCORED_TRIPS, "run_id"
        )
        self.high_risk = self.table(
            "predictions/highrisk", schemas.SCORED_TRIPS, "run_id"
        )
        self.high_risk_csv = self.table(
            "predictions/highrisk_csv",
            schemas.PREDICTIONS,
            "run_id",
            file_format="csv",
            options=_LOSSLESS_CSV_OPTIONS,
            read_options=_LOSSLESS_CSV_READ_OPTIONS,
        )

        self.hourly_traffic = self.table(
            "live/hourly_traffic", schemas.HOURLY_TRAFFIC, "event_date"
        )
        self.daily_punctuality = self.table(
            "live/daily_punctuality", schemas.DAILY_PUNCTUALITY, "trip_start_date"
        )
        self.live_predictions = self.table(
            "live/predictions", schemas.LIVE_PREDICTIONS, "snapshot_date", "batch_id"
        )
        self.alerts = self.table(
            "live/alerts", schemas.LIVE_PREDICTIONS, "snapshot_date", "batch_id"
        )
        self.matched_pairs = self.table(
            "live/matched_pairs", schemas.MATCHED_PAIRS, "trip_start_date", "batch_id"
        )
        self.prediction_accuracy = self.table(
            "live/accuracy", schemas.PREDICTION_ACCURACY, "trip_start_date"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def table(
        self, name: str, schema: StructType, *partitioned_by: str, **settings
    ) -> PartitionedTable:
        """Return a partitioned table at a path relative to the root."""
        return PartitionedTable(
            self.spark, f"{self.root}/{name}", schema, partitioned_by, **settings
        )
