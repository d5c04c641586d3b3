"""Tables that support partition-level reads and overwrites."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtally.runtime import create_local_dataframe
from railtally.sources import files

# An input split written to this many partitions still produces megabyte-sized files.
MAX_FILES_PER_TASK = 32


@dataclass(frozen=True)
class PartitionedTable:
    """A file-based table with an explicit schema. "Keys" are values of its first partition column."""

    spark: SparkSession
    path: str
    schema: StructType
    partitioned_by: Sequence[str]
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def folders(self) -> dict[str, str]:
        """Map each existing key, as a string, to its partition directory."""
        prefix = f"{self.partitioned_by[0]}="
        names = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith(prefix)
        ]
        return {
            unquote(name.removeprefix(prefix)): f"{self.path}/{name}" for name in names
        }

    def holds(self, *values: object) -> bool:
        """Return whether a partition exists. Pass one value per partition column; values are not path-escaped."""
        segments = [
            f"{column}={value}"
            for column, value in zip(self.partitioned_by, values, strict=True)
        ]
        return files.exists(self.spark, "/".join([self.path, *segments]))

    def read(self, keys: Iterable | None = None) -> DataFrame:
        """Read the given keys, or all rows. Other keys' files are never listed. A missing table reads as empty."""
        if keys is None:
            paths = [self.path] if self.folders() else []
        else:
            paths = self._folders_of(keys)
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, **self.options, **self.read_options
        )
        return reader.load(paths, self.file_format).select(self.schema.names)

    def replace(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        `regroup` rebalances the rows into evenly sized files, splitting large partitions across tasks. Skip this
        shuffle for rows read directly from a scan that are already grouped by partition or span few partitions.
        """
        self._write(df, "overwrite", regroup)

    def append(self, df: DataFrame, regroup: bool = True) -> None:
        """Append rows to their partitions. See `replace` for `regroup`."""
        self._write(df, "append", regroup)

    def replace_with_nothing(self, keys: Iterable) -> None:
        """Truncate the partitions for the given keys, skipping any that do not exist."""
        if requested_keys := set(map(str, keys)):
            self.write_empty(requested_keys.intersection(self.folders()))

    def write_empty(self, keys: Iterable[str]) -> None:
        """Write an empty partition for each key. New keys must be valid in a directory name without escaping."""
        existing_dirs = self.folders()
        for key in keys:
            partition_dir = existing_dirs.get(
                key, f"{self.path}/{self.partitioned_by[0]}={key}"
            )
            empty_df = create_local_dataframe(self.spark, [], self.schema).drop(
                self.partitioned_by[0]
            )
            writer = empty_df.write.options(
                partitionOverwriteMode="static", **self.options
            )
            writer.save(
                partition_dir,
                self.file_format,
                "overwrite",
                list(self.partitioned_by[1:]),
            )

    def _write(self, df: DataFrame, mode: str, regroup: bool) -> None:
        df = df.select(self.schema.names)
        if regroup:
            df = df.hint("rebalance", *self.partitioned_by)
        writer = df.write.options(partitionOverwriteMode="dynamic", **self.options)
        writer.save(self.path, self.file_format, mode, list(self.partitioned_by))

    def _folders_of(self, keys: Iterable) -> list[str]:
        requested_keys = set(map(str, keys))
        return (
            [path for key, path in self.folders().items() if key in requested_keys]
            if requested_keys
            else []
        )
