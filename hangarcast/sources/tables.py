"""Fleet Parquet tables, validated reads from any source, and table writers."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, count, xxhash64
from pyspark.sql.types import StructType

from hangarcast.domain import AIRCRAFT_DAY_KEYS
from hangarcast.errors import SourceError
from hangarcast.sources import filesystem

SCHEMAS = {
    "sensor_files": "file_name string, content string, arrived_at timestamp_ntz",
    "sensor_readings": (
        "aircraftid string, read_at timestamp_ntz, series string, value double, received_at timestamp_ntz"
    ),
    "aircraftutilization": (
        "aircraftid string, timeid date, flighthours double, flightcycles decimal(10,2), "
        "delays decimal(10,2), cancellations decimal(10,2), loaded_at timestamp_ntz"
    ),
    "operationinterruption": (
        "eventid bigint, aircraftregistration string, subsystem string, starttime timestamp_ntz, "
        "kind string, remarks string, recorded_at timestamp_ntz"
    ),
    "scoring_requests": "request_id bigint, aircraftid string, date_text string, requested_at timestamp_ntz",
    "training_rows": (
        "row_id bigint, flighthours double, flightcycles int, delays int, avg_sensor_val double, label string"
    ),
    "stored_tree": "node string, feature string, threshold double, negatives bigint, positives bigint",
}

# These columns are optional because no job reads them.
_OPTIONAL_COLUMNS = ("cancellations", "remarks")
# Substrings of Spark error messages that indicate a file or database read failure.
_READ_ERROR_MARKERS = ("FAILED_READ_FILE", "FAILED_JDBC", "JDBCRDD")

# By default, a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class Source(Protocol):
    """A readable table source. Its string representation appears in errors and must not expose credentials."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the table."""


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or folder. If `schema` is omitted, it is inferred from the files."""

    path: str
    schema: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. Declared columns missing from the files are dropped rather than filled with nulls."""
        with failures_of(self):
            if not self.schema:
                return spark.read.parquet(self.path)
            df = spark.read.schema(self.schema).parquet(self.path)
            file_columns = filesystem.sample_parquet_columns(df)
        return (
            df
            if file_columns is None
            else df.drop(
                *(name for name in df.columns if name.lower() not in file_columns)
            )
        )

    def __str__(self) -> str:
        return self.path


@contextmanager
def failures_of(source: Source) -> Iterator[None]:
    """Wrap Spark errors in a `SourceError` that names the source and preserves the cause."""
    try:
        yield
    except (PySparkException, Py4JError) as exc:
        raise SourceError(f"Cannot read {source}") from exc


@contextmanager
def failures_while_reading(*sources: Source | str) -> Iterator[None]:
    """Wrap read failures in a `SourceError`, for actions that also compute and write. Other errors propagate."""
    try:
        yield
    except (PySparkException, Py4JError) as exc:
        if not any(marker in str(exc) for marker in _READ_ERROR_MARKERS):
            raise
        raise SourceError(f"Cannot read one of {', '.join(map(str, sources))}") from exc


def read_columns(
    spark: SparkSession, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Read `columns` from a source. Raise `SourceError` if it is unreadable or a column is missing."""
    df = source.read(spark)
    try:
        return df.select(*columns)
    except PySparkException as exc:
        raise SourceError(
            f"{source} needs the columns {list(columns)} but has {df.columns}"
        ) from exc


def require_columns_in_all_files(rows: DataFrame, source: Source) -> None:
    """Raise `SourceError` if any Parquet file of the source lacks a column of `rows`. This scans those columns.

    A missing column reads as nulls, so only files with an all-null column have their schema checked.
    The scan is worthwhile for the maintenance log, where lost entries would look like days without interruptions.
    """
    if filesystem.count_input_files(rows) < 2:
        return
    has_all_null_column = array_contains(array(*map(count, rows.columns)), 0).alias(
        "is_suspect"
    )
    with failures_of(source):
        suspect_files = (
            rows.groupBy("_metadata.file_path")
            .agg(has_all_null_column)
            .filter("is_suspect")
        )
        for uri, _ in suspect_files.toLocalIterator():
            file_columns = filesystem.read_file_columns(rows.sparkSession, uri)
            if missing := [
                name for name in rows.columns if name.lower() not in file_columns
            ]:
                raise SourceError(f"{uri} lacks the columns {missing}")


@dataclass(frozen=True)
class FleetTables:
    """A folder that stores each fleet table as `<name>.parquet`, with the schema defined in `SCHEMAS`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path, which may be a single file or a folder."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def source(self, name: str) -> ParquetSource:
        """Return the table as a source that jobs can re-read on demand."""
        return ParquetSource(self.path(name), SCHEMAS[name])

    def read(self, name: str) -> DataFrame:
        """Read the table. Raise `SourceError` if it is unreadable or a required column is missing."""
        df = self.source(name).read(self.spark)
        if missing := set(StructType.fromDDL(SCHEMAS[name]).names) - {
            *df.columns,
            *_OPTIONAL_COLUMNS,
        }:
            raise SourceError(f"{self.path(name)} lacks the columns {sorted(missing)}")
        if name == "operationinterruption":
            require_columns_in_all_files(df.drop(*_OPTIONAL_COLUMNS), self.source(name))
        return df

    def stream(self, name: str, batch_bytes: int | None = None) -> DataFrame:
        """Stream the table's existing and new files, oldest first. `batch_bytes` limits the micro-batch size."""
        table_exists = filesystem.exists(self.spark, self.path(name))
        reader = self.spark.readStream.schema(
            self.read(name).schema if table_exists else SCHEMAS[name]
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # A file stream requires a folder or a glob; using a glob also supports single-file tables.
        return reader.options(**UNLIMITED_FILE_AGE_OPTIONS).parquet(
            self.path(f"{{{name}}}")
        )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back. Raise `OutputError` if `path` holds anything else."""
    output_patterns = [
        r"part-\d+-.*\.parquet",
        *(f"{column}=.*" for column in partition_by),
    ]
    filesystem.require_replaceable(rows.sparkSession, path, output_patterns)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_by_aircraft(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with a few files, range-partitioned and sorted by aircraft and day.

    Each file covers its own key range, so lookups can skip the others using min/max statistics. Only
    heavily skewed aircraft-days are split across files, by row hash.
    """
    partitioned_df = rows.repartitionByRange(
        *AIRCRAFT_DAY_KEYS, xxhash64(*rows.columns)
    )
    return write_table(partitioned_df.sortWithinPartitions(*AIRCRAFT_DAY_KEYS), path)
