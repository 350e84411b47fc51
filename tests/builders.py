"""Test data builders for fleet rows, Parquet tables and sensor files."""

import random
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import FEATURES
from hangarcast.model.tree import Node, Tree
from hangarcast.operators.sensors import with_day
from hangarcast.runtime import create_local_df
from hangarcast.sources.tables import SCHEMAS

AIRCRAFT = "AB-CDE"
OTHER_AIRCRAFT = "FG-HIJ"
HEADER_LINE = "date;series;value\n"

# A sensor mean above 65 raises an alert (p = 0.9), unless flight hours are at most 2, which gives a tie (p = 0.5).
SMALL_TREE = Tree(
    [
        Node("T", "avg_sensor_val", 65.0, 86, 34),
        Node.leaf("TL", 80, 20),
        Node("TR", "flighthours", 2.0, 6, 14),
        Node.leaf("TRL", 5, 5),
        Node.leaf("TRR", 1, 9),
    ]
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int | None) -> date | None:
    """Return the date `offset` days after day 0 (Monday, 2024-02-26)."""
    return None if offset is None else date(2024, 2, 26) + timedelta(days=offset)


def timestamp_at(offset: float | None) -> datetime | None:
    """Return the timestamp `offset` days after the start of day 0."""
    return (
        None
        if offset is None
        else datetime.combine(day(0), time()) + timedelta(days=offset)
    )


def reading(at, value=60.0, aircraft=AIRCRAFT, series="egt", received=None) -> tuple:
    """Build a `sensor_readings` row. `received` defaults to the measurement time."""
    return (
        aircraft,
        timestamp_at(at),
        series,
        value,
        timestamp_at((at or 0) if received is None else received),
    )


def flown(
    on, hours=5.0, cycles="2", delays="0", aircraft=AIRCRAFT, loaded=None
) -> tuple:
    """Build an `aircraftutilization` row. `loaded` defaults to the end of the row's day."""
    counts = (
        None if count is None else Decimal(count) for count in (cycles, delays, "0")
    )
    return (
        aircraft,
        day(on),
        hours,
        *counts,
        timestamp_at((on or 0) + 1 if loaded is None else loaded),
    )


def interruption_row(
    at, kind="Safety", subsystem="3453", aircraft=AIRCRAFT, recorded=None, eventid=1
) -> tuple:
    """Build an `operationinterruption` row. `recorded` defaults to the start time."""
    return (
        eventid,
        aircraft,
        subsystem,
        timestamp_at(at),
        kind,
        "",
        timestamp_at((at or 0) if recorded is None else recorded),
    )


def request_row(
    request_id: int, on: int | str | None, aircraft=AIRCRAFT, asked=100.0
) -> tuple:
    """Build a `scoring_requests` row. `on` is a day offset or a raw date string."""
    return (
        request_id,
        aircraft,
        str(day(on)) if isinstance(on, int) else on,
        timestamp_at(asked),
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the named fleet table's schema, adding the day column for sensor readings."""
    df = create_local_df(spark, rows, SCHEMAS[name])
    return with_day(df) if name == "sensor_readings" else df


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each named table in `data_dir`."""
    for name, rows in tables.items():
        columns = (column.split() for column in SCHEMAS[name].split(", "))
        schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        staging_path = data_dir / f"{name}.parquet" / ".draft"
        staging_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(records, schema), staging_path)
        # Rename atomically so that a running stream never sees a partially written file.
        staging_path.rename(staging_path.with_name(f"{uuid.uuid4().hex}.parquet"))
    return str(data_dir)


def write_files(data_dir: Path, files: Mapping[str, str]) -> str:
    """Write text files to `data_dir`, preserving their line endings."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (data_dir / name).write_bytes(content.encode())
    return str(data_dir)


def random_tree(seed: int, depth: int) -> Tree:
    """Build a full binary tree with random splits, some of which contradict their ancestors' splits."""
    rng = random.Random(seed)
    feature_ranges = dict(
        zip(FEATURES, [(0, 12), (0, 4), (0, 2), (55, 70)], strict=True)
    )

    def build_subtree(path: str) -> list[Node]:
        if len(path) > depth:
            return [Node.leaf(path, rng.randint(1, 6), rng.randint(0, 6))]
        left = build_subtree(path + "L")
        right = build_subtree(path + "R")
        feature = rng.choice(FEATURES)
        counts = (
            left[0].negatives + right[0].negatives,
            left[0].positives + right[0].positives,
        )
        return [
            Node(path, feature, float(rng.randint(*feature_ranges[feature])), *counts),
            *left,
            *right,
        ]

    return Tree(build_subtree("T"))
