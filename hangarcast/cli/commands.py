"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import LabelRule
from hangarcast.errors import HangarcastError, MissingInputError
from hangarcast.model.training import TreeSettings
from hangarcast.operators.sensors import with_day
from hangarcast.plans import ingest
from hangarcast.plans.jobs import classify_case
from hangarcast.plans.workflow import Workflow
from hangarcast.queries.catalog import QUERIES
from hangarcast.queries.fleet import FleetInputs
from hangarcast.sources.tables import write_table
from hangarcast.streaming.daily_means import SensorFolderMeans
from hangarcast.streaming.retraining import (
    RetrainingStream,
    ScoringAndRetrainingStreams,
)
from hangarcast.streaming.running import await_all

ALL_JOBS = "all"
MAX_DISPLAY_ROWS = 50

# Optional parameters accepted by some built-in queries, as name -> (argument type, help text).
QUERY_OPTIONS = {
    "model_path": (str, "the model to apply, if not the folder's stored_tree"),
    "model_folder": (str, "where to save the fitted model"),
    "table": (
        str,
        "where to keep the query's table; streams and merges resume from it",
    ),
    "interval": (str, "streams: keep running and look this often, such as '1 minute'"),
    "batch_bytes": (int, "streams: read at most this many bytes per micro-batch"),
    "stuck_values": (
        lambda text: list(map(float, text.split(","))),
        "what stuck sensors report, such as 0,999.9",
    ),
}


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a core job by its code, or all three in sequence."""
    workflow = Workflow(
        spark,
        options.output,
        sensor_folder=options.sensors,
        utilization=options.utilization,
        interruptions=options.interruptions,
        requests=options.requests,
        rule=LabelRule(options.subsystem, tuple(options.kinds), options.horizon_days),
        settings=TreeSettings(options.max_depth, options.max_bins),
        seed=options.seed,
        file_format=options.file_format,
        single_file=options.single_file,
        strict_header=options.strict_header,
        settled_only=options.settled_only,
        spark_ml_folder=options.spark_ml_model,
        on_missing=options.on_missing,
    )
    if options.job == ALL_JOBS:
        workflow.run_all(resume=not options.restart)
    else:
        workflow.run(options.job)


def classify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the predicted label for one aircraft and date; fail if input data is missing."""
    result = classify_case(
        spark,
        options.sensors,
        options.utilization,
        options.model,
        options.aircraft,
        options.date,
    )
    row = result.rows.first()
    if row.verdict is None:
        raise MissingInputError(
            f"There is no verdict on {options.aircraft} for {options.date}: {row.status}"
        )
    print(row.verdict)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the sensor files into a single typed table."""
    if options.quarantine:
        ingest.quarantine_sensor_lines(
            spark, options.sensors, options.output, options.quarantine
        )
    else:
        ingest.ingest_sensor_folder(spark, options.sensors, options.output)


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the name, header and data of every file in the sensor directory."""
    _write_or_show(
        ingest.audit_sensor_folder(spark, options.sensors, options.strict),
        options.output,
    )


def snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Snapshot the utilization table and the maintenance log from their source databases."""
    ingest.snapshot_databases(
        spark, options.utilization, options.interruptions, options.output
    )


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a table of daily means as new sensor files arrive."""
    SensorFolderMeans(spark, options.output).run(options.sensors, options.interval)


def retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retrain as readings arrive, and save each tree that outperforms the current model."""
    fleet = FleetInputs(spark, options.data)
    readings = with_day(fleet.stream("sensor_readings"))
    sources = fleet.source("aircraftutilization"), fleet.source("operationinterruption")
    retraining = RetrainingStream(
        spark, options.table, history_weeks=options.history_weeks
    )
    await_all(
        retraining.start(readings, *sources, options.model_folder, options.interval)
    )


def follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score new readings and retrain on them concurrently, switching to each new model."""
    fleet = FleetInputs(spark, options.data)
    streams = ScoringAndRetrainingStreams(
        spark, options.output, history_weeks=options.history_weeks
    ).start(
        with_day(fleet.stream("sensor_readings")),
        fleet.source("aircraftutilization"),
        fleet.source("operationinterruption"),
        fleet.model_path(options.model_path),
        options.interval,
        options.retrain_interval,
    )
    await_all(*streams)


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a directory of fleet tables."""
    query = QUERIES[options.name]
    query_kwargs = {
        name: getattr(options, name)
        for name in QUERY_OPTIONS
        if getattr(options, name) is not None
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise HangarcastError(
            f"{options.name} doesn't take {', '.join(map(flag_of, sorted(unsupported)))}"
        )
    _write_or_show(query(spark, options.data, **query_kwargs), options.output)


def flag_of(parameter: str) -> str:
    """Return the CLI flag for a query parameter."""
    return "--" + parameter.replace("_", "-")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        write_table(df, output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
