"""The three core jobs: build the training set, train the model, and classify."""

import logging
import time
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, when

from hangarcast.domain import (
    AIRCRAFT_DAY_KEYS,
    DEFAULT_LABEL_RULE,
    FEATURES,
    SENSOR_FEATURE,
    LabelRule,
)
from hangarcast.errors import InvalidFeaturesError, MissingInputError
from hangarcast.functions.measures import all_finite
from hangarcast.functions.weeks import build_day_range_filter, collect_distinct_days
from hangarcast.model.spark_ml import from_spark_model
from hangarcast.model.store import load_tree, save_spark_ml_model, save_tree
from hangarcast.model.training import DEFAULT_SETTINGS, TreeSettings, fit_spark_models
from hangarcast.model.tree import Tree
from hangarcast.operators.features import count_invalid_inputs, with_num_label
from hangarcast.operators.labels import (
    LOG_COLUMNS,
    build_labelled_rows_from_means,
    drop_immature_labels,
)
from hangarcast.operators.scoring import SCORED, answer_cases, parse_requests
from hangarcast.operators.sensors import daily_means, drop_null_keys
from hangarcast.operators.splits import (
    DEFAULT_SEED,
    DEFAULT_WEIGHTS,
    TRAIN,
    VALIDATION,
    random_split_column,
)
from hangarcast.operators.tree_reports import leaf_score_areas, leaf_score_counts
from hangarcast.operators.utilization import (
    UTILIZATION_COLUMNS,
    select_utilization_features,
)
from hangarcast.plans.ingest import audit_sensor_folder
from hangarcast.runtime import cached, create_local_df
from hangarcast.sources.database import JdbcSource
from hangarcast.sources.sensor_folder import many_small_files, read_sensor_readings
from hangarcast.sources.tables import (
    ParquetSource,
    Source,
    failures_while_reading,
    read_columns,
    require_columns_in_all_files,
    write_table,
)
from hangarcast.sources.training_set import (
    FileFormat,
    read_training_set,
    write_training_set,
)

logger = logging.getLogger(__name__)

ANSWER_COLUMNS = ("status", SENSOR_FEATURE, "probability", "prediction", "verdict")
REQUEST_COLUMNS = ("request_id", "aircraftid", "date_text")

# How training handles rows with missing features.
OnMissing = Literal["skip", "fail"]
ON_MISSING = get_args(OnMissing)

_MEANS_SCHEMA = "aircraftid string, timeid date, avg_sensor_val double"
_TRAINING_REPORT_SCHEMA = (
    "used_rows bigint, skipped_rows bigint, train_rows bigint, validation_rows bigint, "
    "roc_raw double, pr_raw double, roc_prob double, pr_prob double"
)


class JobResult(NamedTuple):
    """A completed job's output, elapsed time and input validation results, if any."""

    rows: DataFrame
    seconds: float
    check: Sequence[Row] = ()


def build_training_set(
    spark: SparkSession,
    sensor_folder: str,
    utilization: Source,
    log: Source,
    training_folder: str,
    rule: LabelRule = DEFAULT_LABEL_RULE,
    *,
    file_format: FileFormat = "csv",
    single_file: bool = False,
    strict_header: bool = False,
    settled_only: bool = False,
    means_table: str | None = None,
) -> JobResult:
    """Job 1: write the labelled training set, overwriting any existing one, and read it back.

    With `strict_header`, a sensor file with an unexpected header fails the job instead of being read
    by position. With `settled_only`, days whose label horizon extends past the end of the log are dropped.
    With `means_table`, the intermediate daily sensor means are also written to that table. Raises
    `SourceError` if a source is unreadable or missing a column.
    """
    start_time = time.monotonic()
    means_df = daily_means(drop_null_keys(read_sensor_readings(spark, sensor_folder)))
    utilization_df = read_columns(spark, utilization, UTILIZATION_COLUMNS)
    log_df = read_columns(spark, log, LOG_COLUMNS)
    require_columns_in_all_files(log_df, log)
    if strict_header:
        audit_sensor_folder(spark, sensor_folder, strict=True)
    with many_small_files(spark), failures_while_reading(
        sensor_folder, utilization, log
    ):
        if means_table:
            means_df = write_table(means_df, means_table)
        labelled_df = build_labelled_rows_from_means(
            means_df, utilization_df, log_df, rule
        )
        if settled_only:
            labelled_df = drop_immature_labels(labelled_df, log_df, rule.horizon_days)
        write_training_set(labelled_df, training_folder, file_format, single_file)
    return _finish_job(
        f"Wrote the training set to {training_folder}",
        read_training_set(spark, training_folder),
        start_time,
    )


def train_model(
    spark: SparkSession,
    training_set: str | DataFrame,
    model_folder: str,
    settings: TreeSettings = DEFAULT_SETTINGS,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    spark_ml_folder: str | None = None,
    on_missing: OnMissing = "skip",
) -> JobResult:
    """Job 2: randomly split the training set, fit and save the tree, and report its validation AUCs.

    `training_set` is job 1's output folder or a DataFrame with the same columns. With `on_missing="skip"`,
    rows with a missing feature are dropped and counted. With `"fail"`, the input is validated first, and any
    such row raises `InvalidFeaturesError`. A run that aborts or has no rows leaves the saved model unchanged.

    With `spark_ml_folder`, the tree is fitted as a `DecisionTreeClassificationModel` and also saved
    there, for consumers that load it with Spark ML.
    """
    start_time = time.monotonic()
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}, not {on_missing!r}")
    if not isinstance(training_set, DataFrame):
        training_set = read_training_set(spark, training_set)
    invalid_counts = _require_features(training_set) if on_missing == "fail" else ()
    if spark_ml_folder:
        settings = replace(settings, merge_leaves=True)
    split_col = when(all_finite(*FEATURES), random_split_column(weights, seed))
    with cached(
        with_num_label(training_set).select(
            *FEATURES, "num_label", split_col.alias("part")
        )
    ) as split_df:
        models = fit_spark_models(
            split_df.filter(col("part") == TRAIN), ["num_label"], settings
        )
        tree = from_spark_model(models[0]) if models else Tree.untrained()
        non_train_counts_df = leaf_score_counts(
            split_df.filter(~col("part").eqNullSafe(TRAIN)), tree, "part"
        )
        leaf_counts = non_train_counts_df.collect()
    skipped_count = sum(
        leaf.positives + leaf.negatives for leaf in leaf_counts if leaf.part is None
    )
    validation_counts_df = create_local_df(
        spark,
        (leaf for leaf in leaf_counts if leaf.part == VALIDATION),
        non_train_counts_df.schema,
    )
    prob_metrics, raw_metrics = sorted(leaf_score_areas(validation_counts_df).collect())
    save_tree(spark, tree, model_folder)
    if spark_ml_folder and models:
        save_spark_ml_model(spark, models[0], spark_ml_folder)
    counts = (
        tree.root.size + prob_metrics.row_count,
        skipped_count,
        tree.root.size,
        prob_metrics.row_count,
    )
    report_df = create_local_df(
        spark,
        [
            (
                *counts,
                raw_metrics.roc_area,
                raw_metrics.pr_area,
                prob_metrics.roc_area,
                prob_metrics.pr_area,
            )
        ],
        _TRAINING_REPORT_SCHEMA,
    )
    summary = (
        f"Fitted {tree} for {model_folder}; {skipped_count} rows skipped; validation ROC area {prob_metrics.roc_area} and "
        f"precision-recall area {prob_metrics.pr_area} (by raw leaf count: {raw_metrics.roc_area} and {raw_metrics.pr_area})"
    )
    return _finish_job(summary, report_df, start_time)._replace(check=invalid_counts)


def classify_case(
    spark: SparkSession,
    sensor_folder: str,
    utilization: Source,
    model_path: str,
    aircraft: str,
    day: date,
) -> JobResult:
    """Job 3 for a single aircraft-day: return its prediction, or a `status` identifying the missing input.

    Only that aircraft's sensor files are read, and the filter is pushed down to `utilization`;
    a JDBC source is queried over a single connection.
    """
    start_time = time.monotonic()
    tree = load_tree(spark, model_path)
    if isinstance(utilization, JdbcSource):
        utilization = replace(utilization, connections=1, predicates=())
    key_filter = (col("aircraftid") == aircraft) & (col("timeid") == day)
    result_df = answer_cases(
        create_local_df(spark, [(aircraft, day)], "aircraftid string, timeid date"),
        read_sensor_readings(spark, sensor_folder, [aircraft]).filter(key_filter),
        select_utilization_features(
            read_columns(spark, utilization, UTILIZATION_COLUMNS)
        ).filter(key_filter),
        tree,
    ).select(*AIRCRAFT_DAY_KEYS, *ANSWER_COLUMNS)
    with many_small_files(spark):
        (result,) = result_df.collect()
    outcome = (
        f"{result.verdict} (probability {result.probability:.3f})"
        if result.status == SCORED
        else result.status
    )
    return _finish_job(
        f"{aircraft} on {day}: {outcome}",
        create_local_df(spark, [result], result_df.schema),
        start_time,
    )


def classify_requests(
    spark: SparkSession,
    sensor_folder: str,
    utilization: Source,
    model_path: str | None,
    requests: Source,
    answers_table: str,
    means_table: str | None = None,
) -> JobResult:
    """Job 3 for a table of requests: write one result per request and read the results back.

    If the `means_table` just written by job 1 is given, no sensor files are read. A `model_path` of None
    means there was no training data, which is only valid if there are no rows to score either.
    """
    start_time = time.monotonic()
    tree = Tree.untrained() if model_path is None else load_tree(spark, model_path)
    requests_df = read_columns(spark, requests, REQUEST_COLUMNS)
    utilization_df = read_columns(spark, utilization, UTILIZATION_COLUMNS)
    if means_table:
        # Treating the daily mean as a single reading gives the same result as using the raw readings.
        readings_df = (
            ParquetSource(means_table, _MEANS_SCHEMA)
            .read(spark)
            .withColumnRenamed(SENSOR_FEATURE, "value")
        )
    else:
        readings_df = read_sensor_readings(spark, sensor_folder)
    with many_small_files(spark), failures_while_reading(
        sensor_folder, utilization, requests
    ):
        results_df = write_answers(
            requests_df, readings_df, utilization_df, tree, answers_table
        )
    return _finish_job(f"Wrote the answers to {answers_table}", results_df, start_time)


def write_answers(
    requests: DataFrame,
    readings: DataFrame,
    utilization: DataFrame,
    tree: Tree,
    table: str,
) -> DataFrame:
    """Overwrite `table` with one result per request. Invalid requests get a status and never fail the job.

    Most requests are for recent days, so a date filter is pushed down to skip history outside the requested days.
    """
    parsed_df = parse_requests(requests)
    date_filter = build_day_range_filter("timeid", collect_distinct_days(parsed_df))
    results_df = answer_cases(
        parsed_df, readings.filter(date_filter), utilization.filter(date_filter), tree
    )
    if not tree.root.size and not results_df.filter(col("status") == SCORED).isEmpty():
        raise MissingInputError(
            "There is no saved model to score the requests with, since training had no rows"
        )
    return write_table(
        results_df.select("request_id", *AIRCRAFT_DAY_KEYS, *ANSWER_COLUMNS), table
    )


def _require_features(training_set: DataFrame) -> list[Row]:
    invalid_counts = count_invalid_inputs(training_set).collect()
    if invalid_features := {
        row.column_name: row.faulty_rows
        for row in invalid_counts
        if row.faulty_rows and row.column_name in FEATURES
    }:
        raise InvalidFeaturesError(
            f"Training stopped; rows without a finite value, by feature: {invalid_features}",
            invalid_counts,
        )
    return invalid_counts


def _finish_job(summary: str, output_df: DataFrame, start_time: float) -> JobResult:
    elapsed_seconds = time.monotonic() - start_time
    logger.info("%s [%.1f s]", summary, elapsed_seconds)
    return JobResult(output_df, elapsed_seconds)
