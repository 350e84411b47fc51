"""Queries for utilisation metrics, the four model features, and feature join coverage."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hangarcast.operators.features import (
    OnMissing,
    build_feature_rows,
    assemble_feature_vectors,
    compute_join_coverage,
)
from hangarcast.operators.utilization import (
    UTILIZATION_COLUMNS,
    find_duplicate_keys,
    select_utilization_features,
)
from hangarcast.queries.fleet import FleetInputs
from hangarcast.queries.shared_sql import (
    EXAMPLES_CTE,
    FEATURE_ROWS_CTE,
    UTILIZATION_CTE,
    DAILY_MEANS_CTE,
    build_query,
)
from hangarcast.sources.tables import ParquetSource, read_columns

logger = logging.getLogger(__name__)


def utilization_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three daily utilisation metrics, cast to the model's types.

    Raises `SourceError` if the table is unreadable or incomplete.
    """
    source = ParquetSource(FleetInputs(spark, data_dir).path("aircraftutilization"))
    return select_utilization_features(read_columns(spark, source, UTILIZATION_COLUMNS))


UTILIZATION_EXTRACT_SQL = build_query(
    UTILIZATION_CTE, "SELECT * EXCLUDE (loaded_at) FROM figures"
)


def utilization_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate aircraft-day keys, which are overweighted in training and make verdicts ambiguous."""
    return find_duplicate_keys(FleetInputs(spark, data_dir).utilization)


UTILIZATION_KEY_CONFLICTS_SQL = build_query(
    UTILIZATION_CTE,
    """
    SELECT aircraftid, timeid, count(*) AS row_count, count(DISTINCT (flighthours, flightcycles, delays)) AS versions,
           min(flighthours) AS min_flighthours, max(flighthours) AS max_flighthours, max(loaded_at) AS last_loaded_at
    FROM figures WHERE aircraftid IS NOT NULL AND timeid IS NOT NULL GROUP BY ALL HAVING count(*) > 1""",
)


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four model features by joining each utilisation row to its daily sensor mean."""
    fleet = FleetInputs(spark, data_dir)
    return build_feature_rows(fleet.readings, fleet.utilization)


DAILY_FEATURES_SQL = build_query(
    DAILY_MEANS_CTE, UTILIZATION_CTE, FEATURE_ROWS_CTE, "SELECT * FROM feature_rows"
)


def feature_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each aircraft's days excluded from training and scoring due to missing sensor or utilisation data."""
    fleet = FleetInputs(spark, data_dir)
    return compute_join_coverage(fleet.readings, fleet.utilization)


FEATURE_JOIN_COVERAGE_SQL = """
SELECT aircraftid, count(*) FILTER (sensed AND flown) AS matched_days,
       count(*) FILTER (NOT flown) AS sensor_only_days, count(*) FILTER (NOT sensed) AS utilization_only_days,
       count(*) FILTER (sensed AND flown AND NOT usable) AS incomplete_days
FROM (SELECT aircraftid, timeid, bool_or(is_reading) AS sensed, bool_or(NOT is_reading) AS flown,
             bool_or(is_reading AND filled) AND bool_or(NOT is_reading AND filled) AS usable
      FROM (SELECT aircraftid, read_at::DATE AS timeid, true AS is_reading, value IS NOT NULL AS filled
            FROM sensor_readings
            UNION ALL
            SELECT aircraftid, timeid, false, flighthours + flightcycles + delays IS NOT NULL FROM aircraftutilization)
      WHERE aircraftid IS NOT NULL AND timeid IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""


def prepare_training_vectors(
    spark: SparkSession, data_dir: str, on_missing: OnMissing = "skip"
) -> DataFrame:
    """Convert the archived training set to feature arrays and binary labels, and log the number of skipped rows."""
    vectors = assemble_feature_vectors(
        FleetInputs(spark, data_dir).read("training_rows"), on_missing
    )
    logger.info("Skipped %d training rows with a missing feature", vectors.skipped_rows)
    return vectors.rows.select("row_id", "features", "num_label")


TRAINING_VECTORS_SQL = build_query(
    EXAMPLES_CTE,
    "SELECT row_id, [flighthours, flightcycles, delays, avg_sensor_val]::DOUBLE[] AS features, num_label FROM examples",
)
