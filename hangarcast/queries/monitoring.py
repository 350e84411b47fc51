"""Data quality and feature drift checks for the production model's inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from hangarcast.operators import quality
from hangarcast.operators.drift import compute_feature_psi
from hangarcast.operators.features import filter_complete_rows, build_feature_rows
from hangarcast.queries.fleet import FleetInputs
from hangarcast.queries.shared_sql import (
    COMPLETE_FEATURES_FILTER,
    EXAMPLES_CTE,
    FEATURE_NAMES_CTE,
    FEATURE_ROWS_CTE,
    FEATURE_VALUES_CTE,
    UTILIZATION_CTE,
    DAILY_MEANS_CTE,
    VERDICT_EXPR,
    build_scoring_ctes,
    build_query,
)


def unknown_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft IDs that match no warehouse registration, with affected row counts and suggested corrections."""
    fleet = FleetInputs(spark, data_dir)
    tables = {
        name: fleet.read(name)
        for name in ("sensor_readings", "aircraftutilization", "scoring_requests")
    }
    tables["operationinterruption"] = fleet.log.selectExpr(
        "aircraftregistration AS aircraftid"
    )
    return quality.find_unknown_registrations(tables, fleet.utilization)


UNKNOWN_REGISTRATIONS_SQL = """
WITH known AS (
    SELECT DISTINCT aircraftid AS registration FROM aircraftutilization
    WHERE regexp_full_match(aircraftid, '[A-Z]{2}-[A-Z]{3}')),
ids AS (
    SELECT 'sensor_readings' AS table_name, aircraftid FROM sensor_readings
    UNION ALL SELECT 'aircraftutilization', aircraftid FROM aircraftutilization
    UNION ALL SELECT 'scoring_requests', aircraftid FROM scoring_requests
    UNION ALL SELECT 'operationinterruption', aircraftregistration FROM operationinterruption)
SELECT table_name, aircraftid, count(*) AS row_count,
       (SELECT registration FROM known
        WHERE replace(registration, '-', '') = upper(regexp_replace(aircraftid, '[^\\pL\\pN]', '', 'g'))) AS suggestion,
       EXISTS (FROM aircraftutilization u WHERE u.aircraftid = ids.aircraftid) AS in_warehouse
FROM ids ANTI JOIN known ON registration = aircraftid GROUP BY table_name, aircraftid"""


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's arrival lag in days, to show how long daily means and labels remain provisional."""
    fleet = FleetInputs(spark, data_dir)
    tables = {
        "sensor_readings": fleet.readings.selectExpr(
            "timeid", "received_at AS arrived_at"
        ),
        "aircraftutilization": fleet.utilization.selectExpr(
            "timeid", "loaded_at AS arrived_at"
        ),
        "operationinterruption": fleet.log.selectExpr(
            "date(starttime) AS timeid", "recorded_at AS arrived_at"
        ),
    }
    return quality.compute_arrival_lags(tables)


ARRIVAL_LAG_PROFILE_SQL = """
WITH lags AS (
    SELECT 'sensor_readings' AS table_name, (received_at::DATE - read_at::DATE)::INT AS lag_days FROM sensor_readings
    UNION ALL SELECT 'aircraftutilization', (loaded_at::DATE - timeid)::INT FROM aircraftutilization
    UNION ALL SELECT 'operationinterruption', (recorded_at::DATE - starttime::DATE)::INT FROM operationinterruption)
SELECT table_name, lag_days, count(*) AS row_count,
       (SELECT avg((o.lag_days <= lags.lag_days)::INT) FROM lags o WHERE o.table_name = lags.table_name)
           AS arrived_share
FROM lags WHERE lag_days IS NOT NULL GROUP BY table_name, lag_days"""


def stuck_sensor_verdicts(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    stuck_values: Sequence[float] = quality.STUCK_VALUES,
) -> DataFrame:
    """Find aircraft-days whose verdict would change or be unavailable if stuck sensor readings were excluded."""
    fleet = FleetInputs(spark, data_dir)
    tree = fleet.load_tree(model_path)
    return quality.find_verdicts_affected_by_stuck_values(
        fleet.readings, fleet.utilization, tree, stuck_values
    )


STUCK_SENSOR_VERDICTS_SQL = build_query(
    """
    means AS (
        SELECT aircraftid, read_at::DATE AS timeid, cleaned, count(value) AS valued, avg(value) AS avg_sensor_val
        FROM (SELECT *, unnest([false, true]) AS cleaned FROM sensor_readings)
        WHERE NOT cleaned OR value NOT IN (-40, 0, 999.9) GROUP BY ALL)""",
    UTILIZATION_CTE,
    FEATURE_ROWS_CTE,
    build_scoring_ctes("feature_rows"),
    f"""
    days AS (
        SELECT *, {VERDICT_EXPR} AS verdict
        FROM means
        LEFT JOIN (SELECT aircraftid, timeid, cleaned, max(probability) AS probability FROM scored GROUP BY ALL)
            USING (aircraftid, timeid, cleaned))""",
    """
    SELECT aircraftid, timeid, d.valued - coalesce(c.valued, 0) AS stuck_readings, d.avg_sensor_val, d.verdict,
           c.avg_sensor_val AS clean_mean, c.verdict AS clean_verdict
    FROM days d LEFT JOIN (FROM days WHERE cleaned) c USING (aircraftid, timeid)
    WHERE NOT d.cleaned AND d.verdict IS NOT NULL AND d.verdict IS DISTINCT FROM c.verdict""",
)


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly population stability index (PSI) against the training set.

    PSI needs no labels, so it is available a week earlier than label-based metrics.
    """
    fleet = FleetInputs(spark, data_dir)
    features_df = build_feature_rows(fleet.readings, fleet.utilization).withColumn(
        "month_start", trunc("timeid", "month")
    )
    return compute_feature_psi(
        fleet.examples, filter_complete_rows(features_df), ["month_start"]
    )


MONTHLY_FEATURE_DRIFT_SQL = build_query(
    EXAMPLES_CTE,
    FEATURE_NAMES_CTE,
    FEATURE_VALUES_CTE,
    DAILY_MEANS_CTE,
    UTILIZATION_CTE,
    FEATURE_ROWS_CTE,
    f"""
    recent AS (
        UNPIVOT (SELECT date_trunc('month', timeid)::DATE AS month_start,
                        COLUMNS(* EXCLUDE (aircraftid, timeid))::DOUBLE
                 FROM feature_rows WHERE {COMPLETE_FEATURES_FILTER})
        ON COLUMNS(* EXCLUDE month_start) INTO NAME feature VALUE value),
    upper_ends AS (
        SELECT feature, sorted[(unnest(range(1, 10)) * len(sorted) + 9) // 10] AS high
        FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM feature_values GROUP BY feature)
        UNION SELECT feature, 'inf'::DOUBLE FROM feature_names),
    bins AS (
        SELECT *, lag(high, 1, '-inf'::DOUBLE) OVER (PARTITION BY feature ORDER BY high) AS low,
               count(*) OVER (PARTITION BY feature) AS bin_count
        FROM upper_ends),
    shares AS (
        SELECT month_start, feature, high, count(*) AS row_count, avg(value) AS mean_value,
               (count(*) FILTER (value > low AND value <= high) + 0.5) / (count(*) + 0.5 * max(bin_count)) AS share
        FROM (FROM recent UNION ALL BY NAME FROM feature_values) JOIN bins USING (feature) GROUP BY ALL)""",
    """
    SELECT p.month_start, feature, p.row_count, max(p.mean_value) AS mean_value, max(q.mean_value) AS training_mean,
           sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
    FROM shares p LEFT JOIN (FROM shares WHERE month_start IS NULL) q USING (feature, high)
    WHERE p.month_start IS NOT NULL GROUP BY ALL""",
)
