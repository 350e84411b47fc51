"""Queries for interruptions, look-ahead labels, and predictive signal analysis."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import AIRCRAFT_DAY_KEYS, DEFAULT_LABEL_RULE, LabelRule
from hangarcast.operators import labels, signal
from hangarcast.queries.fleet import FleetInputs
from hangarcast.queries.shared_sql import (
    EVENTS_CTE,
    FEATURE_ROWS_CTE,
    UTILIZATION_CTE,
    LABELLED_DAYS_CTES,
    DAILY_MEANS_CTE,
    build_query,
)
from hangarcast.runtime import unique_shared_path
from hangarcast.sources.tables import write_by_aircraft


def relevant_interruptions(
    spark: SparkSession, data_dir: str, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Return the aircraft, start date and kind of each interruption matching the rule's subsystem and kinds."""
    return labels.filter_relevant_entries(
        FleetInputs(spark, data_dir).log, rule
    ).select(*AIRCRAFT_DAY_KEYS, "kind")


RELEVANT_INTERRUPTIONS_SQL = build_query(
    EVENTS_CTE, "SELECT aircraftid, timeid, kind FROM relevant"
)


def interruption_windows(
    spark: SparkSession, data_dir: str, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Return every aircraft-day with a relevant interruption on that day or within the horizon."""
    return labels.get_positive_days(FleetInputs(spark, data_dir).log, rule)


INTERRUPTION_WINDOWS_SQL = build_query(
    EVENTS_CTE,
    """
    SELECT aircraftid, timeid - ahead AS timeid, min(ahead) AS days_ahead,
           min_by(kind, list_position(['Safety', 'Delay', 'AircraftOnGround'], kind)) AS kind
    FROM (SELECT *, unnest(range(8))::INT AS ahead FROM relevant WHERE aircraftid IS NOT NULL AND timeid IS NOT NULL)
    GROUP BY 1, 2""",
)


def labelled_days(
    spark: SparkSession,
    data_dir: str,
    rule: LabelRule = DEFAULT_LABEL_RULE,
    table: str | None = None,
) -> DataFrame:
    """Write the labelled feature rows sorted by aircraft and day, and return the written table."""
    fleet = FleetInputs(spark, data_dir)
    labelled_df = labels.build_labelled_rows(
        fleet.readings, fleet.utilization, fleet.log, rule
    )
    return write_by_aircraft(
        labelled_df, table or unique_shared_path(spark, "labelled-days")
    )


LABELLED_DAYS_SQL = build_query(
    *LABELLED_DAYS_CTES, "SELECT * EXCLUDE (num_label), num_label FROM labelled"
)


def labelled_days_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled feature rows, excluding right-censored days.

    A day whose horizon extends past the end of the log could be labelled negative only for lack of data.
    """
    fleet = FleetInputs(spark, data_dir)
    return labels.drop_immature_labels(
        fleet.labelled, fleet.log, DEFAULT_LABEL_RULE.horizon_days
    ).drop("num_label")


LABELLED_DAYS_CENSORED_SQL = build_query(
    *LABELLED_DAYS_CTES,
    """
    SELECT * EXCLUDE (num_label) FROM labelled
    WHERE timeid + 7 <= (SELECT max(starttime)::DATE FROM operationinterruption)""",
)


def labels_by_subsystem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive aircraft-days for every subsystem."""
    fleet = FleetInputs(spark, data_dir)
    return labels.get_positive_days_by_subsystem(fleet.utilization, fleet.log)


LABELS_BY_SUBSYSTEM_SQL = build_query(
    EVENTS_CTE,
    """
    SELECT u.aircraftid, u.timeid, subsystem, count(DISTINCT eventid) AS interruptions,
           min(e.timeid - u.timeid)::INT AS days_ahead
    FROM aircraftutilization u
    JOIN unscheduled e ON e.aircraftid = u.aircraftid AND e.timeid BETWEEN u.timeid AND u.timeid + 7
    WHERE subsystem IS NOT NULL GROUP BY ALL""",
)


def label_balance_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of positive training rows by horizon and interruption kind."""
    fleet = FleetInputs(spark, data_dir)
    return signal.label_balance(fleet.readings, fleet.utilization, fleet.log)


LABEL_BALANCE_BY_HORIZON_SQL = build_query(
    DAILY_MEANS_CTE,
    UTILIZATION_CTE,
    EVENTS_CTE,
    FEATURE_ROWS_CTE,
    """
    cases AS (
        SELECT horizon_days, unnest(['Safety', 'Delay', 'AircraftOnGround', 'any']) AS kind
        FROM (SELECT unnest([0, 1, 3, 7, 14, 30]) AS horizon_days)),
    followed AS (
        SELECT f.number, e.kind, e.timeid - f.timeid AS distance
        FROM (SELECT *, row_number() OVER () AS number FROM feature_rows) f
        JOIN relevant e ON e.aircraftid = f.aircraftid AND e.timeid >= f.timeid)""",
    """
    SELECT *, positives / nullif(row_count, 0) AS positive_share
    FROM (SELECT horizon_days, c.kind, (SELECT count(*) FROM feature_rows) AS row_count,
                 count(DISTINCT number) AS positives
          FROM cases c LEFT JOIN followed f ON c.kind IN (f.kind, 'any') AND distance <= horizon_days
          GROUP BY horizon_days, c.kind)""",
)


def sensor_run_up_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sensor means by days until the next interruption, to show how early the signal appears."""
    fleet = FleetInputs(spark, data_dir)
    return signal.run_up_profile(fleet.readings, fleet.log)


SENSOR_RUN_UP_PROFILE_SQL = build_query(
    DAILY_MEANS_CTE,
    EVENTS_CTE,
    """
    SELECT days_ahead, count(*) AS aircraft_days, avg(avg_sensor_val) AS mean_sensor_val,
           min(avg_sensor_val) AS min_sensor_val, max(avg_sensor_val) AS max_sensor_val
    FROM (SELECT avg_sensor_val,
                 coalesce((SELECT min(e.timeid) FROM relevant e
                           WHERE e.aircraftid = m.aircraftid AND e.timeid >= m.timeid) - timeid, -1)::INT AS days_ahead
          FROM means m WHERE aircraftid IS NOT NULL AND timeid IS NOT NULL AND isfinite(avg_sensor_val))
    GROUP BY ALL""",
)


def series_roc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' ROC AUC for predicting interruptions, to check whether pooling them loses signal."""
    fleet = FleetInputs(spark, data_dir)
    return signal.series_roc(fleet.readings, fleet.log)


# The scores and labels whose exact ROC AUC `series_roc_approx` estimates.
SERIES_CASES_SQL = build_query(
    EVENTS_CTE,
    """
    SELECT series, score, EXISTS (FROM relevant e WHERE e.aircraftid = c.aircraftid
                                  AND e.timeid BETWEEN c.timeid AND c.timeid + 7)::INT AS num_label
    FROM (SELECT series, aircraftid, read_at::DATE AS timeid, avg(value) AS score FROM sensor_readings
          WHERE isfinite(value) GROUP BY ALL) c
    WHERE series IS NOT NULL AND aircraftid IS NOT NULL AND timeid IS NOT NULL""",
)
