"""Batch scoring with the production model, and downstream reports for planners."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import AIRCRAFT_DAY_KEYS
from hangarcast.operators import alerts
from hangarcast.operators.features import build_feature_rows
from hangarcast.operators.scoring import daily_risk_scores, explain_warnings, score_rows
from hangarcast.plans.jobs import write_answers
from hangarcast.queries.fleet import FleetInputs
from hangarcast.queries.shared_sql import (
    COMPLETE_FEATURES_FILTER,
    DAILY_RISK_CTES,
    EVENTS_CTE,
    FEATURE_ROWS_CTE,
    UTILIZATION_CTE,
    DAILY_MEANS_CTE,
    VERDICT_EXPR,
    answers,
    build_scoring_ctes,
    build_query,
)
from hangarcast.runtime import unique_shared_path
from hangarcast.sources.tables import write_table


def score_fleet_days(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write the leaf, probability and verdict for every feature row, and return the written table."""
    fleet = FleetInputs(spark, data_dir)
    scores_df = score_rows(
        build_feature_rows(fleet.readings, fleet.utilization),
        fleet.load_tree(model_path),
    )
    columns = [*AIRCRAFT_DAY_KEYS, "leaf", "probability", "prediction", "verdict"]
    return write_table(
        scores_df.select(columns), table or unique_shared_path(spark, "fleet-scores")
    )


FLEET_SCORES_SQL = build_query(
    DAILY_MEANS_CTE,
    UTILIZATION_CTE,
    FEATURE_ROWS_CTE,
    build_scoring_ctes("feature_rows"),
    f"""
    SELECT aircraftid, timeid, node AS leaf, probability, (probability > 0.5)::INT AS prediction, {VERDICT_EXPR} AS verdict
    FROM (FROM scored UNION ALL BY NAME FROM feature_rows WHERE ({COMPLETE_FEATURES_FILTER}) IS NOT TRUE)""",
)


def score_request_batch(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write each request's score, or the reason it cannot be scored, and return the written table."""
    fleet = FleetInputs(spark, data_dir)
    tree = fleet.load_tree(model_path)
    requests_df = fleet.read("scoring_requests")
    responses_df = write_answers(
        requests_df,
        fleet.readings,
        fleet.utilization,
        tree,
        table or unique_shared_path(spark, "answers"),
    )
    return responses_df.drop("aircraftid")


REQUEST_ANSWERS_SQL = build_query(
    *answers(as_asked=False),
    f"""
    SELECT request_id, timeid, status, avg_sensor_val, probability, (probability > 0.5)::INT AS prediction,
           {VERDICT_EXPR} AS verdict
    FROM answers""",
)


def fleet_watchlist(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """The whole fleet, ranked by each aircraft's most recent risk."""
    return alerts.build_watchlist(
        _load_daily_risks(FleetInputs(spark, data_dir), model_path)
    )


FLEET_WATCHLIST_SQL = build_query(
    *DAILY_RISK_CTES,
    f"""
    SELECT aircraftid, timeid, probability, {VERDICT_EXPR} AS verdict, (max(timeid) OVER () - timeid)::INT AS age_days,
           row_number() OVER (ORDER BY probability DESC, timeid DESC, aircraftid) AS risk_rank
    FROM (FROM risks QUALIFY timeid = max(timeid) OVER (PARTITION BY aircraftid))""",
)


def alert_episodes(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Merge consecutive warning days into alert episodes, and flag each as confirmed or a false alarm."""
    fleet = FleetInputs(spark, data_dir)
    return alerts.build_alert_episodes(_load_daily_risks(fleet, model_path), fleet.log)


ALERT_EPISODES_SQL = build_query(
    *DAILY_RISK_CTES,
    EVENTS_CTE,
    """
    warned AS (
        SELECT *, timeid - 1 IS DISTINCT FROM lag(timeid) OVER (PARTITION BY aircraftid ORDER BY timeid) AS starts_run
        FROM risks WHERE probability > 0.5),
    runs AS (
        SELECT aircraftid, min(timeid) AS first_day, max(timeid) AS last_day, max(probability) AS peak_probability
        FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY aircraftid ORDER BY timeid) AS run FROM warned)
        GROUP BY aircraftid, run)""",
    """
    SELECT *, EXISTS (SELECT 1 FROM relevant e
                      WHERE e.aircraftid = runs.aircraftid AND e.timeid BETWEEN first_day AND last_day + 7) AS confirmed
    FROM runs""",
)


def interruption_warning_lead(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the warning count and lead time in days for each aircraft-day with a relevant interruption."""
    fleet = FleetInputs(spark, data_dir)
    return alerts.compute_warning_lead_times(
        _load_daily_risks(fleet, model_path), fleet.log
    )


INTERRUPTION_WARNING_LEAD_SQL = build_query(
    *DAILY_RISK_CTES,
    EVENTS_CTE,
    """
    SELECT e.aircraftid, e.timeid, count(probability)::INT AS scored_days,
           (count(*) FILTER (probability > 0.5))::INT AS warned_days,
           (e.timeid - min(r.timeid) FILTER (probability > 0.5))::INT AS lead_days
    FROM (SELECT DISTINCT aircraftid, timeid FROM relevant WHERE aircraftid IS NOT NULL AND timeid IS NOT NULL) e
    LEFT JOIN risks r ON r.aircraftid = e.aircraftid AND r.timeid BETWEEN e.timeid - 7 AND e.timeid
    GROUP BY e.aircraftid, e.timeid""",
)


def warning_reasons(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each feature row that triggered a warning, with the decision rule that explains it to a mechanic."""
    fleet = FleetInputs(spark, data_dir)
    return explain_warnings(
        build_feature_rows(fleet.readings, fleet.utilization),
        fleet.load_tree(model_path),
    )


def alarm_threshold_tradeoff(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count inspections triggered and interruptions predicted at least a day ahead, per candidate alarm threshold."""
    fleet = FleetInputs(spark, data_dir)
    return alerts.compute_threshold_tradeoff(
        _load_daily_risks(fleet, model_path), fleet.log
    )


ALARM_THRESHOLD_TRADEOFF_SQL = build_query(
    *DAILY_RISK_CTES,
    EVENTS_CTE,
    """
    event_days AS (
        SELECT DISTINCT aircraftid, timeid FROM relevant WHERE aircraftid IS NOT NULL AND timeid IS NOT NULL),
    followed AS (
        SELECT r.*, e.timeid AS event_day
        FROM risks r
        LEFT JOIN event_days e ON e.aircraftid = r.aircraftid AND e.timeid BETWEEN r.timeid AND r.timeid + 7)""",
    """
    SELECT threshold, count(DISTINCT (aircraftid, timeid)) AS warned_days,
           count(*) FILTER (event_day IS NULL) AS false_days,
           count(DISTINCT (aircraftid, event_day)) FILTER (event_day > timeid) AS announced,
           announced / nullif((SELECT count(*) FROM event_days), 0) AS announced_share
    FROM (SELECT DISTINCT probability AS threshold FROM risks) JOIN followed ON probability >= threshold
    GROUP BY threshold""",
)


def _load_daily_risks(fleet: FleetInputs, model_path: str | None) -> DataFrame:
    return daily_risk_scores(
        fleet.readings, fleet.utilization, fleet.load_tree(model_path)
    )
