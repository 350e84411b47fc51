"""Incrementally maintained tables, updated by numbered batches or by Structured Streaming.

Rerunning a query on the same `table` resumes where it stopped. A stream terminates after processing
all available data unless a trigger `interval` is given. With `batch_bytes`, it processes a backlog
in micro-batches of that size.
"""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.operators.sensors import with_day
from hangarcast.plans.incremental import (
    DailyMeansTable,
    TrainingTable,
    split_by_arrival_time,
)
from hangarcast.queries.fleet import FleetInputs
from hangarcast.queries.shared_sql import (
    DAILY_RISK_CTES,
    EVENTS_CTE,
    LABELLED_DAYS_CTES,
    VERDICT_EXPR,
    answers,
    build_query,
)
from hangarcast.runtime import unique_shared_path
from hangarcast.streaming.closed_days import ClosedDayMeans
from hangarcast.streaming.labels import LabelStream
from hangarcast.streaming.requests import AnswerStream
from hangarcast.streaming.running import await_all
from hangarcast.streaming.verdicts import VerdictStream


def merge_late_readings(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    cuts: tuple[str, ...] = ("2024-02-01", "2024-03-01"),
) -> DataFrame:
    """Merge readings into the daily means table in arrival-time batches, so late data corrects earlier days."""
    means_table = DailyMeansTable(
        spark, table or unique_shared_path(spark, "daily-means")
    )
    for batch_id, readings in enumerate(
        split_by_arrival_time(
            FleetInputs(spark, data_dir).readings, "received_at", cuts
        )
    ):
        means_table.merge(batch_id, readings)
    return means_table.read()


MERGED_DAILY_MEANS_SQL = """
SELECT aircraftid, read_at::DATE AS timeid, count(*) AS readings, avg(value) AS avg_sensor_val,
       max(received_at) AS last_received_at,
       count(DISTINCT (received_at >= '2024-02-01', received_at >= '2024-03-01'))::INT AS batches
FROM sensor_readings WHERE aircraftid IS NOT NULL AND read_at IS NOT NULL GROUP BY ALL"""


def refresh_training_set(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    cuts: tuple[str, ...] = ("2024-03-01",),
) -> DataFrame:
    """Build the training table as of the cutoff, then merge later arrivals and relabel past days."""
    fleet = FleetInputs(spark, data_dir)
    training_table = TrainingTable(
        spark, table or unique_shared_path(spark, "training-table")
    )
    batches = zip(
        split_by_arrival_time(fleet.readings, "received_at", cuts),
        split_by_arrival_time(fleet.utilization, "loaded_at", cuts),
        split_by_arrival_time(fleet.log, "recorded_at", cuts),
        strict=True,
    )
    for batch_id, batch_dfs in enumerate(batches):
        training_table.merge(batch_id, *batch_dfs)
    return training_table.read()


REFRESHED_TRAINING_SET_SQL = build_query(
    *LABELLED_DAYS_CTES,
    """
    first_state AS (
        SELECT *, if(EXISTS (SELECT 1 FROM relevant e
                             WHERE e.aircraftid = d.aircraftid AND e.timeid BETWEEN d.timeid AND d.timeid + 7
                               AND recorded_at < '2024-03-01'), 'Maintenance', 'NonMaintenance') AS previous_label
        FROM (SELECT aircraftid, timeid FROM aircraftutilization WHERE loaded_at < '2024-03-01'
              INTERSECT
              SELECT aircraftid, read_at::DATE FROM sensor_readings WHERE received_at < '2024-03-01') d)""",
    "SELECT * EXCLUDE (num_label) FROM labelled LEFT JOIN first_state USING (aircraftid, timeid)",
)


def stream_closed_day_means(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    interval: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Append each daily mean once, when a one-day watermark closes the day, and quarantine late readings.

    All available files are read, in any order, before a day is closed. Open days remain in streaming state.
    """
    closed_day_means = ClosedDayMeans(
        spark, table or unique_shared_path(spark, "closed-days")
    )
    closed_day_means.run(
        FleetInputs(spark, data_dir).stream("sensor_readings", batch_bytes), interval
    )
    return closed_day_means.read()


CLOSED_DAY_MEANS_SQL = """
WITH accepted AS (
    FROM sensor_readings WHERE aircraftid IS NOT NULL AND received_at BETWEEN read_at AND read_at + INTERVAL 24 HOURS)
SELECT aircraftid, read_at::DATE AS timeid, count(*) AS readings, avg(value) AS avg_sensor_val
FROM accepted WHERE read_at::DATE + INTERVAL 48 HOURS <= (SELECT max(read_at) FROM accepted) GROUP BY ALL"""


def stream_daily_score(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    model_path: str | None = None,
    interval: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream sensor readings into a verdict table, updating a day's verdict when its mean changes."""
    fleet = FleetInputs(spark, data_dir)
    verdict_stream = VerdictStream(
        spark, table or unique_shared_path(spark, "verdicts")
    )
    readings = with_day(fleet.stream("sensor_readings", batch_bytes))
    await_all(
        verdict_stream.start(
            readings,
            fleet.source("aircraftutilization"),
            fleet.model_path(model_path),
            interval,
        )
    )
    return verdict_stream.read().drop("model_version")


DAILY_VERDICTS_SQL = build_query(
    *DAILY_RISK_CTES, f"SELECT *, {VERDICT_EXPR} AS verdict FROM risks"
)


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    model_path: str | None = None,
    interval: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Score a stream of requests, using only the data available as of each request's timestamp."""
    fleet = FleetInputs(spark, data_dir)
    answer_stream = AnswerStream(spark, table or unique_shared_path(spark, "answers"))
    sources = fleet.source("sensor_readings"), fleet.source("aircraftutilization")
    requests = fleet.stream("scoring_requests", batch_bytes)
    await_all(
        answer_stream.start(requests, *sources, fleet.model_path(model_path), interval)
    )
    return answer_stream.read().select(
        "request_id", "status", "avg_sensor_val", "probability", "verdict"
    )


ANSWERS_AS_ASKED_SQL = build_query(
    *answers(as_asked=True),
    f"SELECT request_id, status, avg_sensor_val, probability, {VERDICT_EXPR} AS verdict FROM answers",
)


def stream_label_updates(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    interval: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the utilisation table and the maintenance log into a table of current labels."""
    fleet = FleetInputs(spark, data_dir)
    label_stream = LabelStream(spark, table or unique_shared_path(spark, "labels"))
    input_streams = (
        fleet.stream(name, batch_bytes)
        for name in ("aircraftutilization", "operationinterruption")
    )
    await_all(label_stream.start(*input_streams, interval))
    return label_stream.read()


CURRENT_LABELS_SQL = build_query(
    EVENTS_CTE,
    """
    SELECT u.aircraftid, u.timeid, if(count(recorded_at) > 0, 'Maintenance', 'NonMaintenance') AS label,
           min(recorded_at) AS first_recorded_at
    FROM aircraftutilization u
    LEFT JOIN relevant e ON e.aircraftid = u.aircraftid AND e.timeid BETWEEN u.timeid AND u.timeid + 7
    WHERE u.aircraftid IS NOT NULL AND u.timeid IS NOT NULL GROUP BY u.aircraftid, u.timeid""",
)
