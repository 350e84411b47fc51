"""Shared CTEs used to build the `*_SQL` statements (DuckDB dialect).

They express each definition as directly as possible, independently of the Spark implementation.
"""

DAILY_MEANS_CTE = """
means AS (
    SELECT aircraftid, read_at::DATE AS timeid, avg(value) AS avg_sensor_val FROM sensor_readings GROUP BY ALL)"""

UTILIZATION_CTE = """
figures AS (
    SELECT aircraftid, timeid, flighthours, trunc(flightcycles)::INT AS flightcycles,
           trunc(delays)::INT AS delays, loaded_at
    FROM aircraftutilization)"""

EVENTS_CTE = """
unscheduled AS (
    SELECT *, aircraftregistration AS aircraftid, starttime::DATE AS timeid
    FROM operationinterruption WHERE kind IN ('Safety', 'Delay', 'AircraftOnGround')),
relevant AS (SELECT * FROM unscheduled WHERE subsystem = '3453')"""

FEATURE_ROWS_CTE = """
feature_rows AS (SELECT * EXCLUDE (loaded_at) FROM figures JOIN means USING (aircraftid, timeid))"""

LABELLED_CTE = """
labelled AS (
    SELECT *, if(num_label = 1, 'Maintenance', 'NonMaintenance') AS label
    FROM (SELECT f.*, EXISTS (SELECT 1 FROM relevant e
                              WHERE e.aircraftid = f.aircraftid
                                AND e.timeid BETWEEN f.timeid AND f.timeid + 7)::INT AS num_label
          FROM feature_rows f))"""

COMPLETE_FEATURES_FILTER = "isfinite(flighthours) AND flightcycles IS NOT NULL AND delays IS NOT NULL AND isfinite(avg_sensor_val)"

EXAMPLES_CTE = f"""
examples AS (
    SELECT *, coalesce(label = 'Maintenance', false)::INT AS num_label FROM training_rows WHERE {COMPLETE_FEATURES_FILTER})"""

FEATURE_NAMES_CTE = """
feature_names AS (SELECT unnest(['flighthours', 'flightcycles', 'delays', 'avg_sensor_val']) AS feature)"""

FEATURE_VALUES_CTE = """
feature_values AS (
    SELECT unnest(['flighthours', 'flightcycles', 'delays', 'avg_sensor_val']) AS feature,
           unnest([flighthours, flightcycles, delays, avg_sensor_val]) AS value, num_label
    FROM examples)"""

_SPLIT_VALUE_EXPR = """CASE feature WHEN 'flighthours' THEN flighthours WHEN 'flightcycles' THEN flightcycles
                               WHEN 'delays' THEN delays ELSE avg_sensor_val END"""

VERDICT_EXPR = "CASE WHEN probability > 0.5 THEN 'Maintenance' WHEN probability <= 0.5 THEN 'NonMaintenance' END"

LABELLED_DAYS_CTES = (
    DAILY_MEANS_CTE,
    UTILIZATION_CTE,
    EVENTS_CTE,
    FEATURE_ROWS_CTE,
    LABELLED_CTE,
)


def build_scoring_ctes(source_table: str) -> str:
    """Build the CTEs that score the complete rows of `source_table` by traversing the stored tree.

    `walk` contains each row once per visited node; `scored` contains it once, at its leaf.
    """
    return f"""
walk AS (
    SELECT *, 'T' AS node FROM {source_table} WHERE {COMPLETE_FEATURES_FILTER}
    UNION ALL
    SELECT walk.* REPLACE (walk.node || if({_SPLIT_VALUE_EXPR} <= threshold, 'L', 'R') AS node)
    FROM walk JOIN stored_tree t ON t.node = walk.node AND t.feature <> 'leaf'),
scored AS (
    SELECT walk.*, t.positives::DOUBLE AS raw_score, t.positives / (t.positives + t.negatives) AS probability
    FROM walk JOIN stored_tree t ON t.node = walk.node AND t.feature = 'leaf')"""


DAILY_RISK_CTES = (
    DAILY_MEANS_CTE,
    UTILIZATION_CTE,
    FEATURE_ROWS_CTE,
    build_scoring_ctes("feature_rows"),
    """
risks AS (SELECT aircraftid, timeid, avg_sensor_val, max(probability) AS probability FROM scored GROUP BY ALL)""",
)


def answers(as_asked: bool) -> tuple[str, ...]:
    """Build the CTEs that define `answers`, which has one row per scoring request.

    If `as_asked` is true, use point-in-time joins that include only rows available at request time.
    """
    cutoff_expr = "requested_at" if as_asked else "'infinity'::TIMESTAMP"
    request_ctes = f"""
cases AS (
    SELECT *, if(regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date_text > '0001',
                 TRY_CAST(date_text AS DATE), NULL) AS timeid
    FROM scoring_requests),
sensed AS (
    SELECT c.*, count(received_at) AS readings, avg(value) AS avg_sensor_val
    FROM cases c
    LEFT JOIN sensor_readings r
        ON r.aircraftid = c.aircraftid AND read_at::DATE = c.timeid AND received_at <= {cutoff_expr}
    GROUP BY ALL),
case_rows AS (
    SELECT request_id, flighthours, flightcycles, delays, avg_sensor_val
    FROM sensed JOIN figures USING (aircraftid, timeid) WHERE loaded_at <= {cutoff_expr})"""
    answers_cte = """
answers AS (
    SELECT *, CASE WHEN timeid IS NULL THEN 'bad_date' WHEN readings = 0 THEN 'no_sensor'
                   WHEN request_id NOT IN (SELECT request_id FROM case_rows) THEN 'no_kpi'
                   WHEN probability IS NULL THEN 'incomplete' ELSE 'scored' END AS status
    FROM sensed
    LEFT JOIN (SELECT request_id, max(probability) AS probability FROM scored GROUP BY ALL) USING (request_id))"""
    return UTILIZATION_CTE, request_ctes, build_scoring_ctes("case_rows"), answers_cte


def build_auc_ctes(scores_query: str) -> str:
    """Build the CTEs that define `areas`, which holds the ROC and precision-recall AUC per `name`.

    `scores_query` must return the columns `name`, `score` and `num_label`.
    """
    return f"""
points AS (
    SELECT name, score, count(*) AS size, sum(sum(num_label)) OVER down AS tp, sum(sum(1 - num_label)) OVER down AS fp
    FROM ({scores_query}) GROUP BY name, score WINDOW down AS (PARTITION BY name ORDER BY score DESC)),
rates AS (
    SELECT name, score, size, tp / (tp + fp) AS prec, tp / nullif(max(tp) OVER (PARTITION BY name), 0) AS recall,
           fp / nullif(max(fp) OVER (PARTITION BY name), 0) AS fpr
    FROM points),
trapezoids AS (
    SELECT name, size, (fpr - lag(fpr, 1, 0) OVER down) * (recall + lag(recall, 1, 0) OVER down) / 2 AS roc,
           (recall - lag(recall, 1, 0) OVER down) * (prec + lag(prec, 1, prec) OVER down) / 2 AS pr
    FROM rates WINDOW down AS (PARTITION BY name ORDER BY score DESC)),
areas AS (
    SELECT name, count(*) AS distinct_values, sum(size)::BIGINT AS row_count, sum(roc) AS roc_area,
           if(sum(roc) IS NULL, NULL, sum(pr)) AS pr_area
    FROM trapezoids GROUP BY name)"""


def build_query(*parts: str) -> str:
    """Combine CTEs and a final SELECT into a single SQL statement."""
    *ctes, final_select = parts
    return f"WITH RECURSIVE {','.join(ctes)}\n{final_select}"
