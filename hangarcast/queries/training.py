"""Queries for split threshold selection, decision tree training, and validation before deployment."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.errors import InvalidFeaturesError
from hangarcast.model.exact import grow_exact_tree
from hangarcast.model.tree import Tree
from hangarcast.operators.binning import approximate_bin_edges
from hangarcast.operators.features import filter_complete_rows
from hangarcast.operators.thresholds import best_thresholds
from hangarcast.plans import jobs, modelling
from hangarcast.plans.comparison import compare_models
from hangarcast.plans.export import export_spark_ml_model
from hangarcast.queries.fleet import FleetInputs
from hangarcast.queries.shared_sql import (
    COMPLETE_FEATURES_FILTER,
    EXAMPLES_CTE,
    FEATURE_VALUES_CTE,
    LABELLED_DAYS_CTES,
    build_query,
)
from hangarcast.runtime import unique_shared_path, create_local_df


def training_set_gate(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Train only if no feature values are missing, and return invalid row counts per column with the outcome."""
    training_df = FleetInputs(spark, data_dir).read("training_rows")
    output_dir = model_folder or unique_shared_path(spark, "model")
    try:
        column_checks = jobs.train_model(
            spark, training_df, output_dir, on_missing="fail"
        ).check
        outcome = "trained" if column_checks[0].row_count else "no_rows"
    except InvalidFeaturesError as exc:
        column_checks, outcome = exc.check, "stopped"
    schema = "column_name string, row_count bigint, faulty_rows bigint, first_row_id bigint, outcome string"
    return create_local_df(spark, [(*row, outcome) for row in column_checks], schema)


TRAINING_INPUT_FAULTS_SQL = """
WITH judged AS (
    SELECT row_id, unnest(['flighthours', 'flightcycles', 'delays', 'avg_sensor_val', 'label']) AS column_name,
           unnest([isfinite(flighthours), flightcycles IS NOT NULL, delays IS NOT NULL, isfinite(avg_sensor_val),
                   label IN ('Maintenance', 'NonMaintenance')]) IS NOT TRUE AS faulty
    FROM training_rows)
SELECT column_name, count(row_id) AS row_count, count(row_id) FILTER (faulty) AS faulty_rows,
       min(row_id) FILTER (faulty) AS first_row_id,
       CASE WHEN count(row_id) = 0 THEN 'no_rows'
            WHEN EXISTS (FROM judged j WHERE j.faulty AND j.column_name != 'label') THEN 'stopped'
            ELSE 'trained' END AS outcome
FROM (SELECT unnest(['flighthours', 'flightcycles', 'delays', 'avg_sensor_val', 'label']) AS column_name)
LEFT JOIN judged USING (column_name) GROUP BY column_name"""


def split_candidates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate split thresholds: the approximate edges of 32 equal-frequency bins per feature."""
    return approximate_bin_edges(FleetInputs(spark, data_dir).examples)


def best_gini_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's exact best threshold by Gini gain, as a single-rule baseline for the tree."""
    return best_thresholds(FleetInputs(spark, data_dir).examples)


BEST_GINI_SPLIT_SQL = build_query(
    EXAMPLES_CTE,
    FEATURE_VALUES_CTE,
    """
    sides AS (
        SELECT feature, (value + lead(value) OVER up) / 2 AS threshold,
               sum(count(*)) OVER up AS ln, sum(sum(num_label)) OVER up AS lp,
               sum(count(*)) OVER (PARTITION BY feature) AS n, sum(sum(num_label)) OVER (PARTITION BY feature) AS p
        FROM feature_values GROUP BY feature, value WINDOW up AS (PARTITION BY feature ORDER BY value)),
    near_best AS (
        SELECT *, (2 * p * (n - p) / n - 2 * lp * (ln - lp) / ln
                   - 2 * (p - lp) * (n - ln - p + lp) / (n - ln)) / n AS gain
        FROM sides WHERE threshold IS NOT NULL
        QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-12)""",
    """
    SELECT feature, threshold, gain, ln::BIGINT AS left_rows, lp::BIGINT AS left_positives,
           (n - ln)::BIGINT AS right_rows, (p - lp)::BIGINT AS right_positives
    FROM near_best QUALIFY ln = min(ln) OVER (PARTITION BY feature)""",
)


def exact_tree_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a deterministic depth-five tree using exact bin edges, and return its nodes."""
    return _to_node_table(spark, grow_exact_tree(FleetInputs(spark, data_dir).examples))


def tree_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree on 70% of the examples, and return the leaf, probability and prediction for every example."""
    predictions_df = modelling.holdout_predictions(
        FleetInputs(spark, data_dir).examples
    )
    return predictions_df.select(
        "row_id", "part", "num_label", "leaf", "probability", "prediction"
    )


def saved_tree_nodes(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Fit the final tree on all examples, save it, and return the nodes of the reloaded model."""
    tree = modelling.fit_final_tree(
        FleetInputs(spark, data_dir).examples,
        model_folder or unique_shared_path(spark, "model"),
    )
    return _to_node_table(spark, tree)


def spark_ml_export(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Export the tree as a native Spark ML model, then reload and evaluate it with Spark ML."""
    return export_spark_ml_model(
        FleetInputs(spark, data_dir).examples,
        model_folder or unique_shared_path(spark, "spark-ml-model"),
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    model_folder: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Retrain, compare with the stored tree on held-out rows, and save the better model as the current one."""
    fleet = FleetInputs(spark, data_dir)
    output_dir = model_folder or unique_shared_path(spark, "model")
    return modelling.retrain_and_promote(
        fleet.examples, fleet.load_tree(model_path), output_dir
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the decision tree with a random forest, boosted trees and logistic regression on held-out rows."""
    return compare_models(FleetInputs(spark, data_dir).examples)


def tree_depth_cross_validation(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Select a tree depth of 3, 5 or 8 by three-fold cross-validation, and save the best model."""
    return modelling.cross_validate_depth(
        FleetInputs(spark, data_dir).examples,
        model_folder or unique_shared_path(spark, "model"),
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the tree month by month, retraining on earlier data each time."""
    return modelling.walk_forward(
        filter_complete_rows(FleetInputs(spark, data_dir).labelled)
    )


def unseen_aircraft_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tree's performance on held-out aircraft and on aircraft in the training set."""
    return modelling.validate_on_unseen_aircraft(
        filter_complete_rows(FleetInputs(spark, data_dir).labelled)
    )


def trees_per_subsystem(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Fit and save a tree for each of the five subsystems that interrupt operations most often."""
    fleet = FleetInputs(spark, data_dir)
    output_dir = model_folder or unique_shared_path(spark, "models")
    return modelling.fit_subsystem_trees(
        fleet.readings, fleet.utilization, fleet.log, output_dir
    )


# The output columns of `trees_per_subsystem` that do not depend on the fitted models.
SUBSYSTEM_LABEL_COUNTS_SQL = build_query(
    *LABELLED_DAYS_CTES,
    f"""
    SELECT subsystem, (SELECT count(*) FROM feature_rows WHERE {COMPLETE_FEATURES_FILTER}) AS row_count,
           (SELECT count(*) FROM feature_rows f WHERE {COMPLETE_FEATURES_FILTER} AND EXISTS (
                FROM unscheduled e WHERE e.subsystem = busy.subsystem AND e.aircraftid = f.aircraftid
                                     AND e.timeid BETWEEN f.timeid AND f.timeid + 7)) AS positives
    FROM (SELECT subsystem FROM unscheduled WHERE subsystem IS NOT NULL
          GROUP BY subsystem ORDER BY count(*) DESC, subsystem LIMIT 5) busy""",
)


def _to_node_table(spark: SparkSession, tree: Tree) -> DataFrame:
    """Return the tree's nodes as a DataFrame, which is empty if there were no training examples."""
    return tree.to_frame(spark).filter("negatives + positives > 0")
