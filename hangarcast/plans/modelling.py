"""Jobs that fit decision trees for evaluation or deployment.

"Examples" are rows with four finite features and `num_label`.
"""

import logging
from collections.abc import Sequence
from datetime import date
from statistics import fmean
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, date_add, pmod, trunc

from hangarcast.domain import DEFAULT_LABEL_RULE, FEATURES, LabelRule
from hangarcast.errors import InvalidModelError
from hangarcast.model.store import load_tree, save_tree
from hangarcast.model.training import (
    DEFAULT_SETTINGS,
    TreeSettings,
    fit_tree,
    fit_trees,
)
from hangarcast.model.tree import Tree
from hangarcast.operators.features import filter_complete_rows
from hangarcast.operators.labels import (
    get_top_subsystems,
    build_subsystem_labelled_rows,
)
from hangarcast.operators.metrics import with_class_indicators
from hangarcast.operators.scoring import score_rows
from hangarcast.operators.splits import (
    TRAIN,
    VALIDATION,
    split_column_by_aircraft,
    split_column_by_row_id,
)
from hangarcast.operators.tree_reports import cell_counts, compare_scores, tree_areas
from hangarcast.runtime import cached, run_concurrently, materialize, create_local_df

logger = logging.getLogger(__name__)


def holdout_predictions(
    examples_df: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit on the fixed training split and return every example with its `part`, leaf, probability and prediction."""
    split_df = examples_df.withColumn("part", split_column_by_row_id())
    return score_rows(split_df, fit_tree(_filter_split(split_df, TRAIN), settings))


def fit_final_tree(
    examples_df: DataFrame, model_folder: str, settings: TreeSettings = DEFAULT_SETTINGS
) -> Tree:
    """Fit on all examples, save the tree, and return the reloaded copy. Nothing is saved if the input is empty."""
    spark = examples_df.sparkSession
    fitted_tree = fit_tree(examples_df, settings)
    if not fitted_tree.root.size:
        return fitted_tree
    save_tree(spark, fitted_tree, model_folder)
    reloaded_tree = load_tree(spark, model_folder)
    if reloaded_tree != fitted_tree:
        raise InvalidModelError(
            f"The model loaded from {model_folder} is not the one just saved"
        )
    return reloaded_tree


class ChallengerResult(NamedTuple):
    """A challenger tree, with its and the champion's ROC AUC on the same holdout (None unless both classes occur)."""

    tree: Tree
    validation_rows: int
    new_area: float | None
    stored_area: float | None

    @property
    def is_won(self) -> bool:
        """Whether the challenger's ROC AUC is strictly higher than the champion's."""
        return self.new_area is not None and self.new_area > self.stored_area


def evaluate_challenger(
    split_df: DataFrame, champion: Tree, settings: TreeSettings = DEFAULT_SETTINGS
) -> ChallengerResult:
    """Fit a challenger on the training split and compare it with `champion` on the validation split, as set by `part`."""
    challenger = fit_tree(_filter_split(split_df, TRAIN), settings)
    scores = {"new": challenger.probability(), "stored": champion.probability()}
    challenger_metrics, champion_metrics = sorted(
        compare_scores(
            with_class_indicators(_filter_split(split_df, VALIDATION)), scores
        ).collect()
    )
    logger.info(
        "ROC area on %d held-out rows: new %s, stored %s",
        challenger_metrics.row_count,
        challenger_metrics.roc_area,
        champion_metrics.roc_area,
    )
    return ChallengerResult(
        challenger,
        challenger_metrics.row_count,
        challenger_metrics.roc_area,
        champion_metrics.roc_area,
    )


def retrain_and_promote(
    examples_df: DataFrame,
    champion: Tree,
    model_folder: str,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare a newly trained challenger with the champion on the same validation rows, and save the better one.

    The challenger must be strictly better. Returns one row each for the `stored` and `new` models.
    """
    spark = examples_df.sparkSession
    result = evaluate_challenger(
        examples_df.withColumn("part", split_column_by_row_id()), champion, settings
    )
    save_tree(spark, result.tree if result.is_won else champion, model_folder)
    return create_local_df(
        spark,
        [
            ("stored", result.validation_rows, result.stored_area, not result.is_won),
            ("new", result.validation_rows, result.new_area, result.is_won),
        ],
        "model string, validation_rows bigint, roc_area double, is_current boolean",
    )


def cross_validate_depth(
    examples_df: DataFrame,
    model_folder: str,
    depths: Sequence[int] = (3, 5, 8),
    folds: int = 3,
    max_bins: int = DEFAULT_SETTINGS.max_bins,
) -> DataFrame:
    """Select the depth with the best mean ROC AUC, and save a tree of that depth fitted on all examples.

    The input is read once. A shallow tree is a truncation of a deeper one, so trees for each fold and
    the full dataset are fitted concurrently at the maximum depth only, then truncated as needed.
    """
    spark = examples_df.sparkSession
    max_depth_settings = TreeSettings(max(depths), max_bins)
    folds_df = examples_df.select(
        *FEATURES, "num_label", pmod("row_id", folds).alias("fold")
    )

    def fit_and_validate(fold: int | None) -> tuple[Tree, list[tuple]]:
        if fold is None:
            return fit_tree(folds_df, max_depth_settings), []
        tree = fit_tree(folds_df.filter(col("fold") != fold), max_depth_settings)
        validation_counts_df = cell_counts(folds_df.filter(col("fold") == fold), tree)
        metrics = compare_scores(
            validation_counts_df,
            {depth: tree.cut(depth).probability() for depth in depths},
        ).collect()
        return tree, [
            (row.name, fold, tree.root.size, row.row_count, row.roc_area)
            for row in metrics
        ]

    with cached(folds_df):
        (full_data_tree, _), *fold_outputs = run_concurrently(
            spark, fit_and_validate, [None, *range(folds)]
        )
    results = [result for _, fold_results in fold_outputs for result in fold_results]

    def compute_mean_auc(candidate_depth: int) -> float:
        return fmean(
            [
                auc
                for depth, *_, auc in results
                if depth == candidate_depth and auc is not None
            ]
            or [0.0]
        )

    best_depth = max(sorted(depths), key=compute_mean_auc)
    save_tree(spark, full_data_tree.cut(best_depth), model_folder)
    return create_local_df(
        spark,
        [(depth, *rest, depth == best_depth) for depth, *rest in sorted(results)],
        "max_depth int, fold int, train_rows bigint, validation_rows bigint, roc_area double, chosen boolean",
    )


def walk_forward(
    examples_df: DataFrame,
    horizon_days: int = DEFAULT_LABEL_RULE.horizon_days,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest monthly retraining: for each month, evaluate a tree fitted on labels that matured before it."""
    spark = examples_df.sparkSession
    df = materialize(examples_df.select("timeid", *FEATURES, "num_label")).withColumns(
        {
            "month_start": trunc("timeid", "month"),
            "label_final": date_add("timeid", horizon_days),
        }
    )
    months, first_maturity_date = df.agg(
        collect_set("month_start"), F.min("label_final")
    ).first()

    def fit_and_validate(month: date) -> tuple:
        tree = fit_tree(df.filter(col("label_final") < month), settings)
        metrics = tree_areas(
            df.filter(col("month_start") == month), tree, ["month_start"]
        ).first()
        return month, tree.root.size, metrics.row_count, metrics.roc_area

    return create_local_df(
        spark,
        run_concurrently(
            spark,
            fit_and_validate,
            sorted(month for month in months if month > first_maturity_date),
        ),
        "month_start date, train_rows bigint, validation_rows bigint, roc_area double",
    )


def validate_on_unseen_aircraft(
    examples_df: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split by aircraft, fit on the training split, and report ROC AUC for both splits."""
    split_df = materialize(
        examples_df.select(
            *FEATURES, "num_label", split_column_by_aircraft().alias("part")
        )
    )
    tree = fit_tree(_filter_split(split_df, TRAIN), settings)
    return tree_areas(
        split_df, tree, ["part"], F.sum("positives").alias("positives")
    ).select("part", "row_count", "positives", "roc_area")


def fit_subsystem_trees(
    readings_df: DataFrame,
    utilization_df: DataFrame,
    log_df: DataFrame,
    models_folder: str,
    top_n: int = 5,
    rule: LabelRule = DEFAULT_LABEL_RULE,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save a tree for each of the `top_n` subsystems with the most operational interruptions.

    The models differ only in their label column, so they share all passes over the data.
    """
    spark = log_df.sparkSession
    schema = "subsystem string, row_count bigint, positives bigint, leaves int, correct bigint"
    subsystems = get_top_subsystems(log_df, top_n, rule.kinds)
    if not subsystems:
        return create_local_df(spark, [], schema)
    subsystem_by_label = {
        f"label_{index}": code for index, code in enumerate(subsystems)
    }
    labelled_df = filter_complete_rows(
        build_subsystem_labelled_rows(
            readings_df, utilization_df, log_df, subsystem_by_label, rule
        )
    )
    fitted_trees = fit_trees(
        materialize(labelled_df.select(*FEATURES, *subsystem_by_label)),
        list(subsystem_by_label),
        settings,
    )
    tree_by_subsystem = dict(zip(subsystems, fitted_trees, strict=True))

    def save_and_summarize(subsystem: str) -> tuple:
        tree = tree_by_subsystem[subsystem]
        save_tree(spark, tree, subsystem_model_folder(models_folder, subsystem))
        correct_count = sum(max(leaf.negatives, leaf.positives) for leaf in tree.leaves)
        return (
            subsystem,
            tree.root.size,
            tree.root.positives,
            len(tree.leaves),
            correct_count,
        )

    return create_local_df(
        spark, run_concurrently(spark, save_and_summarize, subsystems), schema
    )


def subsystem_model_folder(models_folder: str, subsystem: str) -> str:
    """Return a subsystem's model path. The subsystem code is URL-encoded, since the log may contain arbitrary text."""
    return f"{models_folder}/subsystem={quote(subsystem, safe='')}"


def _filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(col("part") == split_name)
