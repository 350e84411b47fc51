"""Gini decision tree training with Spark ML, in two passes over the examples regardless of depth.

A tree with 32 bins per feature can't distinguish rows that share all four bins. Each feature is
therefore quantized to the nearest of 32 quantile levels, identical rows are aggregated into counts
(at most 32^4 cells for any input size), and Spark ML fits the weighted cells. Its thresholds are the
midpoints between levels, which are also the bin edges used for quantization, so the model applies
to raw features unchanged and its class counts are exact.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame

from hangarcast.domain import FEATURES
from hangarcast.model.spark_ml import SparkTree, from_spark_model, with_feature_vector
from hangarcast.model.store import MAX_DEPTH
from hangarcast.model.tree import Tree
from hangarcast.operators.binning import (
    binned_features,
    count_cells,
    compute_feature_quantiles,
)
from hangarcast.runtime import run_concurrently, materialize

MAX_BINS = 128

_QUANTILES_PER_BIN = 15


@dataclass(frozen=True)
class TreeSettings:
    """Decision tree hyperparameters.

    With `merge_leaves`, the estimator is `DecisionTreeClassifier`, which merges sibling leaves that
    predict the same class. Predictions are unchanged but the probabilities become coarser, and the
    tree can collapse to a single leaf when positives are rare. Otherwise the estimator is
    `DecisionTreeRegressor` on the 0/1 label, which keeps those leaves. Both choose the same splits,
    because the variance of a 0/1 label is half its Gini impurity.
    """

    max_depth: int = 5
    max_bins: int = 32
    merge_leaves: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must be between 0 and {MAX_DEPTH}, not {self.max_depth}"
            )
        if not 2 <= self.max_bins <= MAX_BINS:
            raise ValueError(
                f"max_bins must be between 2 and {MAX_BINS}, not {self.max_bins}"
            )


DEFAULT_SETTINGS = TreeSettings()


def fit_tree(examples_df: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS) -> Tree:
    """Fit a tree that predicts `num_label` from the four features, which must be finite."""
    return fit_trees(examples_df, ["num_label"], settings)[0]


def fit_trees(
    examples_df: DataFrame,
    label_cols: Sequence[str],
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> list[Tree]:
    """Fit one tree per 0/1 column in `label_cols`, sharing the same two passes over the data."""
    models = fit_spark_models(examples_df, label_cols, settings)
    return [from_spark_model(model) for model in models] or [
        Tree.untrained() for _ in label_cols
    ]


def fit_spark_models(
    examples_df: DataFrame, label_cols: Sequence[str], settings: TreeSettings
) -> list[SparkTree]:
    """Like `fit_trees`, but return Spark ML models, or an empty list if there are no examples."""
    cell_dfs = build_weighted_cells(examples_df, label_cols, settings)
    return run_concurrently(
        examples_df.sparkSession,
        lambda df: _build_estimator(settings).fit(df),
        cell_dfs,
    )


def build_weighted_cells(
    examples_df: DataFrame, label_cols: Sequence[str], settings: TreeSettings
) -> list[DataFrame]:
    """Return a DataFrame of cells (`features`, `label`, `weight`) per label column, or an empty list for empty input."""
    levels = _compute_feature_levels(examples_df, settings.max_bins)
    if not levels or not label_cols:
        return []
    bin_edges = {
        name: [(low + high) / 2 for low, high in pairwise(values)]
        for name, values in levels.items()
    }
    vectors_df = with_feature_vector(
        materialize(
            count_cells(examples_df, binned_features(bin_edges, levels), label_cols)
        )
    )
    stack_exprs = (
        f"stack(2, 0D, size - `{label_col}`, 1D, `{label_col}`) AS (label, weight)"
        for label_col in label_cols
    )
    return [
        vectors_df.selectExpr("features", stack_expr).filter("weight > 0")
        for stack_expr in stack_exprs
    ]


def get_estimator_params(settings: TreeSettings) -> dict[str, str | int]:
    """Return the Spark ML tree estimator parameters for fitting the output of `build_weighted_cells`."""
    # Spark ML samples maxBins^2 rows to find candidate thresholds. The cells are already binned, so
    # a high maxBins adds no thresholds; it only ensures that the sample includes every cell.
    max_weighted_rows = 2 * settings.max_bins ** len(FEATURES)
    return {
        "weightCol": "weight",
        "maxDepth": settings.max_depth,
        "maxBins": math.isqrt(max_weighted_rows) + 1,
    }


def _compute_feature_levels(
    examples_df: DataFrame, max_bins: int
) -> dict[str, list[float]]:
    """Select up to `max_bins` quantization levels per feature from a much finer quantile grid.

    This gives a rare count value its own level, while a very frequent value takes up only one.
    """
    num_quantiles = max_bins * _QUANTILES_PER_BIN
    quantiles = compute_feature_quantiles(
        examples_df, [(index + 0.5) / num_quantiles for index in range(num_quantiles)]
    ).first()
    return (
        {
            name: _downsample(_drop_indistinct_values(quantiles[name]), max_bins)
            for name in FEATURES
        }
        if quantiles.row_count
        else {}
    )


def _downsample(values: Sequence[float], limit: int) -> list[float]:
    """Return the middle value of each of `limit` equal-sized chunks, or all values if there are at most `limit`."""
    count = min(limit, len(values))
    return [
        values[(2 * index + 1) * len(values) // (2 * count)] for index in range(count)
    ]


def _drop_indistinct_values(values: Sequence[float]) -> list[float]:
    """Drop duplicates and values so close to their predecessor that no floating-point midpoint lies between them."""
    distinct_values = [values[0]]
    for value in values[1:]:
        if distinct_values[-1] < (distinct_values[-1] + value) / 2 < value:
            distinct_values.append(value)
    return distinct_values


def _build_estimator(
    settings: TreeSettings,
) -> DecisionTreeClassifier | DecisionTreeRegressor:
    if settings.merge_leaves:
        return DecisionTreeClassifier(impurity="gini", **get_estimator_params(settings))
    return DecisionTreeRegressor(impurity="variance", **get_estimator_params(settings))
