"""Quantile computation and binning for the four features."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode

from hangarcast.domain import FEATURES
from hangarcast.functions.literals import double_sql

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

ValuesByFeature = Mapping[str, Sequence[float]]


def compute_feature_quantiles(
    examples_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return one row with `row_count` and an array of approximate quantiles for each feature."""
    probabilities_sql = f"array({', '.join(map(double_sql, probabilities))})"
    return examples_df.selectExpr(
        "count(*) AS row_count",
        *(
            f"percentile_approx(double({name}), {probabilities_sql}, {QUANTILE_ACCURACY}) AS {name}"
            for name in FEATURES
        ),
    )


def approximate_bin_edges(examples_df: DataFrame, num_bins: int = 32) -> DataFrame:
    """Return each feature's approximate equal-frequency bin edges as an index (`border`) and a value (`threshold`)."""
    return (
        compute_feature_quantiles(
            examples_df, [edge_index / num_bins for edge_index in range(1, num_bins)]
        )
        .unpivot("row_count", list(FEATURES), "feature", "thresholds")
        .select(
            "feature",
            "row_count",
            posexplode("thresholds").alias("position", "threshold"),
        )
        .select(
            "feature", (col("position") + 1).alias("border"), "threshold", "row_count"
        )
    )


def with_bucket(
    df: DataFrame, input_col: str, bin_edges: Sequence[float], output_col: str
) -> DataFrame:
    """Add the bucket index: the number of `bin_edges` at or below the finite `input_col`. Accepts any number of edges."""
    splits = [-math.inf, *sorted(set(bin_edges) or {0.0}), math.inf]
    return Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)


def binned_features(
    bin_edges: ValuesByFeature, bin_values: ValuesByFeature | None = None
) -> list[Column]:
    """Return columns that map each feature to its bin's representative value, by default the upper edge.

    Each feature's `bin_edges` must be ascending. Bins include their upper edge.
    """
    values = bin_values or {name: [*bin_edges[name], math.inf] for name in FEATURES}
    return [
        expr(_bin_sql(name, bin_edges[name], values[name])).alias(name)
        for name in FEATURES
    ]


def count_cells(
    examples_df: DataFrame, feature_cols: Sequence[Column], label_cols: Sequence[str]
) -> DataFrame:
    """Count the examples (`size`) and sum each of `label_cols` per combination of `binned_features`.

    The number of cells is bounded by the number of bin combinations, regardless of input size.
    """
    return examples_df.groupBy(*feature_cols).agg(
        count("*").alias("size"), *(F.sum(name).alias(name) for name in label_cols)
    )


def _bin_sql(feature: str, bin_edges: Sequence[float], values: Sequence[float]) -> str:
    """Build a nested SQL `IF` that finds the value of the feature's bin by binary search."""
    if not bin_edges:
        return double_sql(values[0])
    middle = len(bin_edges) // 2
    lower_sql = _bin_sql(feature, bin_edges[:middle], values[: middle + 1])
    upper_sql = _bin_sql(feature, bin_edges[middle + 1 :], values[middle + 1 :])
    return f"IF({feature} <= {double_sql(bin_edges[middle])}, {lower_sql}, {upper_sql})"
