"""Feature drift relative to the model's training data."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    inline,
    lit,
    log,
    struct,
    when,
    zip_with,
)

from hangarcast.domain import FEATURES
from hangarcast.functions.literals import double_array, double_sql
from hangarcast.operators.thresholds import exact_bin_boundaries, feature_values

# Added to every bin's count so that an empty bin doesn't make the PSI infinite.
_SMOOTHING = 0.5


def compute_feature_psi(
    training_df: DataFrame,
    current_df: DataFrame,
    group_cols: Sequence[str],
    num_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) and the current and training means per group and feature.

    PSI sums `(p - q) * ln(p / q)` over the training set's quantile bins, where `p` and `q` are the
    proportions of the two datasets in a bin. Below 0.1 is commonly considered stable and above 0.25 a
    reason to retrain. PSI is null if `training_df` is empty. Both inputs must have finite features.
    """
    training_values = feature_values(training_df)
    bin_edges = exact_bin_boundaries(training_values, num_bins)
    profile_cols = [
        expr(_profile_sql(name, bin_edges[name])).alias(name) for name in FEATURES
    ]
    baseline = training_df.agg(*profile_cols).first()

    def build_drift_struct(name: str) -> Column:
        terms = zip_with(
            f"{name}.shares",
            double_array(baseline[name].shares),
            lambda p, q: (p - q) * log(p / q),
        )
        psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        return struct(
            lit(name).alias("feature"),
            "row_count",
            col(f"{name}.mean").alias("mean_value"),
            lit(baseline[name].mean).cast("double").alias("training_mean"),
            when(lit(training_values.size > 0), psi).alias("stability_index"),
        )

    profiles_df = current_df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), *profile_cols
    )
    return profiles_df.select(
        *group_cols, inline(array(*map(build_drift_struct, FEATURES)))
    )


def _profile_sql(feature: str, bin_edges: Sequence[float]) -> str:
    """Build a SQL aggregate for the feature's `mean` and its smoothed bin proportions (`shares`)."""
    edge_literals = [double_sql(edge) for edge in (-math.inf, *bin_edges, math.inf)]
    smoothed_total = f"(count(*) + {double_sql(_SMOOTHING * (len(bin_edges) + 1))})"
    proportions = (
        f"(count_if({feature} > {low} AND {feature} <= {high}) + {double_sql(_SMOOTHING)}) / {smoothed_total}"
        for low, high in pairwise(edge_literals)
    )
    return f"struct(avg({feature}) AS mean, array({', '.join(proportions)}) AS shares)"
