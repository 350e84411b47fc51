"""Preparation and validation of the model's four features and its training examples."""

from typing import Literal, NamedTuple, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from hangarcast.domain import (
    AIRCRAFT_DAY_KEYS,
    FEATURES,
    NEGATIVE_LABEL,
    POSITIVE_LABEL,
    UTILIZATION_FEATURES,
)
from hangarcast.errors import SourceError
from hangarcast.functions.measures import all_finite
from hangarcast.functions.verdicts import label_number
from hangarcast.operators.sensors import daily_means, drop_null_keys
from hangarcast.operators.utilization import (
    join_utilization_features,
    select_utilization_features,
)

OnMissing = Literal["fail", "skip", "keep"]


class FeatureVectorResult(NamedTuple):
    """Rows with feature vectors, and the number of rows skipped because of a missing feature."""

    rows: DataFrame
    skipped_rows: int


def build_feature_rows(readings_df: DataFrame, utilization_df: DataFrame) -> DataFrame:
    """Inner join utilisation rows with their daily sensor mean. Rows with null features are kept."""
    return join_utilization_features(utilization_df, daily_means(readings_df))


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Keep the rows whose four features are all finite, as the tree requires."""
    return df.filter(all_finite(*FEATURES))


def with_num_label(training_df: DataFrame) -> DataFrame:
    """Add `num_label`, the 0/1 encoding of `label`."""
    return training_df.withColumn("num_label", label_number(col("label")))


def prepare_training_examples(training_df: DataFrame) -> DataFrame:
    """Keep the training rows with finite features and add `num_label`."""
    return with_num_label(filter_complete_rows(training_df))


def assemble_feature_vectors(
    training_df: DataFrame, on_missing: OnMissing = "fail"
) -> FeatureVectorResult:
    """Add `features`, an array of the four features as doubles, and `num_label`.

    `on_missing` controls how a null, NaN or infinite feature is handled: raise `SourceError` (`fail`),
    drop the row (`skip`), or replace the value with NaN (`keep`).
    """
    if on_missing not in get_args(OnMissing):
        raise ValueError(
            f"on_missing must be one of {get_args(OnMissing)}, not {on_missing!r}"
        )
    incomplete_count = 0
    if on_missing != "keep":
        incomplete_count = training_df.agg(
            count("*") - count_if(all_finite(*FEATURES))
        ).first()[0]
        if incomplete_count and on_missing == "fail":
            raise SourceError(
                f"{incomplete_count} training rows lack a finite value for one of {list(FEATURES)}"
            )
        training_df = filter_complete_rows(training_df)
    feature_cols = (
        when(all_finite(name), col(name).cast("double")).otherwise(float("nan"))
        for name in FEATURES
    )
    return FeatureVectorResult(
        with_num_label(training_df).withColumn("features", array(*feature_cols)),
        incomplete_count,
    )


def count_invalid_inputs(training_df: DataFrame) -> DataFrame:
    """Report `row_count`, `faulty_rows` and the lowest invalid `row_id`, if any, for each feature and `label`.

    A feature is valid if it is finite, and a label if it exactly matches one of the two label strings.
    """
    validity_checks = {name: all_finite(name) for name in FEATURES}
    validity_checks["label"] = col("label").isin(POSITIVE_LABEL, NEGATIVE_LABEL)
    row_id = (
        col("row_id") if "row_id" in training_df.columns else lit(None).cast("bigint")
    )

    def summarize_column(name: str) -> Column:
        is_invalid = ~validity_checks[name].eqNullSafe(True)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(is_invalid).alias("faulty_rows"),
            F.min(when(is_invalid, row_id)).alias("first_row_id"),
        )

    return training_df.agg(
        array(*map(summarize_column, validity_checks)).alias("columns")
    ).select(inline("columns"))


def compute_join_coverage(
    readings_df: DataFrame, utilization_df: DataFrame
) -> DataFrame:
    """Count each aircraft's days that are in both sources, in only one, or matched but missing a feature."""
    sensor_days_df = (
        drop_null_keys(readings_df)
        .groupBy(*AIRCRAFT_DAY_KEYS)
        .agg((count("value") > 0).alias("has_value"))
    )
    features_not_null = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in UTILIZATION_FEATURES)
    )
    utilization_days_df = (
        drop_null_keys(select_utilization_features(utilization_df))
        .groupBy(*AIRCRAFT_DAY_KEYS)
        .agg(bool_or(features_not_null).alias("has_figures"))
    )
    has_readings = col("has_value").isNotNull()
    has_utilization = col("has_figures").isNotNull()
    return (
        sensor_days_df.join(utilization_days_df, list(AIRCRAFT_DAY_KEYS), "full")
        .groupBy("aircraftid")
        .agg(
            count_if(has_readings & has_utilization).alias("matched_days"),
            count_if(~has_utilization).alias("sensor_only_days"),
            count_if(~has_readings).alias("utilization_only_days"),
            count_if(
                has_readings
                & has_utilization
                & ~(col("has_value") & col("has_figures"))
            ).alias("incomplete_days"),
        )
    )
