"""Jobs that write labelled rows as training and validation splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hangarcast.domain import DEFAULT_LABEL_RULE
from hangarcast.operators.splits import (
    DEFAULT_WEIGHTS,
    GAP,
    find_cutoff_date,
    label_counts,
    split_column_by_aircraft,
    split_column_by_date,
)
from hangarcast.runtime import materialize
from hangarcast.sources.tables import write_table


def write_aircraft_split(
    labelled_df: DataFrame, table: str, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Write each aircraft to either the `part=train` or `part=validation` partition; return counts per aircraft."""
    written_df = write_table(
        labelled_df.withColumn("part", split_column_by_aircraft(weights)),
        table,
        partition_by=["part"],
    )
    return label_counts(written_df, "aircraftid", "part")


def write_date_split(
    labelled_df: DataFrame,
    table: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    horizon_days: int = DEFAULT_LABEL_RULE.horizon_days,
) -> DataFrame:
    """Write a chronological split to the `part=train` and `part=validation` partitions; return counts per day.

    Gap days, whose label horizon overlaps the validation period, are counted but not written.
    """
    df = materialize(labelled_df)
    daily_counts_df = label_counts(df, "timeid")
    split_col = split_column_by_date(
        find_cutoff_date(daily_counts_df, weights), horizon_days
    )
    write_table(
        df.withColumn("part", split_col).filter(col("part") != GAP),
        table,
        partition_by=["part"],
    )
    return daily_counts_df.select(
        "timeid", split_col.alias("part"), "row_count", "positives"
    )
