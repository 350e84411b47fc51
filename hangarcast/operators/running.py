"""Running totals and ranks over groups that are too large for one task.

A plain window sorts a whole group in one task. Here each group is range-partitioned into slices:
each slice is aggregated independently, and only one total per slice is carried over to later slices.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    desc_nulls_last,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

from hangarcast.functions.literals import double_array
from hangarcast.operators.binning import with_bucket
from hangarcast.runtime import materialize

SLICE = "slice"

# Slices are hash-partitioned across tasks, so using several per task reduces skew.
_SLICES_PER_TASK = 16
_MAX_SKETCH_SIZE = 65535


class RunningAggregate(NamedTuple):
    """An aggregate function that can merge its own partial results, and its default for empty input."""

    aggregate: Callable[[str], Column]
    empty: int | None = None

    def over(self, column: str, window: WindowSpec) -> Column:
        """Aggregate `column` over `window`, replacing a null result with `empty`."""
        return coalesce(self.aggregate(column).over(window), lit(self.empty))


SUM = RunningAggregate(F.sum, 0)
MAX = RunningAggregate(F.max)
BIT_OR = RunningAggregate(bit_or)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, tuple[RunningAggregate, str]],
    inclusive: bool = False,
) -> DataFrame:
    """Add a running aggregate over the group's preceding rows for each `name: (aggregate, column)` entry.

    `df` must have a `slice` column that is non-decreasing when sorted by `order_by`. If `inclusive`
    is true, the current row is included.
    """
    keys = [*group_by, SLICE]

    def accumulate(
        input_df: DataFrame, window: WindowSpec, frame_end: int
    ) -> DataFrame:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return input_df.withColumns(
            {name: agg.over(name, frame) for name, (agg, _) in aggregates.items()}
        )

    inputs = df.withColumns(
        {name: col(column) for name, (_, column) in aggregates.items()}
    )
    slice_totals = inputs.groupBy(*keys).agg(
        *(agg.aggregate(name).alias(name) for name, (agg, _) in aggregates.items())
    )
    offsets = accumulate(slice_totals, Window.partitionBy(*group_by).orderBy(SLICE), -1)
    # Prepend the aggregate of all earlier slices to each slice as an extra row. A join would add filters
    # to only one of the two uses of `df`, preventing scan reuse.
    combined = inputs.unionByName(
        offsets.withColumn("opens_slice", lit(True)), allowMissingColumns=True
    )
    slice_window = Window.partitionBy(*keys).orderBy(
        desc_nulls_last("opens_slice"), *order_by
    )
    return (
        accumulate(combined, slice_window, 0 if inclusive else -1)
        .filter("opens_slice IS NULL")
        .drop("opens_slice")
    )


def slice_borders(spark: SparkSession, column: str) -> Column:
    """Return an aggregate for the boundaries that split a finite double column into slices of similar row count.

    The boundaries only affect load balancing, not results.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(num_partitions * _SLICES_PER_TASK, _MAX_SKETCH_SIZE // 4)
    ranks = double_array(index / num_slices for index in range(1, num_slices))
    boundaries = kll_sketch_get_quantile_double(
        kll_sketch_agg_double(column, 4 * num_slices), ranks
    )
    return when(count(column) > 0, boundaries).otherwise(array())


def with_value_slices(
    df: DataFrame, column: str, boundaries: Sequence[float], descending: bool = False
) -> DataFrame:
    """Bucket `column` by `boundaries` and add a `slice` ID that increases in the sort direction."""
    slice_id = col(SLICE).cast("int")
    return with_bucket(df, column, boundaries, SLICE).withColumn(
        SLICE, -slice_id if descending else slice_id
    )


def with_rank(df: DataFrame, order_by: Sequence[Column | str], name: str) -> DataFrame:
    """Add a global, 1-based row number ordered by `order_by`, which must have no ties."""
    # Range boundaries are resampled on every execution, so materialize the slices before use.
    sliced = materialize(
        df.repartitionByRange(*order_by).withColumns(
            {SLICE: spark_partition_id(), name: lit(1)}
        )
    )
    return with_running_aggregates(
        sliced, [], order_by, {name: (SUM, name)}, inclusive=True
    ).drop(SLICE)
