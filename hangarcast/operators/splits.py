"""Train/validation split strategies that assign each row a `part`."""

import math
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    datediff,
    lit,
    md5,
    pmod,
    rand,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

TRAIN = "train"
VALIDATION = "validation"
GAP = "gap"

# Relative sizes of the training and validation sets.
DEFAULT_WEIGHTS = (0.7, 0.3)
DEFAULT_SEED = 17

_HASH_DIGITS = 4


def random_split_column(
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    row_id: str | None = None,
) -> Column:
    """Assign each row to a split independently at random.

    If `row_id` names a unique ID column, the assignment depends only on that ID and the seed.
    Otherwise it depends on the row's position in its partition, so materialize the result before reusing it.
    """
    random_value = (
        rand(seed)
        if row_id is None
        else shiftrightunsigned(xxhash64(lit(seed), row_id), 11) / 2**53
    )
    return _split_column(random_value < float(_train_fraction(weights)))


def split_column_by_row_id(row_id: str = "row_id") -> Column:
    """Assign seven of every ten consecutive IDs to training, leaving a fixed holdout set for model comparison."""
    return _split_column(pmod(row_id, 10) < 7)


def split_column_by_key(weights: Sequence[float] = DEFAULT_WEIGHTS) -> Column:
    """Split by the MD5 hash of the aircraft-day key, so assignments are reproducible across runs and engines."""
    return _split_column_by_hash(
        concat("aircraftid", lit("#"), col("timeid").cast("string")), weights
    )


def split_column_by_aircraft(weights: Sequence[float] = DEFAULT_WEIGHTS) -> Column:
    """Split by the MD5 hash of `aircraftid`, so an aircraft's adjacent days can't leak into validation."""
    return _split_column_by_hash(col("aircraftid"), weights)


def split_column_by_date(cutoff: date | None, horizon_days: int) -> Column:
    """Assign days after `cutoff` to validation, days whose label horizon crosses it to `gap`, and the rest to train."""
    days_to_cutoff = datediff(lit(cutoff).cast("date"), "timeid")
    return (
        when(days_to_cutoff < 0, VALIDATION)
        .when(days_to_cutoff >= horizon_days, TRAIN)
        .otherwise(GAP)
    )


def find_cutoff_date(
    daily_counts: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> date | None:
    """Return the earliest date whose cumulative row count reaches the training fraction, or None for empty input.

    `daily_counts` has one `row_count` per `timeid`, so the window size is bounded by the date range.
    """
    ratio = _train_fraction(weights)
    cumulative = F.sum("row_count").over(Window.orderBy("timeid")).cast("decimal(20)")
    total = F.sum("row_count").over(Window.partitionBy()).cast("decimal(20)")
    days = daily_counts.select(
        "timeid",
        (cumulative * ratio.denominator >= total * ratio.numerator).alias("reached"),
    )
    return days.filter("reached").agg(F.min("timeid")).first()[0]


def label_counts(df: DataFrame, *group_by: str) -> DataFrame:
    """Compute `row_count` and `positives` for each group of labeled rows."""
    return df.groupBy(*group_by).agg(
        count("*").alias("row_count"), F.sum("num_label").alias("positives")
    )


def _split_column_by_hash(key: Column, weights: Sequence[float]) -> Column:
    # With the default weights, hash prefixes below b333 are assigned to training.
    max_train_prefix = math.floor(_train_fraction(weights) * 16**_HASH_DIGITS) - 1
    return _split_column(
        substring(md5(key), 1, _HASH_DIGITS) <= f"{max_train_prefix:0{_HASH_DIGITS}x}"
    )


def _train_fraction(weights: Sequence[float]) -> Fraction:
    if len(weights) != 2 or min(weights) < 0 or not 0 < sum(weights) < math.inf:
        raise ValueError(
            f"weights must be two non-negative numbers with a positive sum, not {weights!r}"
        )
    train_weight, validation_weight = (Fraction(weight) for weight in weights)
    return (train_weight / (train_weight + validation_weight)).limit_denominator()


def _split_column(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(VALIDATION)
