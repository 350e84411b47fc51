"""Skew-tolerant joins on aircraft and day."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, to_date, unix_date, xxhash64

# Only a hash of each key is broadcast, so this limit amounts to tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def join_day_facts(
    df: DataFrame, facts_df: DataFrame, how: str = "inner", also_on: Sequence[str] = ()
) -> DataFrame:
    """Join `facts_df`, which has one row per join key, to `df`, whose keys may be heavily skewed.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of a join come directly
    from a shuffle. `facts_df` is typically aggregated on the same key, so Spark would reuse its
    partitioning and leave a hot key to a single task. Joining on the day number instead of the date
    costs one shuffle of the small aggregate and lets AQE split the partition.
    """
    day_number = unix_date("timeid")
    return (
        df.withColumn("day_number", day_number)
        .join(
            facts_df.withColumn("day_number", day_number).drop("timeid"),
            ["aircraftid", "day_number", *also_on],
            how,
        )
        .drop("day_number")
    )


def build_aircraft_day_prefilter(
    keys_df: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that drops aircraft-days not in `keys_df` ahead of a shuffle. False positives are possible.

    `keys_df` is counted eagerly. If it is too large to broadcast, the transform is a no-op.
    """
    if keys_df.count() > MAX_BROADCAST_KEYS:
        return lambda df: df
    key_hash = xxhash64("aircraftid", to_date("timeid"))
    key_hashes_df = broadcast(keys_df.select(key_hash.alias("wanted_key")))
    return lambda df: df.join(key_hashes_df, key_hash == col("wanted_key"), "semi")
