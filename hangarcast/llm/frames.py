"""DataFrame helpers shared by the corpus operators: materialization and scalable joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, lit, make_valid_utf8

from hangarcast.runtime import unique_shared_path

# Broadcast rows only ever have a few numeric columns, so this amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def sanitize_text(text: Column | str = "text") -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in shared storage and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = unique_shared_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_count_bound: int | None = None) -> DataFrame:
    """Add a broadcast join hint to a narrow DataFrame if it is small, and a sort-merge join hint otherwise.

    Triggers a count unless the caller provides an upper bound in `row_count_bound`.
    """
    row_count = df.count() if row_count_bound is None else row_count_bound
    return df.hint("broadcast" if row_count <= MAX_BROADCAST_ROWS else "merge")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be arbitrarily skewed, to `lookup_df`, which has one row per integer `key`.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle and nothing
    depends on the join's output partitioning. Joining on the key's bitwise complement ensures both.
    """
    join_key = bitwise_not(key)
    lookup_df = lookup_df.withColumn("complement", join_key).drop(key)
    return (
        df.withColumn("complement", join_key)
        .join(lookup_df, "complement", how)
        .drop("complement")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
