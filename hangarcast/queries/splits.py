"""Train/validation split strategies: random, by key hash, by aircraft and by date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import AIRCRAFT_DAY_KEYS
from hangarcast.operators.splits import (
    DEFAULT_SEED,
    DEFAULT_WEIGHTS,
    split_column_by_key,
    random_split_column,
)
from hangarcast.plans.datasets import write_aircraft_split, write_date_split
from hangarcast.queries.fleet import FleetInputs
from hangarcast.queries.shared_sql import LABELLED_DAYS_CTES, build_query
from hangarcast.runtime import unique_shared_path


def random_split(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign each archived training row to a split. The result depends on the seed, not the file layout."""
    split_col = random_split_column(weights, seed, row_id="row_id")
    return (
        FleetInputs(spark, data_dir)
        .read("training_rows")
        .select("row_id", split_col.alias("part"))
    )


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled rows by a hash of the aircraft-day key, so assignments stay stable as rows are added."""
    return FleetInputs(spark, data_dir).labelled.select(
        *AIRCRAFT_DAY_KEYS, "label", split_column_by_key().alias("part")
    )


HASH_SPLIT_SQL = build_query(
    *LABELLED_DAYS_CTES,
    """
    SELECT aircraftid, timeid, label, if(md5(aircraftid || '#' || timeid) < 'b333', 'train', 'validation') AS part
    FROM labelled""",
)


def split_by_aircraft(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write the labelled rows with each aircraft in a single split, and return each aircraft's split and counts."""
    return write_aircraft_split(
        FleetInputs(spark, data_dir).labelled,
        table or unique_shared_path(spark, "aircraft-split"),
    )


SPLIT_BY_AIRCRAFT_SQL = build_query(
    *LABELLED_DAYS_CTES,
    """
    SELECT aircraftid, if(md5(aircraftid) < 'b333', 'train', 'validation') AS part,
           count(*) AS row_count, sum(num_label)::BIGINT AS positives
    FROM labelled GROUP BY ALL""",
)


def split_by_date(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write the labelled rows as a chronological split with a gap, and return each day's split and counts."""
    return write_date_split(
        FleetInputs(spark, data_dir).labelled,
        table or unique_shared_path(spark, "date-split"),
    )


SPLIT_BY_DATE_SQL = build_query(
    *LABELLED_DAYS_CTES,
    """
    cut AS (
        SELECT min(timeid) AS cut_day
        FROM (SELECT timeid FROM labelled QUALIFY 10 * count(*) OVER (ORDER BY timeid) >= 7 * count(*) OVER ()))""",
    """
    SELECT timeid,
           CASE WHEN timeid > (FROM cut) THEN 'validation' WHEN timeid + 7 <= (FROM cut) THEN 'train' ELSE 'gap' END
               AS part,
           count(*) AS row_count, sum(num_label)::BIGINT AS positives
    FROM labelled GROUP BY timeid""",
)
