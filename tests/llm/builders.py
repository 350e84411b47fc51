"""Test data builders for synthetic text and small document DataFrames."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hangarcast.runtime import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n",
    "x",
    "Ünï çödé 漢字 🙂 text",
    "nul\0byte",
    "a  b\n c ",
]


def random_words(
    seed: object, count: int, syllables: str = "ba ke li mo nu ra se ti vo zu an er"
) -> list[str]:
    """Generate synthetic words from `syllables`. Short words recur often and long ones rarely."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(seed: object, count: int = 80, **language: str) -> str:
    """Generate synthetic sentences with `count` words in total."""
    words = random_words(seed, count, **language)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` rows."""
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a string column per space-separated name, to test collisions with an operator's own columns."""
    return df.withColumns({name: lit("mine") for name in column_names.split()})


def values(df: DataFrame, column, order_by: str = "doc_id") -> list:
    """Collect the values of a column or expression, sorted by `order_by`."""
    return [
        row[1]
        for row in sorted(df.select(order_by, column).collect(), key=lambda row: row[0])
    ]
