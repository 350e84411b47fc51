"""Predicates and arithmetic that safely handle nulls, NaN and empty input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, expr, lit, try_divide


def all_finite(*columns: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite; otherwise false or null.

    Spark orders NaN above infinity, so one comparison per column rules out all three.
    """
    return expr(
        " AND ".join(f"abs(double(`{name}`)) < double('inf')" for name in columns)
    )


def is_exact_match(column: str, allowed_values: Sequence[str]) -> Column:
    """Check whether the column equals one of `allowed_values` byte for byte.

    The `isin` predicate is pushed down to the source. The second predicate is evaluated in Spark,
    because some databases ignore case or trailing spaces in comparisons. It uses `array_contains`
    because the optimizer would remove a plain comparison as redundant.
    """
    value = col(column)
    return value.isin(*allowed_values) & array_contains(
        lit(list(allowed_values)), value
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def sum_or_zero(column: Column | str) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def gini_decrease(
    left_count: Column,
    left_positives: Column,
    right_count: Column,
    right_positives: Column,
) -> Column:
    """Return a split's decrease in weighted Gini impurity, `2 * positives * negatives / size`; 0 if a side is empty.

    Computed from the difference between the two sides' positive rates, which is mathematically
    equivalent but avoids catastrophic cancellation between large, nearly equal impurities.
    """
    rate_diff = safe_divide(left_positives, left_count) - safe_divide(
        right_positives, right_count
    )
    return coalesce(
        2
        * safe_divide(left_count, left_count + right_count)
        * right_count
        * rate_diff
        * rate_diff,
        lit(0.0),
    )
