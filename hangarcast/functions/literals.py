"""SQL literal helpers, so that an expression with many constants is built in a single JVM call."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def double_sql(value: float) -> str:
    """Format a double as SQL without losing precision. Supports infinities and NaN."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array(values: Iterable[float]) -> Column:
    """A constant `array<double>`."""
    return expr(f"array({', '.join(map(double_sql, values))})")
