"""Helpers for the calendar weeks that tables are partitioned by, and date range filters for data skipping."""

from collections.abc import Iterable
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, lit, trunc

_WEEK = timedelta(days=7)
_MAX_RANGES = 32


def week_start(date_col: str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def collect_distinct_weeks(df: DataFrame) -> list[str]:
    """Collect the distinct weeks of `timeid` as sorted strings. Size is bounded by the date range, not row count."""
    return sorted(
        df.agg(collect_set(week_start("timeid")).cast("array<string>")).first()[0]
    )


def collect_distinct_days(df: DataFrame) -> list[str]:
    """Collect the distinct `timeid` dates as sorted strings. See `collect_distinct_weeks`."""
    return sorted(df.agg(collect_set("timeid").cast("array<string>")).first()[0])


def build_week_range_filter(column: str, weeks: Iterable[str] | None) -> Column:
    """Build a date or timestamp filter that matches at least the given weeks, or all rows if `weeks` is None.

    The filter is a bounded number of range predicates, which sources use to skip files and row groups.
    If there would be too many ranges, those separated by the smallest gaps are merged, gaps included.
    """
    return (
        lit(True) if weeks is None else _build_date_range_filter(column, weeks, _WEEK)
    )


def build_day_range_filter(column: str, days: Iterable[str]) -> Column:
    """Build a filter that matches at least the given days. See `build_week_range_filter`."""
    return _build_date_range_filter(column, days, timedelta(days=1))


def _build_date_range_filter(
    column: str, start_dates: Iterable[str], period: timedelta
) -> Column:
    starts = sorted(map(date.fromisoformat, start_dates))
    if not starts:
        return lit(False)
    gaps = [
        (prev_start, next_start)
        for prev_start, next_start in pairwise(starts)
        if next_start - prev_start > period
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    range_starts = [starts[0], *(next_start for _, next_start in largest_gaps)]
    last_period_starts = [*(prev_start for prev_start, _ in largest_gaps), starts[-1]]
    predicates = (
        f"(`{column}` >= DATE '{range_start}' AND `{column}` < date_add(DATE '{last_period_start}', {period.days}))"
        for range_start, last_period_start in zip(
            range_starts, last_period_starts, strict=True
        )
    )
    return expr(" OR ".join(predicates))
