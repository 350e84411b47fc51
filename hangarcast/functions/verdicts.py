"""Conversions between probabilities, 0/1 labels and label strings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from hangarcast.domain import ALERT_THRESHOLD, NEGATIVE_LABEL, POSITIVE_LABEL


def to_label_text(is_positive: Column) -> Column:
    """Map true to `Maintenance` and false to `NonMaintenance`, preserving nulls."""
    return when(is_positive, POSITIVE_LABEL).when(~is_positive, NEGATIVE_LABEL)


def label_number(label: Column) -> Column:
    """Encode a label as 1 if it is exactly `Maintenance`, and as 0 otherwise (including null)."""
    return label.eqNullSafe(POSITIVE_LABEL).cast("int")


def exceeds_alert_threshold(probability_col: str = "probability") -> Column:
    """Check whether the probability is strictly above `ALERT_THRESHOLD`."""
    return col(probability_col) > ALERT_THRESHOLD


def verdict_columns() -> dict[str, Column]:
    """Derive `prediction` (0/1) and `verdict` (label string) from `probability`. Both are null if it is null."""
    is_alert = exceeds_alert_threshold()
    return {"prediction": is_alert.cast("int"), "verdict": to_label_text(is_alert)}
