"""Predict which aircraft face an unscheduled interruption in the coming week, using Apache Spark."""

from hangarcast.domain import FEATURES, LabelRule

__all__ = ["FEATURES", "LabelRule"]
__version__ = "0.1.0"
