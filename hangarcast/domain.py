"""Domain definitions for the fleet data: keys, features, labels and the labelling rule."""

from dataclasses import dataclass

AIRCRAFT_DAY_KEYS = ("aircraftid", "timeid")

# Model input columns, in feature vector order.
FEATURES = ("flighthours", "flightcycles", "delays", "avg_sensor_val")
UTILIZATION_FEATURES = FEATURES[:3]
SENSOR_FEATURE = FEATURES[3]

# Class names used for both ground-truth and predicted labels.
POSITIVE_LABEL = "Maintenance"
NEGATIVE_LABEL = "NonMaintenance"

# A day triggers an alert when its predicted probability is strictly above this threshold.
ALERT_THRESHOLD = 0.5


@dataclass(frozen=True)
class LabelRule:
    """Labelling rule that defines the target interruptions and the prediction horizon.

    An aircraft-day is positive if the aircraft has an interruption matching `subsystem` and one of
    `kinds` that starts on that day or up to `horizon_days` later. Defaults to the monitored
    subsystem's code and the three kinds of unscheduled interruption.
    """

    subsystem: str = "3453"
    kinds: tuple[str, ...] = ("Safety", "Delay", "AircraftOnGround")
    horizon_days: int = 7

    def __post_init__(self) -> None:
        if isinstance(self.kinds, str) or not self.kinds:
            raise ValueError(
                f"kinds must be a non-empty sequence of texts, not {self.kinds!r}"
            )
        if self.horizon_days < 0:
            raise ValueError(
                f"horizon_days must not be negative, not {self.horizon_days}"
            )


DEFAULT_LABEL_RULE = LabelRule()
