"""Fleet tables prepared as inputs for the operators."""

from pyspark.sql import DataFrame

from hangarcast.model.store import load_tree
from hangarcast.model.tree import Tree
from hangarcast.operators.features import prepare_training_examples
from hangarcast.operators.labels import build_labelled_rows
from hangarcast.operators.sensors import with_day
from hangarcast.sources.tables import FleetTables


class FleetInputs(FleetTables):
    """Shared query inputs, read from a directory of fleet tables."""

    @property
    def readings(self) -> DataFrame:
        """The data-link sensor readings, with a date column added."""
        return with_day(self.read("sensor_readings"))

    @property
    def utilization(self) -> DataFrame:
        """The daily utilisation metrics from the warehouse."""
        return self.read("aircraftutilization")

    @property
    def log(self) -> DataFrame:
        """The maintenance system's interruption log."""
        return self.read("operationinterruption")

    @property
    def labelled(self) -> DataFrame:
        """The feature rows, labelled by the default rule."""
        return build_labelled_rows(self.readings, self.utilization, self.log)

    @property
    def examples(self) -> DataFrame:
        """The archived training rows with no missing features."""
        return prepare_training_examples(self.read("training_rows"))

    def model_path(self, override_path: str | None = None) -> str:
        """Return the production model path: `override_path` if given, otherwise the `stored_tree` table path."""
        return override_path or self.path("stored_tree")

    def load_tree(self, model_path: str | None = None) -> Tree:
        """Load the production model. Raises `MissingInputError` if it does not exist."""
        return load_tree(self.spark, self.model_path(model_path))
