"""Read and write the training set files that data preparation passes to model training."""

from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import FEATURES
from hangarcast.errors import MissingInputError
from hangarcast.sources import filesystem

FileFormat = Literal["csv", "parquet"]
FILE_FORMATS = get_args(FileFormat)

# The columns of the training set, in file order.
TRAINING_SCHEMA = "flighthours double, flightcycles int, delays int, avg_sensor_val double, label string"

# The CSV writer trims whitespace by default, which would turn a padded label into a positive one.
_OPTIONS = {
    "csv": {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "parquet": {},
}


def write_training_set(
    rows: DataFrame,
    folder: str,
    file_format: FileFormat = "csv",
    single_file: bool = False,
) -> None:
    """Overwrite the training set with the feature and `label` columns of `rows`.

    CSV, with a header in each file, works well with other tools; Parquet is smaller and faster for large datasets.
    With `single_file`, the rows are still computed in parallel but are written by a single task.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    filesystem.require_replaceable(rows.sparkSession, folder, [r"part-\d+-.*"])
    training_set = rows.select(*FEATURES, "label")
    if single_file:
        training_set = training_set.repartition(1)
    training_set.write.save(
        folder, file_format, mode="overwrite", **_OPTIONS[file_format]
    )


def read_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training set, detecting its file format. Raise `MissingInputError` if it does not exist."""
    for file_format, options in _OPTIONS.items():
        if filesystem.has_file_with_suffix(spark, folder, f".{file_format}"):
            return spark.read.load(
                folder,
                file_format,
                TRAINING_SCHEMA,
                pathGlobFilter=f"*.{file_format}",
                **options,
            )
    raise MissingInputError(
        f"There is no training set in {folder}; build it first (job 1)"
    )
