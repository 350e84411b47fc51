"""Versioned model storage. The latest complete version in a directory is the one that is served."""

import logging

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from hangarcast.errors import InvalidModelError, MissingInputError
from hangarcast.model.spark_ml import from_spark_model
from hangarcast.model.tree import NODE_SCHEMA, Node, Tree
from hangarcast.sources import filesystem

logger = logging.getLogger(__name__)

MAX_DEPTH = 10
MAX_NODES = 2 ** (MAX_DEPTH + 1) - 1

_VERSION_PREFIX = "version="
_SPARK_ML_SUBDIRS = ("data", "metadata")


def save_tree(
    spark: SparkSession, tree: Tree, model_dir: str, origin: str | None = None
) -> int | None:
    """Save `tree` as a new version in `model_dir` and return the current version number.

    Earlier versions are never modified, so an interrupted save leaves the previous model current
    and running streams never read a partial model. A tree fitted on no rows is not saved, because
    it would predict negative for every aircraft. `origin` records what produced the version.
    """
    if tree.root.size == 0:
        logger.warning(
            "The new tree was fitted on no rows; %s stays as it is", model_dir
        )
        return get_current_version(spark, model_dir)
    version = max(_list_versions(spark, model_dir), default=0) + 1
    nodes_df = tree.to_frame(spark).withColumns(
        {"origin": lit(origin)} if origin else {}
    )
    nodes_df.coalesce(1).write.parquet(version_path(model_dir, version))
    return version


def read_version_origin(
    spark: SparkSession, model_dir: str, version: int
) -> str | None:
    """Return the `origin` that was passed to `save_tree` for this version."""
    return (
        spark.read.schema("origin string")
        .parquet(version_path(model_dir, version))
        .first()
        .origin
    )


def save_spark_ml_model(
    spark: SparkSession, model: DecisionTreeClassificationModel, model_dir: str
) -> None:
    """Save or overwrite a model in Spark ML format. Raise `OutputError` if `model_dir` contains anything else."""
    filesystem.require_replaceable(spark, model_dir, _SPARK_ML_SUBDIRS)
    model.write().overwrite().save(model_dir)


def get_current_version(spark: SparkSession, model_dir: str) -> int | None:
    """Return the latest fully written version, or None if there is none."""
    versions_desc = sorted(_list_versions(spark, model_dir), reverse=True)
    return next(
        (
            v
            for v in versions_desc
            if filesystem.get_completion_time(spark, version_path(model_dir, v))
        ),
        None,
    )


def version_path(model_dir: str, version: int) -> str:
    """Return the path of a version. Pass it to `load_tree` to roll back to an earlier model."""
    return f"{model_dir}/{_VERSION_PREFIX}{version}"


def get_saved_timestamp(spark: SparkSession, model_dir: str) -> int | None:
    """Return the time the current version was saved, in epoch milliseconds."""
    version = get_current_version(spark, model_dir)
    return (
        None
        if version is None
        else filesystem.get_completion_time(spark, version_path(model_dir, version))
    )


def load_tree(spark: SparkSession, path: str) -> Tree:
    """Load the model at `path`, or raise `MissingInputError` if there is none.

    `path` is a versioned directory written by `save_tree`, a Parquet table of nodes, or a saved
    Spark ML `DecisionTreeClassificationModel`.
    """
    names = filesystem.list_names(spark, path)
    if any(name.startswith(_VERSION_PREFIX) for name in names):
        version = get_current_version(spark, path)
        if version is not None:
            return _read_nodes(spark, version_path(path, version))
    if set(_SPARK_ML_SUBDIRS) <= set(names):
        return from_spark_model(DecisionTreeClassificationModel.load(path))
    return _read_nodes(spark, path)


class ServingModel:
    """A reloadable model for long-running jobs. A model must already exist at the path on creation."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._load(get_current_version(spark, path))

    def refresh(self) -> None:
        """Reload `version` and `tree` if the latest complete version has changed."""
        latest_version = get_current_version(self._spark, self._path)
        if latest_version != self.version:
            logger.info(
                "Switching to version %s of the model in %s", latest_version, self._path
            )
            self._load(latest_version)

    def _load(self, version: int | None) -> None:
        self.tree = load_tree(
            self._spark,
            self._path if version is None else version_path(self._path, version),
        )
        self.version = version


def _list_versions(spark: SparkSession, model_dir: str) -> list[int]:
    names = filesystem.list_names(spark, model_dir)
    return [
        int(name.removeprefix(_VERSION_PREFIX))
        for name in names
        if name.startswith(_VERSION_PREFIX)
    ]


def _read_nodes(spark: SparkSession, path: str) -> Tree:
    rows = []
    if filesystem.exists(spark, path) and not _list_versions(spark, path):
        rows = spark.read.schema(NODE_SCHEMA).parquet(path).take(MAX_NODES + 1)
    if not rows:
        raise MissingInputError(
            f"There is no saved model at {path}; train one first (job 2)"
        )
    if len(rows) > MAX_NODES:
        raise InvalidModelError(
            f"{path} holds more than the {MAX_NODES} nodes of a tree of depth {MAX_DEPTH}"
        )
    tree = Tree(Node(*row) for row in rows)
    if tree.root.size == 0:
        raise InvalidModelError(f"The model at {path} was fitted on no rows")
    return tree
