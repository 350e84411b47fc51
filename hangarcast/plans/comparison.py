"""Benchmark of the single decision tree against other classifiers for predicting interruptions."""

from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from hangarcast.domain import FEATURES
from hangarcast.model.spark_ml import with_feature_vector
from hangarcast.model.training import (
    DEFAULT_SETTINGS,
    TreeSettings,
    get_estimator_params,
    fit_tree,
    build_weighted_cells,
)
from hangarcast.operators.metrics import auc_columns, count_classes
from hangarcast.operators.running import (
    SUM,
    slice_borders,
    with_running_aggregates,
    with_value_slices,
)
from hangarcast.operators.splits import (
    DEFAULT_SEED,
    TRAIN,
    VALIDATION,
    split_column_by_row_id,
)
from hangarcast.runtime import run_concurrently, materialize, create_local_df

_RESULT_SCHEMA = (
    "model string, row_id bigint, num_label int, probability double, roc_area double"
)

# Takes a DataFrame with a feature vector and adds the model's probability as the named output column.
_Scorer = Callable[[DataFrame, str], DataFrame]


def compare_models(
    examples: DataFrame,
    num_trees: int = 20,
    settings: TreeSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the `tree`, `forest`, `boosted` and `logistic` models concurrently on the fixed training split.

    Return each model's `probability` for every validation example, along with its exact `roc_area`.
    The result is empty unless the training split contains both classes.
    """
    spark = examples.sparkSession
    features_df = with_feature_vector(examples.select("row_id", *FEATURES, "num_label"))
    train_df, validation_df = (
        features_df.filter(split_column_by_row_id() == split)
        for split in (TRAIN, VALIDATION)
    )
    if train_df.select("num_label").distinct().count() < 2:
        return create_local_df(spark, [], _RESULT_SCHEMA)

    labeled_df = train_df.withColumnRenamed("num_label", "label")
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=seed,
    )
    gbt = GBTClassifier(maxIter=num_trees, seed=seed, **get_estimator_params(settings))
    trainers = {
        "tree": lambda: _fit_tree_scorer(train_df, settings),
        "forest": lambda: _fit_scorer(forest, labeled_df),
        # Boosting makes one pass per level of every tree, so train it on pre-aggregated, weighted cells.
        "boosted": lambda: _fit_scorer(
            gbt, *build_weighted_cells(train_df, ["num_label"], settings)
        ),
        "logistic": lambda: _fit_scorer(LogisticRegression(regParam=0.0), labeled_df),
    }
    for name, scorer in zip(
        trainers,
        run_concurrently(spark, lambda fit: fit(), trainers.values()),
        strict=True,
    ):
        validation_df = scorer(validation_df, name)
    scores = materialize(
        validation_df.unpivot(
            ["row_id", "num_label"], list(trainers), "model", "probability"
        )
    )
    # Safe to broadcast: there is only one row per model.
    aucs = broadcast(_roc_areas(scores))
    return scores.join(aucs, "model").select(
        "model", "row_id", "num_label", "probability", "roc_area"
    )


def _fit_tree_scorer(train_df: DataFrame, settings: TreeSettings) -> _Scorer:
    tree = fit_tree(train_df, settings)
    return lambda df, name: df.withColumn(name, tree.probability())


def _fit_scorer(estimator: Estimator, train_df: DataFrame) -> _Scorer:
    model = (
        estimator.fit(train_df)
        .setProbabilityCol("chances")
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    return (
        lambda df, name: model.transform(df)
        .withColumn(name, vector_to_array("chances")[1])
        .drop("chances")
    )


def _roc_areas(scores: DataFrame) -> DataFrame:
    boundaries = scores.agg(slice_borders(scores.sparkSession, "probability")).first()[
        0
    ]
    counts = with_value_slices(
        count_classes(scores, "model", "probability"),
        "probability",
        boundaries,
        descending=True,
    )
    aggregates = {
        "positives_above": (SUM, "positives"),
        "negatives_above": (SUM, "negatives"),
    }
    return (
        with_running_aggregates(counts, ["model"], [desc("probability")], aggregates)
        .groupBy("model")
        .agg(*auc_columns())
    )
