"""Export a model for consumers that depend only on Spark ML."""

from dataclasses import replace

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, every, expr, size

from hangarcast.errors import InvalidModelError
from hangarcast.model.spark_ml import (
    from_spark_model,
    evaluate_auc,
    with_feature_vector,
)
from hangarcast.model.store import save_spark_ml_model
from hangarcast.model.training import DEFAULT_SETTINGS, TreeSettings, fit_spark_models
from hangarcast.operators.scoring import score_rows
from hangarcast.operators.splits import TRAIN, split_column_by_row_id
from hangarcast.runtime import run_concurrently, materialize, create_local_df

# Maps each reported AUC to its evaluator metric and model output column.
_AUC_METRICS = {
    "roc_raw": ("areaUnderROC", "rawPrediction"),
    "pr_raw": ("areaUnderPR", "rawPrediction"),
    "roc_prob": ("areaUnderROC", "probability"),
    "pr_prob": ("areaUnderPR", "probability"),
}
_REPORT_SCHEMA = "leaves int, train_rows bigint, validation_rows bigint, " + ", ".join(
    f"{name} double" for name in _AUC_METRICS
)


def export_spark_ml_model(
    examples_df: DataFrame, model_folder: str, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a `DecisionTreeClassificationModel` on the fixed training split and save it, overwriting any existing model.

    The export is then verified as a consumer would use it: reloaded, applied to the validation rows
    and evaluated with Spark ML's evaluator. Raises `InvalidModelError` if any prediction differs from
    this library's. Returns one row of AUC metrics, or no rows if the training split is empty.
    """
    spark = examples_df.sparkSession
    is_train = split_column_by_row_id() == TRAIN
    models = fit_spark_models(
        examples_df.filter(is_train),
        ["num_label"],
        replace(settings, merge_leaves=True),
    )
    if not models:
        return create_local_df(spark, [], _REPORT_SCHEMA)
    save_spark_ml_model(spark, models[0], model_folder)

    tree = from_spark_model(models[0])
    loaded_model = DecisionTreeClassificationModel.load(model_folder)
    validation_df = with_feature_vector(score_rows(examples_df.filter(~is_train), tree))
    prediction_counts_df = materialize(
        loaded_model.transform(
            validation_df.selectExpr("features", "num_label", "prediction AS expected")
        )
        .groupBy(
            "rawPrediction",
            "probability",
            "num_label",
            expr("prediction = expected AS agrees"),
        )
        .agg(count("*").alias("size"))
    )
    row_count, class_count, all_match = prediction_counts_df.agg(
        F.sum("size"), size(collect_set("num_label")), every("agrees")
    ).first()
    if row_count and not all_match:
        raise InvalidModelError(
            f"The model loaded from {model_folder} doesn't predict as the one just fitted"
        )

    aucs = [None] * len(_AUC_METRICS)
    if class_count == loaded_model.numClasses == 2:
        aucs = run_concurrently(
            spark,
            lambda metric: evaluate_auc(prediction_counts_df, *metric),
            _AUC_METRICS.values(),
        )
    return create_local_df(
        spark,
        [(len(tree.leaves), tree.root.size, row_count or 0, *aucs)],
        _REPORT_SCHEMA,
    )
