"""Continuous model retraining that runs alongside the scoring stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit
from pyspark.sql.streaming import StreamingQuery

from hangarcast.domain import AIRCRAFT_DAY_KEYS, DEFAULT_LABEL_RULE, FEATURES, LabelRule
from hangarcast.functions.weeks import build_week_range_filter
from hangarcast.model.store import (
    get_current_version,
    load_tree,
    read_version_origin,
    save_tree,
)
from hangarcast.model.training import DEFAULT_SETTINGS, TreeSettings
from hangarcast.model.tree import Tree
from hangarcast.operators.features import filter_complete_rows
from hangarcast.operators.labels import build_labelled_rows_from_means
from hangarcast.operators.splits import split_column_by_key
from hangarcast.plans.incremental import DailyMeansTable
from hangarcast.plans.modelling import evaluate_challenger
from hangarcast.runtime import cached
from hangarcast.sources.tables import Source
from hangarcast.streaming.running import start_stream
from hangarcast.streaming.verdicts import VerdictStream

HISTORY_WEEKS = 52


class RetrainingStream:
    """Trains a challenger tree after each micro-batch of readings and promotes it if it beats the champion.

    Training uses the days with final labels in the latest `history_weeks` weeks that have readings, which
    bounds its cost as history grows. The same 30% of days are held out on every run, so no model version
    is evaluated on rows it was trained on.

    The stream maintains its own daily means at `path`, so it never rescans old readings and can use a much
    longer trigger interval than the scoring stream. The two share only the model directory: scoring loads
    a new version at its next micro-batch and never blocks on training.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: LabelRule = DEFAULT_LABEL_RULE,
        settings: TreeSettings = DEFAULT_SETTINGS,
        history_weeks: int = HISTORY_WEEKS,
    ) -> None:
        if history_weeks < 1:
            raise ValueError(
                f"Retraining needs at least one week of history, not {history_weeks}"
            )
        self._spark, self._path = spark, path
        self._rule = rule
        self._settings = settings
        self._history_weeks = history_weeks
        self._means = DailyMeansTable(spark, path)

    def start(
        self,
        readings: DataFrame,
        utilization: Source,
        interruptions: Source,
        model_path: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Retrain after each micro-batch of readings. A batch replayed after a restart adds no duplicate version."""

        def retrain(batch_df: DataFrame, batch_id: int) -> None:
            self._means.merge(batch_id, batch_df)
            origin = f"batch {batch_id} of {self._path}"
            version = get_current_version(self._spark, model_path)
            if (
                version is not None
                and read_version_origin(self._spark, model_path, version) == origin
            ):
                return
            # If no model is deployed yet, use an untrained tree as the baseline.
            champion = (
                Tree.untrained()
                if version is None
                else load_tree(self._spark, model_path)
            )
            with cached(
                self._settled_examples(
                    utilization.read(self._spark), interruptions.read(self._spark)
                )
            ) as examples_df:
                evaluation = evaluate_challenger(examples_df, champion, self._settings)
            if evaluation.is_won:
                save_tree(self._spark, evaluation.tree, model_path, origin)

        writer = readings.select(
            *AIRCRAFT_DAY_KEYS, "value", "received_at"
        ).writeStream.foreachBatch(retrain)
        return start_stream(writer, self._path, interval)

    def _settled_examples(
        self, utilization: DataFrame, interruptions: DataFrame
    ) -> DataFrame:
        """Return recent examples whose label horizon is fully logged; later ones could be false negatives."""
        cutoff = interruptions.agg(
            date_sub(F.max("starttime"), self._rule.horizon_days).cast("string")
        ).first()[0]
        weeks = [week for week in self._means.weeks() if cutoff and week <= cutoff][
            -self._history_weeks :
        ]
        means_df = self._means.read(weeks).filter(
            col("timeid") <= lit(cutoff).cast("date")
        )
        recent_interruptions_df = interruptions.filter(
            col("starttime") >= lit(min(weeks, default=None)).cast("date")
        )
        recent_utilization_df = utilization.filter(
            build_week_range_filter("timeid", weeks)
        )
        labelled_df = filter_complete_rows(
            build_labelled_rows_from_means(
                means_df, recent_utilization_df, recent_interruptions_df, self._rule
            )
        )
        return labelled_df.select(
            *FEATURES, "num_label", split_column_by_key().alias("part")
        )


class ScoringAndRetrainingStreams:
    """Runs scoring and retraining concurrently on one stream of readings, storing all output under `path`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: LabelRule = DEFAULT_LABEL_RULE,
        settings: TreeSettings = DEFAULT_SETTINGS,
        history_weeks: int = HISTORY_WEEKS,
    ) -> None:
        self._spark = spark
        self._verdicts = VerdictStream(spark, f"{path}/verdicts")
        self._retraining = RetrainingStream(
            spark, f"{path}/retraining", rule, settings, history_weeks
        )
        self.model_folder = f"{path}/model"

    def start(
        self,
        readings: DataFrame,
        utilization: Source,
        interruptions: Source,
        initial_model_path: str,
        score_interval: str | None = None,
        retrain_interval: str | None = None,
    ) -> tuple[StreamingQuery, StreamingQuery]:
        """Start both streams. On the first run, the model at `initial_model_path` is saved as version 1."""
        if get_current_version(self._spark, self.model_folder) is None:
            save_tree(
                self._spark,
                load_tree(self._spark, initial_model_path),
                self.model_folder,
            )
        return (
            self._verdicts.start(
                readings, utilization, self.model_folder, score_interval
            ),
            self._retraining.start(
                readings,
                utilization,
                interruptions,
                self.model_folder,
                retrain_interval,
            ),
        )

    def read(self) -> DataFrame:
        """Return the verdict for every scored aircraft-day, with the `model_version` that produced it."""
        return self._verdicts.read()
