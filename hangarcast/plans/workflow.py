"""Orchestrate the three core jobs by job code, each reading the previous job's persisted output."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import DEFAULT_LABEL_RULE, LabelRule
from hangarcast.errors import MissingInputError
from hangarcast.model.store import get_saved_timestamp
from hangarcast.model.training import DEFAULT_SETTINGS, TreeSettings
from hangarcast.operators.splits import DEFAULT_SEED
from hangarcast.plans import jobs
from hangarcast.sources import filesystem
from hangarcast.sources.tables import ParquetSource, Source
from hangarcast.sources.training_set import FileFormat

logger = logging.getLogger(__name__)

BUILD, TRAIN, CLASSIFY = JOB_CODES = ("1", "2", "3")

_SOURCES_BY_JOB = {
    BUILD: ("sensor_folder", "utilization", "interruptions"),
    TRAIN: (),
    CLASSIFY: ("sensor_folder", "utilization", "requests"),
}


@dataclass(frozen=True)
class Workflow:
    """The end-to-end pipeline from raw sources to predictions. All outputs are written under `output`.

    A source may be omitted if none of the jobs being run read it. The remaining fields are
    options for `jobs.build_training_set` and `jobs.train_model`.
    """

    spark: SparkSession
    output: str
    sensor_folder: str | None = None
    utilization: Source | None = None
    interruptions: Source | None = None
    requests: Source | None = None
    rule: LabelRule = DEFAULT_LABEL_RULE
    settings: TreeSettings = DEFAULT_SETTINGS
    seed: int = DEFAULT_SEED
    file_format: FileFormat = "csv"
    single_file: bool = False
    strict_header: bool = False
    settled_only: bool = False
    spark_ml_folder: str | None = None
    on_missing: jobs.OnMissing = "skip"

    @property
    def training_folder(self) -> str:
        """The output path of job 1."""
        return f"{self.output}/training_set"

    @property
    def model_folder(self) -> str:
        """The output path of job 2."""
        return f"{self.output}/model"

    @property
    def answers_table(self) -> str:
        """The output path of job 3."""
        return f"{self.output}/answers"

    def run(self, job_code: str | int) -> jobs.JobResult:
        """Run job 1 (build the training set), 2 (train) or 3 (classify); other codes raise `ValueError`."""
        if str(job_code) not in JOB_CODES:
            raise ValueError(
                f"There is no job {job_code!r}; choose one of {', '.join(JOB_CODES)}"
            )
        return self._run([str(job_code)])[str(job_code)]

    def run_all(self, resume: bool = True) -> dict[str, jobs.JobResult]:
        """Run the jobs in order. With `resume`, an incomplete run continues after its last completed job."""
        job_codes = self.pending() if resume else JOB_CODES
        logger.info("Jobs to run: %s", ", ".join(job_codes))
        return self._run(job_codes)

    def pending(self) -> tuple[str, ...]:
        """Return the remaining jobs of an incomplete run with the same options and files, or else all three.

        A completed run is never treated as up to date, since the sources may have changed arbitrarily.
        """
        for index, job_code in enumerate((BUILD, TRAIN)):
            if not filesystem.exists(self.spark, self._receipt(job_code)):
                return JOB_CODES[index:]
        classified_at = filesystem.get_completion_time(self.spark, self.answers_table)
        is_finished = (
            classified_at is not None
            and classified_at
            >= filesystem.get_modification_time(self.spark, self._receipt(TRAIN))
        )
        return JOB_CODES if is_finished else (CLASSIFY,)

    def answers(self) -> DataFrame:
        """Read the classification results written by job 3."""
        return self.spark.read.parquet(self.answers_table)

    def _run(self, job_codes: Sequence[str]) -> dict[str, jobs.JobResult]:
        for job_code in job_codes:
            self._check_sources(job_code)
        # The sensor folder is by far the largest input, so job 3 reuses job 1's daily means within a run.
        means_table = (
            f"{self.output}/daily_means"
            if BUILD in job_codes and CLASSIFY in job_codes
            else None
        )
        runners = {
            BUILD: lambda: self._build(means_table),
            TRAIN: self._train,
            CLASSIFY: lambda: self._classify(
                means_table, has_trained=TRAIN in job_codes
            ),
        }
        results = {}
        for job_code in job_codes:
            inputs = self._inputs(job_code)
            results[job_code] = runners[job_code]()
            if job_code != CLASSIFY and not filesystem.exists(
                self.spark, marker_path := self._receipt(job_code, inputs)
            ):
                filesystem.publish_text(self.spark, marker_path, "")
        return results

    def _inputs(self, job_code: str) -> tuple:
        """Return the inputs and options that job 1 or 2 depends on. Database tables are identified by name only."""
        if job_code != BUILD:
            built_at = filesystem.get_completion_time(self.spark, self.training_folder)
            return (
                built_at,
                self.settings,
                self.seed,
                self.spark_ml_folder,
                self.on_missing,
            )
        sources = [self.sensor_folder, self.utilization, self.interruptions]
        fingerprints = [
            filesystem.get_path_fingerprint(self.spark, str(source))
            for source in sources
            if isinstance(source, str | ParquetSource)
        ]
        options = (
            self.rule,
            self.file_format,
            self.single_file,
            self.strict_header,
            self.settled_only,
        )
        return *map(str, sources), fingerprints, options

    def _receipt(self, job_code: str, inputs: tuple | None = None) -> str:
        """Return the path of the marker file that exists if these inputs produced job 1 or 2's current output."""
        output_timestamps = (
            filesystem.get_completion_time(self.spark, self.training_folder),
            job_code == TRAIN and self._model_saved_at(),
        )
        digest = hashlib.sha256(
            repr((output_timestamps, inputs or self._inputs(job_code))).encode()
        ).hexdigest()
        return f"{self.output}/receipts/job-{job_code}-{digest}"

    def _model_saved_at(self) -> int | None:
        return get_saved_timestamp(self.spark, self.model_folder)

    def _build(self, means_table: str | None) -> jobs.JobResult:
        return jobs.build_training_set(
            self.spark,
            self.sensor_folder,
            self.utilization,
            self.interruptions,
            self.training_folder,
            self.rule,
            file_format=self.file_format,
            single_file=self.single_file,
            strict_header=self.strict_header,
            settled_only=self.settled_only,
            means_table=means_table,
        )

    def _train(self) -> jobs.JobResult:
        return jobs.train_model(
            self.spark,
            self.training_folder,
            self.model_folder,
            self.settings,
            seed=self.seed,
            spark_ml_folder=self.spark_ml_folder,
            on_missing=self.on_missing,
        )

    def _classify(self, means_table: str | None, has_trained: bool) -> jobs.JobResult:
        no_training_data = has_trained and self._model_saved_at() is None
        inputs = (
            self.sensor_folder,
            self.utilization,
            None if no_training_data else self.model_folder,
            self.requests,
        )
        return jobs.classify_requests(
            self.spark, *inputs, self.answers_table, means_table
        )

    def _check_sources(self, job_code: str) -> None:
        if missing := [
            name for name in _SOURCES_BY_JOB[job_code] if getattr(self, name) is None
        ]:
            raise MissingInputError(
                f"Job {job_code} needs these sources: {', '.join(missing)}"
            )
