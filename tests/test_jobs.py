"""Tests for the three core jobs, the workflow and the CLI, using data where the sensor value predicts the label."""

import logging
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel

from hangarcast.cli import main
from hangarcast.domain import LabelRule
from hangarcast.errors import MissingInputError, OutputError, SourceError
from hangarcast.model.store import get_current_version, load_tree, save_tree
from hangarcast.plans import jobs
from hangarcast.plans.workflow import Workflow
from hangarcast.queries.fleet import FleetInputs
from hangarcast.sources.tables import ParquetSource, write_table
from hangarcast.sources.training_set import (
    FILE_FORMATS,
    read_training_set,
    write_training_set,
)
from hangarcast.streaming.daily_means import SensorFolderMeans
from hangarcast.streaming.retraining import ScoringAndRetrainingStreams
from tests.brute_force import read_examples, roc_area
from tests.builders import (
    AIRCRAFT,
    HEADER_LINE,
    SMALL_TREE,
    day,
    interruption_row,
    flown,
    reading,
    request_row,
    write_files,
    write_tables,
)
from tests.compare import assert_rows

DAYS = range(60)
POSITIVE_DAYS = {*range(13, 21), *range(43, 51)}
ANSWERS = [
    (1, "scored", "Maintenance"),
    (2, "scored", "NonMaintenance"),
    (3, "no_sensor", None),
    (4, "bad_date", None),
]


@pytest.fixture(scope="module")
def raw(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("raw")
    lines = "".join(
        f"{day(offset)};egt;{70 if offset in POSITIVE_DAYS else 60}\n"
        for offset in DAYS
    )
    write_files(
        folder / "sensors", {"dl_AB-CDE.csv": HEADER_LINE + lines + "made-up junk\n"}
    )
    write_tables(
        folder,
        aircraftutilization=[flown(offset) for offset in DAYS],
        operationinterruption=[interruption_row(20), interruption_row(50)],
        scoring_requests=[
            request_row(1, 15),
            request_row(2, 30),
            request_row(3, 99),
            request_row(4, "soon"),
        ],
        stored_tree=SMALL_TREE.nodes.values(),
    )
    return folder


@pytest.fixture
def workflow(spark, raw, tmp_path) -> Workflow:
    table_names = ("aircraftutilization", "operationinterruption", "scoring_requests")
    sources = (ParquetSource(f"{raw}/{name}.parquet") for name in table_names)
    return Workflow(spark, str(tmp_path), str(raw / "sensors"), *sources)


def test_workflow_runs_end_to_end_and_resumes(spark, workflow, caplog):
    caplog.set_level(logging.INFO, "hangarcast")
    assert workflow.run(1).rows.filter("label = 'Maintenance'").count() == len(
        POSITIVE_DAYS
    )
    results = workflow.run_all()
    assert list(results) == ["2", "3"]
    assert all(result.seconds > 0 for result in results.values())
    assert "validation ROC area 1.0" in caplog.text
    assert_rows(workflow.answers().select("request_id", "status", "verdict"), ANSWERS)
    assert workflow.pending() == ("1", "2", "3")
    Path(workflow.answers_table, "_SUCCESS").unlink()
    assert workflow.pending() == ("3",)
    assert replace(workflow, seed=1).pending() == ("2", "3")
    assert replace(workflow, rule=LabelRule("7200")).pending() == ("1", "2", "3")
    Path(workflow.training_folder, "_SUCCESS").unlink()
    assert workflow.pending() == ("1", "2", "3")


def test_rerun_picks_up_new_files_and_requests(raw, workflow, tmp_path):
    sensor_dir = write_files(
        tmp_path / "sensors",
        {"1_AB-CDE.csv": (raw / "sensors" / "dl_AB-CDE.csv").read_text()},
    )
    requests = ParquetSource(
        write_tables(tmp_path, scoring_requests=[request_row(1, 99)])
        + "/scoring_requests.parquet"
    )
    workflow = replace(workflow, sensor_folder=sensor_dir, requests=requests)
    workflow.run(1)
    write_files(
        tmp_path / "sensors", {"2_AB-CDE.csv": f"{HEADER_LINE}{day(99)};egt;60"}
    )
    assert list(workflow.run_all()) == ["1", "2", "3"]
    write_tables(tmp_path, scoring_requests=[request_row(2, 15)])
    workflow.run_all()
    assert_rows(
        workflow.answers().select("request_id", "status"),
        [(1, "no_kpi"), (2, "scored")],
    )


def test_empty_training_set_saves_no_model_and_scores_no_requests(
    spark, workflow, tmp_path
):
    empty_source = ParquetSource(
        write_tables(tmp_path, aircraftutilization=[]) + "/aircraftutilization.parquet"
    )
    answers_df = replace(workflow, utilization=empty_source).run_all()["3"].rows
    assert_rows(
        answers_df.select("status"),
        [("no_kpi",), ("no_kpi",), ("no_sensor",), ("bad_date",)],
    )
    assert get_current_version(spark, workflow.model_folder) is None
    with pytest.raises(MissingInputError, match="no saved model"):
        replace(workflow, settled_only=True, rule=LabelRule(horizon_days=99)).run_all()


def test_rejects_source_with_missing_column_or_corrupt_file(spark, workflow, tmp_path):
    fleet = FleetInputs(spark, str(tmp_path))
    log_df = workflow.interruptions.read(spark)
    workflow = replace(workflow, interruptions=fleet.source("operationinterruption"))
    log_df.drop("kind").write.parquet(fleet.path("operationinterruption"))
    for read_log in (
        lambda: workflow.run(1),
        lambda: fleet.log,
        lambda: fleet.stream("operationinterruption"),
    ):
        with pytest.raises(SourceError, match="kind"):
            read_log()

    for _ in range(3):
        write_tables(tmp_path / "broken", operationinterruption=[interruption_row(20)])
    corrupt_source = FleetInputs(spark, str(tmp_path / "broken")).source(
        "operationinterruption"
    )
    # Corrupt the only file that is not inspected before the job runs.
    Path(urlparse(corrupt_source.read(spark).inputFiles()[1]).path).write_bytes(
        b"not Parquet at all"
    )
    with pytest.raises(SourceError) as exc_info:
        replace(workflow, interruptions=corrupt_source).run(1)
    assert exc_info.value.__cause__ is not None


def test_per_file_schema_check_rejects_missing_column_but_allows_all_nulls(
    spark, workflow, tmp_path
):
    fleet = FleetInputs(spark, str(tmp_path / "fleet"))
    for kind in ("Safety", None, "Delay"):
        write_tables(
            tmp_path / "fleet", operationinterruption=[interruption_row(20, kind)]
        )
    assert fleet.read("operationinterruption").count() == 3

    middle_file = urlparse(fleet.read("operationinterruption").inputFiles()[1]).path
    pq.write_table(pq.read_table(middle_file).drop_columns("kind"), middle_file)
    workflow = replace(
        workflow, interruptions=ParquetSource(fleet.path("operationinterruption"))
    )
    for read_log in (lambda: workflow.run(1), lambda: fleet.log):
        with pytest.raises(SourceError, match="kind"):
            read_log()


def test_partition_column_is_not_reported_missing(spark, odd_fleet, tmp_path):
    log_df = FleetInputs(spark, odd_fleet).read("operationinterruption")
    fleet = FleetInputs(spark, str(tmp_path))
    log_df.write.partitionBy("kind").parquet(fleet.path("operationinterruption"))
    assert (
        fleet.log.filter("kind = 'Safety'").count()
        == log_df.filter("kind = 'Safety'").count()
        > 0
    )


def test_on_missing_fail_aborts_training_on_missing_feature(
    spark, odd_fleet, tmp_path, caplog
):
    write_training_set(
        FleetInputs(spark, odd_fleet).read("training_rows"), f"{tmp_path}/training_set"
    )
    save_tree(spark, SMALL_TREE, f"{tmp_path}/model")
    assert main(["run", "2", "--output", str(tmp_path), "--on-missing", "fail"]) == 1
    assert "Training stopped" in caplog.text and "avg_sensor_val" in caplog.text
    assert get_current_version(spark, f"{tmp_path}/model") == 1


def test_partitions_option_sets_shuffle_partitions_during_command(spark, raw):
    observed = []
    with patch.object(
        Workflow,
        "run",
        lambda *_: observed.append(spark.conf.get("spark.sql.shuffle.partitions")),
    ):
        main(["--partitions", "3", "run", "2", "--output", str(raw)])
    assert observed == ["3"]


def test_run_all_reads_sensor_folder_once(workflow):
    with patch.object(
        jobs, "read_sensor_readings", wraps=jobs.read_sensor_readings
    ) as read_spy:
        answers = workflow.run_all()["3"].rows.collect()
    read_spy.assert_called_once()
    assert_rows(workflow.run(3).rows, answers)


def test_workflow_rejects_missing_inputs_and_unknown_job(workflow):
    with pytest.raises(MissingInputError, match="no training set"):
        workflow.run(2)
    with pytest.raises(MissingInputError, match="no saved model"):
        workflow.run(3)
    with pytest.raises(MissingInputError, match="Job 3 needs these sources: requests"):
        replace(workflow, requests=None).run_all()
    with pytest.raises(ValueError, match="no job 'q'"):
        workflow.run("q")


def test_training_set_is_overwritten_on_rerun_and_preserved_on_source_error(
    spark, workflow, tmp_path
):
    workflow.run(1)
    replace(workflow, single_file=True).run(1)
    with pytest.raises(SourceError) as exc_info:
        replace(workflow, interruptions=ParquetSource(str(tmp_path / "absent"))).run(1)
    assert exc_info.value.__cause__ is not None
    (csv_file,) = Path(workflow.training_folder).glob("*.csv")
    header, *lines = csv_file.read_text().splitlines()
    assert header == "flighthours,flightcycles,delays,avg_sensor_val,label"
    assert len(lines) == len(DAYS)


@pytest.mark.parametrize("write", [write_table, write_training_set])
def test_writers_do_not_overwrite_unrelated_files(spark, odd_fleet, tmp_path, write):
    folder = write_files(tmp_path, {"dl_AB-CDE.csv": HEADER_LINE})
    for wrong_path in (folder, f"{folder}/dl_AB-CDE.csv"):
        with pytest.raises(OutputError, match="dl_AB-CDE.csv"):
            write(FleetInputs(spark, odd_fleet).read("training_rows"), wrong_path)
    assert (tmp_path / "dl_AB-CDE.csv").read_text() == HEADER_LINE


def test_settled_only_limits_training_set_to_days_with_final_labels(workflow):
    training_df = (
        replace(workflow, settled_only=True, file_format="parquet").run(1).rows
    )
    assert_rows(
        training_df.groupBy("label").count(),
        [("Maintenance", 9), ("NonMaintenance", 35)],
    )
    assert list(Path(workflow.training_folder).glob("*.parquet"))


def test_strict_header_rejects_swapped_columns_without_writing_output(
    workflow, tmp_path
):
    sensor_dir = write_files(
        tmp_path / "sensors", {"swapped_AB-CDE.csv": "series;date;value\n"}
    )
    with pytest.raises(SourceError, match="swapped_AB-CDE.csv"):
        replace(workflow, sensor_folder=sensor_dir, strict_header=True).run(1)
    assert not Path(workflow.training_folder).exists()


def test_scores_requests_from_sensor_folder(spark, workflow):
    save_tree(spark, SMALL_TREE, workflow.model_folder)
    assert_rows(workflow.run(3).rows.select("request_id", "status", "verdict"), ANSWERS)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_training_set_round_trips_edge_case_values(
    spark, odd_fleet, tmp_path, file_format
):
    training_df = FleetInputs(spark, odd_fleet).read("training_rows")
    write_training_set(training_df, str(tmp_path), file_format)
    assert_rows(read_training_set(spark, str(tmp_path)), training_df.drop("row_id"))


def test_training_accounts_for_all_rows_and_holds_out_validation_set(
    spark, larger_fleet, tmp_path
):
    training_df = FleetInputs(spark, larger_fleet).read("training_rows")
    examples = read_examples(larger_fleet)
    write_training_set(training_df, f"{tmp_path}/csv")
    report = jobs.train_model(
        spark, f"{tmp_path}/csv", f"{tmp_path}/model"
    ).rows.first()
    assert (report.used_rows, report.skipped_rows) == (
        len(examples),
        training_df.count() - len(examples),
    )
    assert report.train_rows == load_tree(spark, f"{tmp_path}/model").root.size
    assert report.train_rows == pytest.approx(0.7 * len(examples), rel=0.03)
    sensor_only_auc = roc_area(
        [row.avg_sensor_val for row in examples], [row.num_label for row in examples]
    )
    assert report.roc_prob > sensor_only_auc - 0.03
    assert all(0 < auc < 1 for auc in (report.roc_raw, report.pr_raw, report.pr_prob))


def test_classifies_single_case_from_raw_sources(spark, raw, workflow):
    model_path = f"{raw}/stored_tree.parquet"
    result = jobs.classify_case(
        spark,
        workflow.sensor_folder,
        workflow.utilization,
        model_path,
        AIRCRAFT,
        day(15),
    )
    assert_rows(
        result.rows, [(AIRCRAFT, day(15), "scored", 70.0, 0.9, 1, "Maintenance")]
    )


def test_cli_trains_and_classifies_with_spark_ml_model(spark, raw, tmp_path, capsys):
    source_args = [
        "--sensors",
        f"{raw}/sensors",
        "--utilization",
        f"{raw}/aircraftutilization.parquet",
    ]
    table_args = ["--interruptions", f"{raw}/operationinterruption.parquet"]
    table_args += ["--requests", f"{raw}/scoring_requests.parquet"]
    output_args = ["--output", f"{tmp_path}/out", "--spark-ml-model", f"{tmp_path}/ml"]
    assert (
        main(
            ["--partitions", "2", "run", "all", *source_args, *table_args, *output_args]
        )
        == 0
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/answers").select(
            "request_id", "status", "verdict"
        ),
        ANSWERS,
    )
    assert DecisionTreeClassificationModel.load(f"{tmp_path}/ml").depth == 1

    assert (
        main(
            [
                "classify",
                AIRCRAFT,
                str(day(15)),
                *source_args,
                "--model",
                f"{tmp_path}/ml",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == "Maintenance\n"
    assert (
        main(
            [
                "classify",
                AIRCRAFT,
                str(day(99)),
                *source_args,
                "--model",
                f"{tmp_path}/out/model",
            ]
        )
        == 1
    )


def test_cli_runs_sensor_jobs_and_reports(spark, raw, tmp_path, capsys):
    sensor_args = ["--sensors", f"{raw}/sensors"]
    assert (
        main(
            [
                "compact",
                *sensor_args,
                "--output",
                f"{tmp_path}/sound",
                "--quarantine",
                f"{tmp_path}/faulty",
            ]
        )
        == 0
    )
    assert main(["watch", *sensor_args, "--output", f"{tmp_path}/means"]) == 0
    assert (
        main(
            [
                "report",
                "interruption_windows",
                "--data",
                str(raw),
                "--output",
                f"{tmp_path}/windows",
            ]
        )
        == 0
    )
    counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("sound", "faulty", "windows")
    ]
    assert counts == [len(DAYS), 1, len(POSITIVE_DAYS)]
    assert SensorFolderMeans(spark, f"{tmp_path}/means").read().count() == len(DAYS)
    assert main(["audit", *sensor_args, "--strict"]) == 0
    assert "dl_AB-CDE.csv" in capsys.readouterr().out


def test_cli_retrains_and_scores_with_new_model(spark, tmp_path, caplog):
    readings = [
        reading(offset, 70.0 if offset in POSITIVE_DAYS else 60.0) for offset in DAYS
    ]
    tables = {
        "aircraftutilization": map(flown, DAYS),
        "operationinterruption": [interruption_row(20), interruption_row(50)],
    }
    data_args = [
        "--data",
        write_tables(tmp_path / "data", sensor_readings=readings, **tables),
    ]
    model_path = f"{tmp_path}/model"
    assert (
        main(
            [
                "retrain",
                *data_args,
                "--table",
                f"{tmp_path}/means",
                "--model-folder",
                model_path,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "report",
                "score_fleet_days",
                *data_args,
                "--model-path",
                model_path,
                "--table",
                f"{tmp_path}/scores",
            ]
        )
        == 0
    )
    alert_days_df = (
        spark.read.parquet(f"{tmp_path}/scores")
        .filter("prediction = 1")
        .select("timeid")
    )
    assert_rows(alert_days_df, [(day(offset),) for offset in POSITIVE_DAYS])
    assert (
        main(
            [
                "follow",
                *data_args,
                "--model-path",
                model_path,
                "--output",
                f"{tmp_path}/live",
            ]
        )
        == 0
    )
    streams = ScoringAndRetrainingStreams(spark, f"{tmp_path}/live")
    assert_rows(
        streams.read().filter("verdict = 'Maintenance'").select("timeid"), alert_days_df
    )
    # Retraining on the same readings yields the same tree, and only a better model is promoted.
    assert get_current_version(spark, streams.model_folder) == 1
    assert (
        main(["report", "daily_features", *data_args, "--model-path", model_path]) == 1
    )
    assert "daily_features doesn't take --model-path" in caplog.text


def test_report_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert "fleet_watchlist\n      The whole fleet, ranked" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "run 4 --output out",
        "run 2 --output out --max-depth 99",
        "run 1 --output out --horizon-days -1",
        "run 1 --output out --utilization absent.json",
        "report unknown --data data",
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2
