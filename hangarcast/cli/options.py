"""Argument parsing for the CLI subcommands."""

import argparse
import json
from datetime import date
from pathlib import Path

from hangarcast.cli import commands
from hangarcast.cli.commands import ALL_JOBS, QUERY_OPTIONS, MAX_DISPLAY_ROWS, flag_of
from hangarcast.domain import DEFAULT_LABEL_RULE
from hangarcast.model.store import MAX_DEPTH
from hangarcast.model.training import DEFAULT_SETTINGS, MAX_BINS
from hangarcast.operators.splits import DEFAULT_SEED
from hangarcast.plans.jobs import ON_MISSING
from hangarcast.plans.workflow import JOB_CODES
from hangarcast.queries.catalog import QUERIES, get_query_description
from hangarcast.sources.database import JdbcSource
from hangarcast.sources.tables import ParquetSource, Source
from hangarcast.sources.training_set import FILE_FORMATS
from hangarcast.streaming.retraining import HISTORY_WEEKS

_SENSORS_HELP = "folder of sensor CSV files"
_UTILIZATION_HELP = "table of daily utilisation figures"
_INTERRUPTIONS_HELP = "table of the maintenance log"
_OUTPUT_HELP = f"write the whole result here as Parquet, instead of printing its first {MAX_DISPLAY_ROWS} rows"
_DATA_HELP = "folder that holds the fleet tables"
_HISTORY_HELP = "how many of the latest weeks with final labels a new tree learns from"
_INTERVAL_HELP = "keep running and look this often, such as '1 minute'"


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace holds the subcommand handler in `command`."""
    parser = argparse.ArgumentParser(
        prog="hangarcast",
        description="Predict which aircraft face an unscheduled interruption in the coming week.",
        epilog="A table is a Parquet path, or a .json file that describes a database table.",
    )
    parser.add_argument(
        "--partitions",
        type=_count,
        help="number of shuffle partitions, if not the session's",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, add_options in (
        (commands.run, _run_options),
        (commands.classify, _classify_options),
        (commands.compact, _compact_options),
        (commands.audit, _audit_options),
        (commands.snapshot, _snapshot_options),
        (commands.watch, _watch_options),
        (commands.retrain, _retrain_options),
        (commands.follow, _follow_options),
        (commands.report, _report_options),
    ):
        options = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        add_options(options)
    return parser


def _run_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "job",
        choices=[*JOB_CODES, ALL_JOBS],
        help="1 builds the training set, 2 trains the model, 3 answers requests",
    )
    options.add_argument(
        "--output",
        required=True,
        help="folder for the training set, the model and the answers",
    )
    options.add_argument(
        "--restart",
        action="store_true",
        help="with 'all': don't resume an unfinished run",
    )
    options.add_argument("--sensors", help=f"jobs 1 and 3: {_SENSORS_HELP}")
    options.add_argument(
        "--utilization", type=_table, help=f"jobs 1 and 3: {_UTILIZATION_HELP}"
    )
    options.add_argument(
        "--interruptions", type=_table, help=f"job 1: {_INTERRUPTIONS_HELP}"
    )
    options.add_argument(
        "--requests",
        type=_table,
        help="job 3: table with request_id, aircraftid and date_text",
    )

    build_group = options.add_argument_group("job 1")
    build_group.add_argument(
        "--subsystem",
        default=DEFAULT_LABEL_RULE.subsystem,
        help="the subsystem to predict",
    )
    build_group.add_argument(
        "--kinds",
        nargs="+",
        default=DEFAULT_LABEL_RULE.kinds,
        help="the kinds of interruption to predict",
    )
    build_group.add_argument(
        "--horizon-days",
        type=_count,
        default=DEFAULT_LABEL_RULE.horizon_days,
        help="days to look ahead",
    )
    build_group.add_argument(
        "--file-format",
        choices=FILE_FORMATS,
        default="csv",
        help="format of the training set",
    )
    build_group.add_argument(
        "--single-file", action="store_true", help="write the training set as one file"
    )
    build_group.add_argument(
        "--strict-header",
        action="store_true",
        help="fail if a sensor file has an unexpected header",
    )
    build_group.add_argument(
        "--settled-only",
        action="store_true",
        help="leave out days that look past the log's end",
    )

    train_group = options.add_argument_group("job 2")
    for flag, choices, default, help_text in (
        (
            "--max-depth",
            range(MAX_DEPTH + 1),
            DEFAULT_SETTINGS.max_depth,
            "depth limit of the tree",
        ),
        (
            "--max-bins",
            range(2, MAX_BINS + 1),
            DEFAULT_SETTINGS.max_bins,
            "bins per feature",
        ),
    ):
        metavar = f"{choices[0]}..{choices[-1]}"
        train_group.add_argument(
            flag,
            type=int,
            choices=choices,
            default=default,
            metavar=metavar,
            help=help_text,
        )
    train_group.add_argument(
        "--on-missing",
        choices=ON_MISSING,
        default="skip",
        help="what to do if a row lacks a feature",
    )
    train_group.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of the 70/30 split"
    )
    train_group.add_argument(
        "--spark-ml-model",
        help="fit a Spark ML DecisionTreeClassificationModel and save it here too",
    )


def _classify_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("aircraft", help="a registration, XX-XXX")
    options.add_argument("date", type=date.fromisoformat, help="a day, yyyy-MM-dd")
    options.add_argument("--sensors", required=True, help=_SENSORS_HELP)
    options.add_argument(
        "--utilization", required=True, type=_table, help=_UTILIZATION_HELP
    )
    options.add_argument(
        "--model",
        required=True,
        help="a model folder, a table of nodes or a Spark ML model",
    )


def _compact_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--sensors", required=True, help=_SENSORS_HELP)
    options.add_argument("--output", required=True, help="the Parquet table to replace")
    options.add_argument(
        "--quarantine",
        help="write malformed lines to this table instead of keeping them with nulls",
    )


def _audit_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--sensors", required=True, help=_SENSORS_HELP)
    options.add_argument(
        "--strict", action="store_true", help="fail if a file has an unexpected header"
    )
    options.add_argument("--output", help=_OUTPUT_HELP)


def _snapshot_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--utilization", required=True, type=_database_table, help=_UTILIZATION_HELP
    )
    options.add_argument(
        "--interruptions", required=True, type=_database_table, help=_INTERRUPTIONS_HELP
    )
    options.add_argument("--output", required=True, help="folder for the two copies")


def _watch_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--sensors", required=True, help=_SENSORS_HELP)
    options.add_argument(
        "--output",
        required=True,
        help="folder of the table, from which a later run resumes",
    )
    options.add_argument("--interval", help=_INTERVAL_HELP)


def _retrain_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--data", required=True, help=_DATA_HELP)
    options.add_argument(
        "--table",
        required=True,
        help="folder for the daily means, from which a later run resumes",
    )
    options.add_argument(
        "--model-folder", required=True, help="where to save the model versions"
    )
    options.add_argument(
        "--history-weeks",
        type=_positive_count,
        default=HISTORY_WEEKS,
        help=_HISTORY_HELP,
    )
    options.add_argument("--interval", help=_INTERVAL_HELP)


def _follow_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--data", required=True, help=_DATA_HELP)
    options.add_argument(
        "--output",
        required=True,
        help="folder for verdicts and models; a later run resumes from it",
    )
    options.add_argument(
        "--model-path", help="the model to begin with, if not the folder's stored_tree"
    )
    options.add_argument("--interval", help=f"scoring: {_INTERVAL_HELP}")
    options.add_argument("--retrain-interval", help=f"retraining: {_INTERVAL_HELP}")
    options.add_argument(
        "--history-weeks",
        type=_positive_count,
        default=HISTORY_WEEKS,
        help=_HISTORY_HELP,
    )


def _report_options(options: argparse.ArgumentParser) -> None:
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {get_query_description(name)}" for name in QUERIES
    )
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    options.add_argument("--data", required=True, help=_DATA_HELP)
    options.add_argument("--output", help=_OUTPUT_HELP)
    for name, (arg_type, help_text) in QUERY_OPTIONS.items():
        options.add_argument(flag_of(name), type=arg_type, help=help_text)


def _database_table(path: str) -> JdbcSource:
    """Load a JDBC source from a JSON config file, which keeps credentials off the command line."""
    try:
        return JdbcSource(**json.loads(Path(path).read_text()))
    except (OSError, ValueError, TypeError) as error:
        raise argparse.ArgumentTypeError(
            f"{path} doesn't describe a database table: {error}"
        ) from error


def _table(path: str) -> Source:
    return _database_table(path) if path.endswith(".json") else ParquetSource(path)


def _positive_count(text: str) -> int:
    if not (text.isdecimal() and int(text)):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number of one or more"
        )
    return int(text)


def _count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number of zero or more"
        )
    return int(text)
