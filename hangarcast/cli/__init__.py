"""Command-line interface for the three core jobs, the ingest and streaming jobs, and the built-in reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hangarcast.cli.options import build_parser
from hangarcast.errors import HangarcastError
from hangarcast.runtime import session_settings

logger = logging.getLogger("hangarcast")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("hangarcast")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    conf_overrides = (
        {"spark.sql.shuffle.partitions": options.partitions}
        if options.partitions
        else {}
    )
    try:
        with session_settings(spark, conf_overrides):
            options.command(spark, options)
    except HangarcastError as error:
        logger.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0
