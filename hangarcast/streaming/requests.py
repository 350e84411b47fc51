"""Streaming inference: score incoming requests and append the responses to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hangarcast.functions.weeks import build_day_range_filter, collect_distinct_days
from hangarcast.model.store import ServingModel
from hangarcast.operators.joins import build_aircraft_day_prefilter
from hangarcast.operators.scoring import answer_cases_as_asked, parse_requests
from hangarcast.operators.sensors import with_day
from hangarcast.runtime import cached
from hangarcast.sources.filesystem import get_completion_time
from hangarcast.sources.tables import Source, write_table
from hangarcast.streaming.running import start_stream

_ANSWER_SCHEMA = (
    "request_id bigint, aircraftid string, timeid date, requested_at timestamp_ntz, "
    "status string, avg_sensor_val double, probability double, verdict string"
)


class AnswerStream:
    """Scores each request exactly once, using point-in-time data as of the request timestamp.

    Responses are therefore independent of processing time. Each micro-batch writes its own partition,
    so a batch replayed after a restart overwrites only that partition. A batch reads only the requested
    days, up to its latest request timestamp, and filters out unrequested aircraft before any shuffle.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(_ANSWER_SCHEMA)

    def start(
        self,
        requests: DataFrame,
        readings: Source,
        utilization: Source,
        model_path: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start scoring a stream of requests. Raises `MissingInputError` if there is no model at `model_path`."""
        model = ServingModel(self._spark, model_path)

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_path = f"{self._path}/batch={batch_id}"
            if get_completion_time(self._spark, batch_path):
                return
            model.refresh()
            with cached(batch_df):
                days = collect_distinct_days(batch_df)
                prefilter = build_aircraft_day_prefilter(batch_df)
                cutoff = lit(
                    batch_df.agg(F.max("requested_at").cast("string")).first()[0]
                ).cast("timestamp_ntz")
                readings_df = readings.read(self._spark).filter(
                    build_day_range_filter("read_at", days)
                )
                utilization_df = utilization.read(self._spark).filter(
                    build_day_range_filter("timeid", days)
                )
                responses_df = answer_cases_as_asked(
                    batch_df,
                    prefilter(
                        with_day(readings_df.filter(col("received_at") <= cutoff))
                    ),
                    prefilter(utilization_df.filter(col("loaded_at") <= cutoff)),
                    model.tree,
                )
                write_table(responses_df.select(self._schema.names), batch_path)

        writer = (
            parse_requests(requests)
            .drop("date_text")
            .writeStream.foreachBatch(score_batch)
        )
        return start_stream(writer, self._path, interval)

    def read(self) -> DataFrame:
        """Return all responses written so far."""
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._path)
            .select(self._schema.names)
        )
