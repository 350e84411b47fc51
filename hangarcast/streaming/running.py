"""Helpers for starting, stopping and awaiting streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start_stream(
    writer: DataStreamWriter, output_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval` (e.g. `1 minute`), or with `availableNow` if it is None.

    The checkpoint is stored under `output_path`, so batch IDs stay consistent with the stored rows
    and restarting with the same path resumes where the query stopped.
    """
    writer = (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )
    return writer.option("checkpointLocation", f"{output_path}/_checkpoint").start()


@contextmanager
def stopping(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries when the context exits, even if an exception is raised."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_all(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop them all and raise its exception."""
    with stopping(*queries):
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
