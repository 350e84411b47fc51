"""Helpers for inspecting a DataFrame's physical plan and its row count metrics."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

from hangarcast.runtime import session_settings


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}
    ):
        df.collect()
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]


def count_input_rows(df: DataFrame, node_text: str) -> int:
    """Execute the DataFrame and return the input row count of the plan node whose description contains `node_text`."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while node_text not in node.simpleString(100):
        node = _first_child(node)
    node = _first_child(node)
    while not node.metrics().contains("numOutputRows"):
        node = _first_child(node)
    return node.metrics().apply("numOutputRows").value()


def _first_child(node):
    return (
        node.plan()
        if node.nodeName().endswith("QueryStage")
        else node.children().head()
    )
