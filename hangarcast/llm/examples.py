"""Shared helpers for the text classifiers: training example sampling and the sigmoid function."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from hangarcast.llm.frames import broadcast_if_small, stored, sanitize_text


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` rows of `text` and `label`, checkpointed for reuse across passes.

    `labels` has `doc_id` and `label`. The ids with the lowest hashes are selected, so the sample is independent
    of partitioning. Rows with a null id or label are dropped. Examples are deduplicated by id (keeping the
    minimum text and label) and then by text and label, so that duplicates aren't overweighted.
    """
    selected_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    selected_labels = broadcast_if_small(
        selected_labels.orderBy(xxhash64("doc_id")).limit(max_examples), max_examples
    )
    examples = docs.select("doc_id", "text").join(selected_labels, "doc_id")
    deduped_examples = examples.groupBy("doc_id", "label").agg(
        F.min(sanitize_text()).alias("text")
    )
    return stored(deduped_examples.select("text", "label").distinct(), "examples")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute `1 / (1 + exp(-margins))`, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
