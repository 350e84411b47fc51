"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

The update rule is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Training runs in parallel over shards of the examples, and Spark averages their updates after each round.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from hangarcast.llm.batches import apply_text_udf
from hangarcast.llm.examples import sample_labelled_examples, sigmoid
from hangarcast.llm.words import (
    SparseRows,
    hashed_counts,
    split_alphanumeric,
    word_shapes,
)


@dataclass(frozen=True)
class QualitySettings:
    """Feature extraction and training hyperparameters.

    Training uses at most `max_examples` labelled texts. Each of the `rounds` runs `passes`
    epochs over shards of about `shard_bytes` of text. The per-coordinate learning rate is
    `alpha / (beta + sqrt(sum of squared gradients))`, and `l1` and `l2` are the regularisation strengths.
    """

    max_examples: int = 20_000
    hash_bits: int = 18
    max_ngram: int = 2
    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01
    rounds: int = 2
    passes: int = 3
    shard_bytes: int = 4 * 1024 * 1024


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. `weights` holds one weight per hashed feature, followed by the intercept."""

    weights: np.ndarray
    settings: QualitySettings

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Empty or null text uses only the intercept."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    extract_ngram_features(texts, self.settings).dot(self.weights)
                    + self.weights[-1]
                )
            )

        return apply_text_udf(score_batch, text, "double")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on the documents labelled in `labels` (`doc_id`, `quality`), where 1 is high quality and 0 is low.

    Only the text is used for features. Rows with a null id or label are ignored, and
    duplicate rows count once. With no training examples, every text scores 0.5.
    """
    targets = labels.select("doc_id", col("quality").cast("double").alias("label"))
    examples = sample_labelled_examples(
        docs, targets, settings.max_examples
    ).withColumn("turn", xxhash64("text", "label"))
    total_bytes = examples.agg(F.sum(octet_length("text"))).first()[0]
    shard_count = math.ceil((total_bytes or 1) / settings.shard_bytes)
    shards = examples.withColumn("shard", pmod("turn", lit(shard_count)))
    state = np.zeros((2, 2**settings.hash_bits + 1))
    for _ in range(settings.rounds):
        state = state + _sum_shard_updates(shards, state, settings) / shard_count
    return QualityModel(_ftrl_weights(*state, settings), settings)


def extract_ngram_features(texts: pa.Array, settings: QualitySettings) -> SparseRows:
    """Return L2-normalised hashed features: word n-grams, word-shape n-grams and a repeated-word count.

    The shape and repetition features let signals such as all caps, symbols and keyword stuffing apply to unseen words.
    """
    words = split_alphanumeric(texts).tokens()
    shapes = word_shapes(texts)
    ngrams = [
        stream.ngrams(size)
        for stream in (words, shapes)
        for size in range(1, settings.max_ngram + 1)
    ]
    counts = hashed_counts(len(texts), [*ngrams, words.repeats()], settings.hash_bits)
    return counts._replace(values=np.sqrt(counts.values / counts.sums()[counts.rows]))


def _sum_shard_updates(
    shards: DataFrame, state: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        features = extract_ngram_features(shard["text"].combine_chunks(), settings)
        delta_z, delta_n = (
            _ftrl_update(state, features, shard["label"].to_numpy(), settings) - state
        )
        updated_ids = np.flatnonzero(delta_n)
        return pa.table(
            {
                "feature": updated_ids,
                "pull": delta_z[updated_ids],
                "square": delta_n[updated_ids],
            }
        )

    updates = shards.groupBy("shard").applyInArrow(
        train_shard, "feature long, pull double, square double"
    )
    summed = updates.groupBy("feature").sum("pull", "square").toArrow()
    feature_ids, *sums = (column.to_numpy() for column in summed.columns)
    total = np.zeros_like(state)
    total[:, feature_ids] = sums
    return total


def _ftrl_update(
    state: np.ndarray,
    features: SparseRows,
    labels: np.ndarray,
    settings: QualitySettings,
) -> np.ndarray:
    """Run online FTRL updates and return the new state: per-weight sums of adjusted (z) and squared (n) gradients."""
    all_z, all_n = state = state.copy()
    offsets = features.offsets()
    for _ in range(settings.passes):
        for start, stop, label in zip(offsets[:-1], offsets[1:], labels, strict=True):
            columns = np.append(features.columns[start:stop], -1)
            values = np.append(features.values[start:stop], 1)
            z, n = all_z[columns], all_n[columns]
            weights = _ftrl_weights(z, n, settings)
            gradient = (sigmoid(weights @ values) - label) * values
            all_n[columns] = new_n = n + gradient**2
            all_z[columns] = (
                z + gradient - weights * (np.sqrt(new_n) - np.sqrt(n)) / settings.alpha
            )
    return state


def _ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Return the weights that minimise the cumulative linearised loss plus the regularisation terms."""
    denominator = (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    return -np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0) / denominator
