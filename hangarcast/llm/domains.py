"""A naive Bayes classifier that predicts domain probabilities for each text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode

from hangarcast.llm.batches import matrix_to_list_array, apply_text_udf
from hangarcast.llm.examples import sample_labelled_examples
from hangarcast.llm.words import (
    SparseRows,
    hashed_counts,
    split_alphanumeric,
    word_shapes,
)

UNKNOWN_DOMAIN = "unknown"
MAX_DOMAINS = 128
PROFILE_SCHEMA = "n_tokens long, posteriors array<double>"

_HASH_BITS = 16
_SMOOTHING = 0.2
# Features aren't independent, so cap their effective count to avoid overconfident posteriors on mixed-domain text.
_MAX_EVIDENCE = 24


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with a log prior and hashed-feature log likelihoods for each of the sorted `domains`."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def profile(self, text_col: Column | str = "text") -> Column:
        """Return a struct of `n_tokens` (whitespace-delimited word count) and `posteriors` (in `domains` order).

        Empty or null text has zero tokens, and its posteriors equal the priors.
        """
        return apply_text_udf(self.profiles, text_col, PROFILE_SCHEMA)

    def profiles(self, texts: pa.Array) -> pa.Array:
        """Compute `profile` for an Arrow array of texts on the executor."""
        counts, n_tokens = _extract_features(texts)
        tempering = _MAX_EVIDENCE / np.maximum(counts.sums(), _MAX_EVIDENCE)
        logits = self.log_priors + np.column_stack(
            [counts.dot(row) * tempering for row in self.log_likelihoods]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        posteriors = matrix_to_list_array(
            exp_logits / exp_logits.sum(axis=1, keepdims=True)
        )
        return pa.StructArray.from_arrays(
            [n_tokens, posteriors], ["n_tokens", "posteriors"]
        )


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DomainClassifier:
    """Fit a classifier on up to `max_examples` documents labelled in `labels` (`doc_id`, `domain`).

    Other columns and rows with a null id or domain are ignored, and duplicates count once. With no examples,
    all text is classified as `UNKNOWN_DOMAIN`. Raises `ValueError` if there are more than `MAX_DOMAINS` domains.
    """
    examples = sample_labelled_examples(
        docs, labels.selectExpr("doc_id", "string(domain) AS label"), max_examples
    )
    domain_counts = dict(sorted(examples.groupBy("label").count().collect())) or {
        UNKNOWN_DOMAIN: 1
    }
    if len(domain_counts) > MAX_DOMAINS:
        raise ValueError(
            f"The labels name {len(domain_counts)} domains, and the classifier holds {MAX_DOMAINS}"
        )

    def compute_term_frequencies(texts: pa.Array) -> pa.Array:
        counts, _ = _extract_features(texts)
        return pa.MapArray.from_arrays(
            counts.offsets(), counts.columns, counts.values / counts.sums()[counts.rows]
        )

    # Normalize counts per example so that a few long texts don't dominate their domain.
    term_frequencies = examples.select(
        "label",
        explode(apply_text_udf(compute_term_frequencies, "text", "map<long, double>")),
    )
    domains, features, weights = (
        term_frequencies.groupBy("label", "key").sum("value").toArrow().columns
    )
    likelihoods = np.full((len(domain_counts), 2**_HASH_BITS), 1e-9)
    likelihoods[
        pc.index_in(domains, pa.array(list(domain_counts))).to_numpy(),
        features.to_numpy(),
    ] += weights.to_numpy()
    likelihoods /= likelihoods.sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING) * likelihoods + _SMOOTHING * likelihoods.mean(axis=0)
    return DomainClassifier(
        tuple(domain_counts),
        np.log(list(domain_counts.values())),
        np.log(smoothed).astype(np.float32),
    )


def _extract_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    words = split_alphanumeric(texts).tokens()
    shapes = word_shapes(texts)
    counts = hashed_counts(len(texts), [words, words.repeats(), shapes], _HASH_BITS)
    return counts, np.bincount(shapes.rows, minlength=len(texts))
