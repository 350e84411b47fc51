"""Resampling of a corpus to target source and domain weights, with soft domain membership.

Each document gets a sampling rate: its expected number of copies. A group's expected token count is
the sum of rate * tokens * membership. The rates minimise the squared errors between those counts and their
targets, each divided by the group's original token count, using projected gradient descent with spectral
step sizes (Birgin, Martinez and Raydan, 2000). Each step runs one Spark aggregation.

Rates are never materialized or joined. A document's rate is recomputed from its memberships by replaying
the steps, so the fitted mixture can be applied without shuffling the texts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from hangarcast.llm.batches import list_array_to_matrix, apply_text_udf
from hangarcast.llm.domains import PROFILE_SCHEMA, DomainClassifier
from hangarcast.llm.frames import stored, unique_column_name

MAX_SOURCES = 10_000

_MAX_STEP_SIZE = 1e4


@dataclass(frozen=True)
class MixtureTargets:
    """Relative target weights for `domains` and `sources`. None means uniform weights.

    An unlisted domain or source keeps its share, and the listed ones split the remainder. Names missing
    from the corpus are ignored. The mixture has `volume` times as many tokens as the corpus, and
    no document's sampling rate exceeds `max_rate`.
    """

    domains: Mapping[str, float] | None = field(default_factory=dict)
    sources: Mapping[str | None, float] | None = field(default_factory=dict)
    volume: float = 1.0
    max_rate: float = 4.0


class _Step(NamedTuple):
    shifts: np.ndarray
    taken: float


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. `wanted` (the targets) and `expected` hold token counts per domain, then per source."""

    classifier: DomainClassifier
    sources: tuple[str | None, ...]
    targets: MixtureTargets
    wanted: np.ndarray
    expected: np.ndarray
    steps: tuple[_Step, ...] = ()

    def rates(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return `doc_id`, `source`, `n_tokens`, a `posteriors` map, `rate` and `copies` for each row.

        `copies` is the rate, stochastically rounded using a hash of the id, the text and `seed`. It is
        unbiased, and identical across duplicate rows and retries.
        """
        rated_docs = docs.select(
            "doc_id",
            "source",
            _deterministic_uniform(seed).alias("draw"),
            self._rated_profile().alias("of"),
        )
        posteriors = map_from_arrays(
            lit(list(self.classifier.domains)), "of.posteriors"
        ).alias("posteriors")
        copies = floor(col("of.rate") + col("draw")).cast("int").alias("copies")
        return rated_docs.select(
            "doc_id", "source", "of.n_tokens", posteriors, "of.rate", copies
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Resample `docs`, emitting each row unchanged as many times as its `copies` value from `rates`."""
        copies = floor(
            self._rated_profile()["rate"] + _deterministic_uniform(seed)
        ).cast("int")
        copy_col = unique_column_name(docs, "copy")
        return docs.withColumn(copy_col, explode(array_repeat(lit(0), copies))).drop(
            copy_col
        )

    def _rated_profile(self) -> Column:
        history = _StepHistory(
            len(self.classifier.domains), self.sources, self.targets, self.steps
        )

        def compute_rated_profiles(texts: pa.Array, sources: pa.Array) -> pa.Array:
            n_tokens, posteriors = self.classifier.profiles(texts).flatten()
            rates = history.rates(*history.memberships(posteriors, sources))
            return pa.StructArray.from_arrays(
                [n_tokens, posteriors, rates], ["n_tokens", "posteriors", "rate"]
            )

        return apply_text_udf(
            compute_rated_profiles,
            "text",
            f"{PROFILE_SCHEMA}, rate double",
            beside=[col("source").cast("string")],
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixtureTargets,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit rates on all of `docs` (`text`, `source`) until no group's error exceeds `tolerance` times the total tokens.

    Other columns are ignored, and duplicate rows are each counted. Null is treated as a regular source, and an
    empty or null text has a rate but no tokens. Infeasible targets get a least-squares approximation.
    An empty corpus yields the rate `volume`. Raises `ValueError` if there are more than `MAX_SOURCES` sources.
    """
    profiles = docs.select(
        col("source").cast("string"), classifier.profile().alias("of")
    ).select("source", "of.*")
    profiles = stored(profiles, "profiles").filter("n_tokens > 0")
    domains = classifier.domains
    domain_sums = (
        F.sum(col("n_tokens") * col("posteriors")[domain])
        for domain in range(len(domains))
    )
    rows = (
        profiles.groupBy("source")
        .agg(*domain_sums)
        .orderBy("source")
        .take(MAX_SOURCES + 1)
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    sources = tuple(row[0] for row in rows)
    token_matrix = np.array([row[1:] for row in rows]).reshape(-1, len(domains))
    corpus_tokens = np.concatenate([token_matrix.sum(axis=0), token_matrix.sum(axis=1)])
    target_tokens = targets.volume * np.concatenate(
        [
            _allocate_tokens(token_matrix.sum(axis=0), domains, targets.domains),
            _allocate_tokens(token_matrix.sum(axis=1), sources, targets.sources),
        ]
    )

    history = _StepHistory(len(domains), sources, targets)
    step_size = 1.0
    expected_tokens = corpus_tokens * history.first_rate
    scale = np.maximum(corpus_tokens, 1)
    max_error = tolerance * target_tokens.sum() / 2
    while (
        len(history.steps) < max_steps
        and np.abs(expected_tokens - target_tokens).max() > max_error
    ):
        gradient = (expected_tokens - target_tokens) / scale
        token_deltas, squared_norm = _evaluate_step(
            profiles, history, -step_size * gradient
        )
        if np.abs(token_deltas).max() <= max_error / 100:
            break
        curvature = token_deltas @ (token_deltas / scale)
        step_fraction = float(np.clip(-(gradient @ token_deltas) / curvature, 0, 1))
        history = replace(
            history, steps=(*history.steps, _Step(-step_size * gradient, step_fraction))
        )
        expected_tokens = expected_tokens + step_fraction * token_deltas
        step_size = min(squared_norm / curvature, _MAX_STEP_SIZE)
    return Mixture(
        classifier, sources, targets, target_tokens, expected_tokens, history.steps
    )


@dataclass(frozen=True)
class _StepHistory:
    """The gradient steps taken so far, which tasks replay to compute their documents' rates."""

    domain_count: int
    sources: tuple[str | None, ...]
    targets: MixtureTargets
    steps: tuple[_Step, ...] = ()

    @property
    def first_rate(self) -> float:
        return float(min(self.targets.volume, self.targets.max_rate))

    def memberships(
        self, posteriors: pa.Array, sources: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the posterior matrix and each source's group index. Unseen sources map to one past the last group."""
        source_indices = pc.index_in(
            sources, pa.array(self.sources, sources.type)
        ).fill_null(len(self.sources))
        return (
            list_array_to_matrix(posteriors, self.domain_count),
            self.domain_count + source_indices.to_numpy(),
        )

    def move(
        self,
        rates: np.ndarray,
        posteriors: np.ndarray,
        groups: np.ndarray,
        shifts: np.ndarray,
    ) -> np.ndarray:
        """Return the change in `rates` after a gradient step, projected onto the allowed range."""
        unclipped_rates = (
            rates
            + posteriors @ shifts[: self.domain_count]
            + np.append(shifts, 0)[groups]
        )
        return np.clip(unclipped_rates, 0, self.targets.max_rate) - rates

    def rates(self, posteriors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        rates = np.full(len(groups), self.first_rate)
        for shifts, step_fraction in self.steps:
            rates += step_fraction * self.move(rates, posteriors, groups, shifts)
        return rates


def _evaluate_step(
    profiles: DataFrame, history: _StepHistory, shifts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the change in each group's token count for a full step, and the step's token-weighted squared norm."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(shifts) + 1)
        for batch in batches:
            posteriors, groups = history.memberships(
                batch["posteriors"], batch["source"]
            )
            rate_deltas = history.move(
                history.rates(posteriors, groups), posteriors, groups, shifts
            )
            doc_token_deltas = rate_deltas * batch["n_tokens"].to_numpy()
            sums += np.bincount(groups, doc_token_deltas, len(sums))
            sums[: history.domain_count] += doc_token_deltas @ posteriors
            sums[-1] += doc_token_deltas @ rate_deltas
        yield pa.record_batch({"position": np.arange(len(sums)), "amount": sums})

    totals = (
        profiles.mapInArrow(aggregate_partition, "position long, amount double")
        .groupBy("position")
        .sum("amount")
    )
    *token_deltas, squared_norm = (amount for _, amount in sorted(totals.collect()))
    return np.array(token_deltas), squared_norm


def _allocate_tokens(
    tokens: np.ndarray, names: tuple, weights: Mapping | None
) -> np.ndarray:
    """Redistribute tokens among the groups listed in `weights`, in proportion to their weights."""
    weights = dict.fromkeys(names, 1.0) if weights is None else weights
    if not all(weight >= 0 for weight in weights.values()):
        raise ValueError(f"Weights must not be negative: {weights}")
    indices = [i for i, name in enumerate(names) if name in weights]
    group_weights = np.array([weights[names[i]] for i in indices], float)
    target_tokens = tokens.copy()
    target_tokens[indices] = (
        tokens[indices].sum() * group_weights / (group_weights.sum() or 1)
    )
    return target_tokens


def _deterministic_uniform(seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the document and the seed."""
    return (
        shiftrightunsigned(xxhash64(lit("mixing"), lit(seed), "doc_id", "text"), 32)
        / 2.0**32
    )
