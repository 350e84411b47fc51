"""Toxicity classifier chain: one linear model per category, with earlier models' probabilities as extra features.

Each model is trained on out-of-fold probabilities from the earlier ones, so its weights reflect how well
they generalise to unseen texts (Read et al., "Classifier Chains for Multi-label Classification", 2011).

A few words can make a text of any length toxic. Features therefore use term counts rather than relative
frequencies, and cover only the cues: the terms selected in Spark as most predictive of a category. Counts
saturate, so repeating a cue at most doubles its contribution. Texts with many distinct terms can contain a cue
by chance, so a model may learn a penalty on vocabulary breadth, capped at the maximum breadth seen in training.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    pmod,
    row_number,
    xxhash64,
)

from hangarcast.llm.batches import list_array_to_matrix, to_list_array, apply_text_udf
from hangarcast.llm.examples import sample_labelled_examples, sigmoid
from hangarcast.llm.words import (
    SparseRows,
    hashed_counts,
    split_alphanumeric,
    word_shapes,
)

_TERM_BITS = 40
_STEM_LENGTHS = range(4, 9)
_MIN_CUE_ODDS = 4.0
# A text's breadth is sqrt(distinct term count / _BREADTH_UNIT).
_BREADTH_UNIT = 1000
_MAX_SWEEPS = 40
_CONVERGENCE_TOLERANCE = 0.02


@dataclass(frozen=True)
class ChainSettings:
    """Training settings. At most `max_examples` labelled texts are used, split into `folds` folds.

    Each model uses up to `max_cues` terms, each occurring in at least `min_cue_examples` positive texts.
    `l1` and `l2` are the regularisation strengths.
    """

    max_examples: int = 20_000
    folds: int = 3
    max_cues: int = 4000
    min_cue_examples: int = 4
    l1: float = 0.1
    l2: float = 0.1


class _TextFeatures(NamedTuple):
    """Saturated cue counts and vocabulary breadth for a batch of texts."""

    cues: SparseRows
    breadths: np.ndarray


class _CategoryModel(NamedTuple):
    cue_weights: np.ndarray
    earlier_weights: np.ndarray
    intercept: float
    allowance: float = 0.0
    max_breadth: float = 0.0

    def probabilities(
        self, features: _TextFeatures, earlier_probs: np.ndarray
    ) -> np.ndarray:
        text_scores = features.cues.dot(self.cue_weights) - self.allowance * np.minimum(
            features.breadths, self.max_breadth
        )
        return sigmoid(
            text_scores + earlier_probs @ self.earlier_weights + self.intercept
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain: the sorted cue hashes and one linear model per category."""

    categories: tuple[str, ...]
    cues: np.ndarray
    links: tuple[_CategoryModel, ...]

    def probabilities(self, text: Column | str = "text") -> Column:
        """Return a struct of per-category probabilities for the full text. Empty or null text has no cues."""

        def predict(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts, self.cues)
            probs = np.empty((len(texts), 0))
            for model in self.links:
                probs = np.column_stack([probs, model.probabilities(features, probs)])
            return pa.StructArray.from_arrays(list(probs.T), self.categories)

        return apply_text_udf(
            predict,
            text,
            ", ".join(f"`{category}` double" for category in self.categories),
        )


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ToxicityChain:
    """Fit one model per category, in order. `labels` must have `doc_id` and a 0/1 column for each category.

    Other columns are ignored. Rows with a null id or category are dropped, and duplicate rows count
    once. A category with no positive examples gets probability 0.
    """
    label_array = array(*(col(category).cast("int") for category in categories))
    targets = labels.dropna(subset=list(categories)).select(
        "doc_id", label_array.alias("label")
    )
    examples = sample_labelled_examples(docs, targets, settings.max_examples)
    examples = examples.withColumn("fold", pmod(xxhash64("text"), lit(settings.folds)))
    cue_categories, cue_folds, cue_terms = _select_cues(
        examples, len(categories), settings
    )
    vocabulary = np.unique(cue_terms)
    features, label_matrix, folds = _collect_training_data(
        examples, vocabulary, len(categories)
    )

    def fit(category: int, held_out: int, earlier_probs: np.ndarray) -> _CategoryModel:
        cue_mask = np.isin(
            vocabulary,
            cue_terms[(cue_categories == category) & (cue_folds == held_out)],
        )
        return _fit_category_model(
            features,
            cue_mask,
            earlier_probs,
            label_matrix[:, category],
            folds != held_out,
            settings,
        )

    models, earlier_probs = [], np.empty((len(folds), 0))
    for category in range(len(categories)):
        if category:
            fold_models = (
                fit(category - 1, fold, earlier_probs) for fold in range(settings.folds)
            )
            fold_probs = [
                model.probabilities(features, earlier_probs) for model in fold_models
            ]
            earlier_probs = np.column_stack(
                [earlier_probs, np.choose(folds, fold_probs)]
            )
        models.append(fit(category, settings.folds, earlier_probs))
    return ToxicityChain(tuple(categories), vocabulary, tuple(models))


def drop_toxic(
    docs: DataFrame,
    chain: ToxicityChain,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Filter `docs` to the rows whose probability is below `threshold` for all of the given `categories`."""
    probabilities = chain.probabilities()
    return docs.filter(
        array_max(array(*(probabilities[category] for category in categories)))
        < threshold
    )


def _extract_terms(texts: pa.Array) -> SparseRows:
    words = split_alphanumeric(texts)
    stems = (words.stems(length) for length in _STEM_LENGTHS)
    return hashed_counts(
        len(texts), [words.tokens(), *stems, word_shapes(texts).ngrams(3)], _TERM_BITS
    )


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> _TextFeatures:
    terms = _extract_terms(texts)
    columns = np.searchsorted(vocabulary, terms.columns)
    in_vocabulary = np.append(vocabulary, -1)[columns] == terms.columns
    counts = terms.values[in_vocabulary]
    cues = SparseRows(
        terms.height,
        terms.rows[in_vocabulary],
        columns[in_vocabulary],
        2 * counts / (counts + 1),
    )
    return _TextFeatures(cues, np.sqrt(np.diff(terms.offsets()) / _BREADTH_UNIT))


def _columns_by_row(matrix: SparseRows) -> pa.Array:
    return to_list_array(matrix.offsets(), matrix.columns)


def _select_cues(
    examples: DataFrame, category_count: int, settings: ChainSettings
) -> list[np.ndarray]:
    """Return the cues as arrays of category, held-out fold and term. Fold `settings.folds` means no holdout.

    A cue's odds of a positive label must be at least `_MIN_CUE_ODDS` times the prior odds. Cues are
    ranked by positives * log(lift).
    """
    category_folds = [
        (category, fold)
        for category in range(category_count)
        for fold in range(settings.folds + 1)
    ]
    counts_sql = ", ".join(
        f"struct({category} AS category, {fold} AS held_out, "
        f"count_if(fold != {fold} AND label[{category}] = 1) AS positives, "
        f"count_if(fold != {fold} AND label[{category}] != 1) AS negatives)"
        for category, fold in category_folds
    )
    counts_expr = expr(f"array({counts_sql})").alias("tallies")
    totals = examples.agg(counts_expr).first().tallies
    prior_odds_array = lit(
        [(total.positives + 1) / (total.negatives + 1) for total in totals]
    )

    terms = apply_text_udf(
        lambda texts: _columns_by_row(_extract_terms(texts)), "text", "array<long>"
    )
    exploded_terms = examples.select("fold", "label", explode(terms).alias("term"))
    term_counts = (
        exploded_terms.groupBy("term")
        .agg(counts_expr)
        .select("term", inline("tallies"))
    )
    prior_odds = prior_odds_array[
        col("category") * (settings.folds + 1) + col("held_out")
    ]
    lift = (col("positives") + prior_odds) / (col("negatives") + 1) / prior_odds
    rank_window = Window.partitionBy("category", "held_out").orderBy(
        desc(col("positives") * log(lift)), "term"
    )
    candidates = term_counts.filter(
        (col("positives") >= settings.min_cue_examples) & (lift >= _MIN_CUE_ODDS)
    )
    top_cues = candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= settings.max_cues
    )
    return [
        column.to_numpy()
        for column in top_cues.select("category", "held_out", "term").toArrow().columns
    ]


def _collect_training_data(
    examples: DataFrame, vocabulary: np.ndarray, category_count: int
) -> tuple[_TextFeatures, np.ndarray, np.ndarray]:
    """Collect features, labels and folds to the driver in a deterministic order, without the raw text."""

    def featurise(texts: pa.Array) -> pa.Array:
        cues, breadths = _extract_features(texts, vocabulary)
        fields = [
            _columns_by_row(cues),
            to_list_array(cues.offsets(), cues.values),
            breadths,
        ]
        return pa.StructArray.from_arrays(fields, ["cues", "strengths", "breadth"])

    features = apply_text_udf(
        featurise, "text", "cues array<long>, strengths array<double>, breadth double"
    )
    featurised = examples.select(
        xxhash64("text", "label").alias("turn"), "label", "fold", features.alias("of")
    )
    table = featurised.select("turn", "label", "fold", "of.*").toArrow().sort_by("turn")
    columns, cue_values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("cues", "strengths")
    )
    cues = SparseRows(
        len(table),
        pc.list_parent_indices(table["cues"]).to_numpy(),
        columns,
        cue_values,
    )
    label_matrix = list_array_to_matrix(table["label"], category_count)
    return (
        _TextFeatures(cues, table["breadth"].to_numpy()),
        label_matrix,
        table["fold"].to_numpy(),
    )


def _fit_category_model(
    features: _TextFeatures,
    cue_mask: np.ndarray,
    earlier_probs: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    settings: ChainSettings,
) -> _CategoryModel:
    """Fit a regularised logistic regression on the `train_mask` rows by coordinate descent.

    Weights for cues and earlier categories are constrained to be non-negative, and breadth can only lower the score.
    """
    cues, breadths = features
    cue_weights = np.zeros(len(cue_mask))
    dense_weights = np.zeros(earlier_probs.shape[1] + 2)
    if not labels[train_mask].any():
        return _CategoryModel(cue_weights, dense_weights[2:], -np.inf)
    entries = np.flatnonzero(train_mask[cues.rows] & cue_mask[cues.columns])
    entries_by_cue = entries[np.argsort(cues.columns[entries], kind="stable")]
    rows = cues.rows[entries_by_cue]
    columns = cues.columns[entries_by_cue]
    cue_values = cues.values[entries_by_cue]
    starts = np.searchsorted(columns, np.arange(len(cue_mask) + 1))
    margins = np.zeros(cues.height)
    dense = np.vstack([np.ones(cues.height), -breadths, earlier_probs.T])[:, train_mask]
    lower_bounds = [-np.inf] + [0] * (len(dense) - 1)

    def update_weight(
        weights: np.ndarray,
        index: int,
        row_indexer: np.ndarray,
        values: np.ndarray,
        lower_bound: float,
    ) -> float:
        probs = sigmoid(margins[row_indexer])
        hessian = np.sum(values**2 * probs * (1 - probs)) + max(settings.l2, 1e-9)
        gradient = (
            np.sum(values * (probs - labels[row_indexer]))
            + settings.l2 * weights[index]
        )
        newton_weight = weights[index] - gradient / hessian
        thresholded = max(
            np.sign(newton_weight) * max(abs(newton_weight) - settings.l1 / hessian, 0),
            lower_bound,
        )
        step = min(max(thresholded - weights[index], -1), 1)
        weights[index] += step
        margins[row_indexer] += step * values
        return abs(step)

    for _ in range(_MAX_SWEEPS):
        steps = [
            update_weight(dense_weights, index, train_mask, dense[index], bound)
            for index, bound in enumerate(lower_bounds)
        ]
        neg_gradients = np.bincount(
            columns, (labels - sigmoid(margins))[rows] * cue_values, len(cue_mask)
        )
        active_set = np.flatnonzero((neg_gradients > settings.l1) | (cue_weights > 0))
        for cue in active_set[np.argsort(-neg_gradients[active_set], kind="stable")]:
            cue_slice = slice(starts[cue], starts[cue + 1])
            steps.append(
                update_weight(
                    cue_weights, cue, rows[cue_slice], cue_values[cue_slice], 0
                )
            )
        if max(steps) < _CONVERGENCE_TOLERANCE:
            break
    return _CategoryModel(
        cue_weights, dense_weights[2:], *dense_weights[:2], breadths[train_mask].max()
    )
