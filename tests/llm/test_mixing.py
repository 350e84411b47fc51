"""Tests for mixing to target weights, verified by summing expected token counts across documents."""

from collections import Counter

import numpy as np
import pytest

from hangarcast.llm.corpus import MIXTURE_TARGETS
from hangarcast.llm.domains import UNKNOWN_DOMAIN, fit_domain_classifier
from hangarcast.llm.mixing import MixtureTargets, fit_mixture
from hangarcast.llm.queries import mixing_rates
from hangarcast.runtime import create_local_df
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    values,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, domain string"


def northern_prose(seed: object, word_count: int) -> str:
    return prose(seed, word_count, syllables="fjo sky hv dag yr gh ost wyn")


@pytest.fixture(scope="module")
def docs(spark):
    def make_text(doc_id: int) -> str:
        southern_words, northern_words = {0: (0, 60), 1: (30, 30)}.get(
            doc_id % 7, (20 + doc_id % 90, 0)
        )
        return (
            f"{prose(doc_id, southern_words)} {northern_prose(doc_id, northern_words)}"
        )

    return create_local_df(
        spark,
        [(n, make_text(n), "hot" if n % 3 else f"small{n % 2}") for n in range(1500)],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [
        (doc_id, "south" if doc_id % 7 else "north")
        for doc_id in range(300)
        if doc_id % 7 != 1
    ]
    return fit_domain_classifier(
        docs,
        create_local_df(spark, [*labels, (None, "west"), (400, None)], LABELS_SCHEMA),
    )


def expected_shares(rates_df) -> dict:
    rows, totals = rates_df.collect(), Counter()
    for row in rows:
        for group, membership in [*row.posteriors.items(), (row.source, 1)]:
            totals[group] += row.rate * row.n_tokens * membership
    corpus_tokens = sum(row.n_tokens for row in rows)
    return {group: total / corpus_tokens for group, total in totals.items()}


def test_classifier_assigns_soft_domain_memberships(spark, classifier):
    texts = [
        northern_prose("new", 50),
        prose("new", 50),
        f"{northern_prose('new', 50)} {prose('new', 50)}",
        None,
    ]
    north, south, mixed, empty = values(
        make_documents(spark, texts), classifier.profile()
    )
    assert classifier.domains == ("north", "south")
    assert north.posteriors[0] > 0.99 > mixed.posteriors[0] > 0.01 > south.posteriors[0]
    assert (mixed.n_tokens, empty.n_tokens) == (100, 0)
    assert empty.posteriors == pytest.approx([1 / 6, 5 / 6], abs=0.01)


def test_mixture_meets_domain_and_source_targets_jointly(docs, classifier):
    targets = MixtureTargets(
        {"north": 2, "south": 3, "absent": 9}, sources=None, volume=0.5
    )
    mixture = fit_mixture(docs, classifier, targets)
    expected = {
        "north": 0.2,
        "south": 0.3,
        "hot": 1 / 6,
        "small0": 1 / 6,
        "small1": 1 / 6,
    }
    assert expected_shares(mixture.rates(docs)) == pytest.approx(expected, abs=1e-4)

    rates = mixture.rates(docs).collect()
    assert Counter(values(mixture.sample(docs), "doc_id")) == {
        row.doc_id: row.copies for row in rates if row.copies
    }
    assert all(abs(row.copies - row.rate) < 1 for row in rates)
    assert sum(row.copies for row in rates) == pytest.approx(
        sum(row.rate for row in rates), rel=0.07
    )


def test_infeasible_targets_yield_bounded_least_squares_rates(docs, classifier):
    targets = MixtureTargets(
        {"north": 9, "south": 1}, {"hot": 1, "small0": 0}, max_rate=2
    )
    mixture = fit_mixture(docs, classifier, targets)
    rows = mixture.rates(docs).collect()
    memberships = [
        [
            *map(row.posteriors.get, classifier.domains),
            *(row.source == source for source in mixture.sources),
        ]
        for row in rows
    ]
    memberships = np.array(memberships)
    tokens = np.array([row.n_tokens for row in rows])
    group_tokens = tokens @ memberships
    rates = np.ones(len(rows))
    for _ in range(5000):
        rates = np.clip(
            rates
            - 0.5
            * memberships
            @ (((rates * tokens) @ memberships - mixture.wanted) / group_tokens),
            0,
            2,
        )
    assert mixture.expected / group_tokens.sum() == pytest.approx(
        (rates * tokens) @ memberships / group_tokens.sum(), abs=1e-3
    )
    assert (
        min(row.rate for row in rows),
        max(row.rate for row in rows),
    ) == pytest.approx((0, 2), abs=1e-3)
    assert all(0 <= row.rate <= 2 for row in rows)


def test_handles_edge_case_rows_and_extra_columns(spark, docs, classifier):
    edge_cases = (
        [(None, text, None) for text in EDGE_CASE_TEXTS]
        + [(7, prose(7), "hot")] * 2
        + [(-1, prose(1, 200_000), "hot")]
    )
    df = with_conflicting_columns(
        docs.union(create_local_df(spark, edge_cases, DOCUMENTS_SCHEMA)),
        "rate copy of draw n_tokens",
    )
    mixture = fit_mixture(df, classifier, MixtureTargets(sources={None: 0, "hot": 1}))
    shares = expected_shares(mixture.rates(df))
    assert shares["north"] + shares["south"] == pytest.approx(1, abs=1e-3)
    doubled_df = fit_mixture(df, classifier, MixtureTargets(volume=2)).sample(df)
    assert doubled_df.columns == df.columns
    assert Counter(doubled_df.collect()) == Counter(df.collect() * 2)


def test_null_source_is_weighted_as_its_own_group(spark, docs, classifier):
    df = docs.replace("hot", None, "source")
    shares = expected_shares(
        fit_mixture(df, classifier, MixtureTargets(sources=None)).rates(df)
    )
    assert shares[None] == pytest.approx(1 / 3, abs=1e-3)


def test_handles_empty_tables(spark, docs):
    classifier = fit_domain_classifier(
        docs.limit(0), create_local_df(spark, [], LABELS_SCHEMA)
    )
    mixture = fit_mixture(docs.limit(0), classifier, MIXTURE_TARGETS)
    assert mixture.sample(docs.limit(0)).collect() == []
    assert mixture.rates(docs).first()[3:] == ({UNKNOWN_DOMAIN: 1}, 1, 1)


def test_rejects_negative_weight(docs, classifier):
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(docs, classifier, MixtureTargets({"north": -1}))


def test_sample_corpus_meets_production_mixture_targets(spark, corpus):
    expected = MIXTURE_TARGETS.domains | {f"src{i}": 1 / 20 for i in range(20)}
    assert expected_shares(mixing_rates(spark, corpus.folder)) == pytest.approx(
        expected, abs=2e-4
    )
