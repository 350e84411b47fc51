"""Tests for the toxicity classifier chain. All insults and threats are synthetic test data."""

import random

import numpy as np
import pytest

from hangarcast.llm.queries import toxicity_scores
from hangarcast.llm.toxicity import ChainSettings, drop_toxic, fit_toxicity_chain
from hangarcast.runtime import create_local_df
from tests.compare import assert_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    values,
    with_conflicting_columns,
    make_documents_with_ids,
)

INSULTS = "dolt dunce numbskull nitwit oaf clod twit lout boor ninny".split()
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def training(spark):
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(400):
        insult = int(doc_id % 5 == 0)
        threat = int(doc_id % 7 == 0)
        words = [
            *prose(doc_id).split(),
            *rng.sample(INSULTS, 2 * insult),
            *["clobber"] * threat,
        ]
        texts.append(" ".join(rng.sample(words, len(words))))
        labels.append((doc_id, insult, threat, insult | threat))
    return make_documents(spark, texts), create_local_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def chain(training):
    return fit_toxicity_chain(*training, CATEGORIES)


def test_distinguishes_categories_on_unseen_texts(spark, chain):
    texts = [prose("a"), f"{prose('b')} You DOLT, you oaf!", f"Clobber {prose('c')}"]
    predictions = [
        [probability > 0.5 for probability in row]
        for row in values(make_documents(spark, texts), chain.probabilities())
    ]
    assert predictions == [
        [False, False, False],
        [True, False, True],
        [False, True, True],
    ]


def test_later_classifier_uses_earlier_predictions(spark, training):
    # Limited to one cue, the last classifier can detect both insults and threats only through earlier predictions.
    docs, labels = training
    docs = docs.selectExpr(
        "doc_id", f"regexp_replace(text, '{'|'.join(INSULTS)}', 'dolt') AS text"
    )
    chain = fit_toxicity_chain(docs, labels, CATEGORIES, ChainSettings(max_cues=1))
    texts = [prose("a"), f"dolt {prose('b')} dolt dolt", f"{prose('c')} clobber"]
    assert [
        row.toxic > 0.5
        for row in values(make_documents(spark, texts), chain.probabilities())
    ] == [False, True, True]


def test_overfitted_earlier_classifier_gets_low_weight(spark):
    rng = random.Random(2)
    flags = [int(rng.random() < 0.2) for _ in range(300)]
    labels = create_local_df(
        spark, zip(range(300), flags, flags), "doc_id long, a int, b int"
    )
    docs = make_documents(spark, [prose(seed, 200) for seed in range(300)])
    chain = fit_toxicity_chain(
        docs, labels, ["a", "b"], ChainSettings(min_cue_examples=2)
    )
    train_predictions = [row.a > 0.5 for row in values(docs, chain.probabilities())]
    assert np.mean(np.array(train_predictions) == np.array(flags)) > 0.95
    assert abs(chain.links[1].earlier_weights[0]) < 1.5


def test_classifies_held_out_sample_documents_accurately(spark, corpus):
    docs = corpus.table("documents")
    labels = corpus.table("labels").selectExpr("*", "1 - quality AS spam")
    chain = fit_toxicity_chain(
        docs, labels.filter("doc_id % 4 != 0"), ["spam", "toxic"]
    )
    held_out_df = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id").select(
        "toxic", chain.probabilities()["toxic"]
    )
    assert (
        np.mean(
            [
                toxic == (probability >= 0.5)
                for toxic, probability in held_out_df.collect()
            ]
        )
        > 0.95
    )


def test_toxicity_scores_classifies_every_document(spark, corpus):
    predictions = values(toxicity_scores(spark, corpus.folder), "toxic")
    assert len(predictions) == corpus.table("documents").count()
    assert 0.05 < np.mean(predictions) < 0.2


def test_drops_only_toxic_rows_regardless_of_length(spark, chain):
    long_text = prose("long", 200_000)
    clean_rows = [*enumerate([*EDGE_CASE_TEXTS, long_text]), (None, "no id"), (4, "x")]
    docs = make_documents_with_ids(
        spark,
        [
            *clean_rows,
            (90, f"{long_text} dolt dunce"),
            (91, "nitwit oaf"),
            (91, "nitwit oaf"),
        ],
    )
    filtered_df = drop_toxic(
        with_conflicting_columns(docs, "toxic insult"), chain, ["insult", "toxic"]
    )
    assert_rows(filtered_df, [(*row, "mine", "mine") for row in clean_rows])


def fit_toxicity_model(spark, clean_texts: list[str], toxic_texts: list[str]):
    labels = create_local_df(
        spark,
        enumerate([0] * len(clean_texts) + [1] * len(toxic_texts)),
        "doc_id long, toxic int",
    )
    return fit_toxicity_chain(
        make_documents(spark, [*clean_texts, *toxic_texts]), labels, ["toxic"]
    )


def prose_with_insults(insults: str, seed: object, word_count: int = 80) -> str:
    """Embed the insults in an ordinary sentence so that word-shape features do not leak the label."""
    return f"Ba ke {insults} li mo. {prose(seed, word_count)}"


def test_word_is_classified_as_toxic_only_when_repeated(spark):
    clean_texts = [
        prose_with_insults("clod" * (seed % 20 == 0), seed) for seed in range(300)
    ]
    chain = fit_toxicity_model(
        spark,
        clean_texts,
        [prose_with_insults("clod clod clod", -seed) for seed in range(1, 60)],
    )
    texts = [
        prose_with_insults("clod", "a"),
        prose_with_insults("clod ba clod ke clod", "b"),
    ]
    assert [
        row.toxic > 0.5
        for row in values(make_documents(spark, texts), chain.probabilities())
    ] == [False, True]


def test_long_text_is_flagged_for_abuse_but_not_for_isolated_cue(spark):
    clean_texts = [
        *map(prose, range(300)),
        *(prose_with_insults("clod", seed, 6000) for seed in range(20)),
    ]
    toxic_texts = [
        prose_with_insults("clod" + " nitwit" * (seed % 2), -seed)
        for seed in range(1, 60)
    ]
    chain = fit_toxicity_model(
        spark,
        clean_texts,
        [
            *toxic_texts,
            *(prose_with_insults("clod nitwit", seed, 6000) for seed in range(5)),
        ],
    )
    texts = [
        prose_with_insults("clod", "a"),
        prose_with_insults("clod", "b", 6000),
        prose_with_insults("clod nitwit", "c", 200_000),
    ]
    assert [
        row.toxic > 0.5
        for row in values(make_documents(spark, texts), chain.probabilities())
    ] == [True, False, True]


def test_training_ignores_nulls_duplicates_and_extra_columns(spark, training, chain):
    docs, labels = training
    dirty_docs = docs.union(docs).union(
        make_documents_with_ids(spark, [(None, "dolt"), (500, "dolt")])
    )
    dirty_labels = labels.union(labels).union(
        create_local_df(spark, [(None, 0, 0, 0), (500, 0, None, 0)], LABELS_SCHEMA)
    )
    refitted = fit_toxicity_chain(
        with_conflicting_columns(dirty_docs, "label fold toxic"),
        with_conflicting_columns(dirty_labels, "text label"),
        CATEGORIES,
    )
    assert refitted.cues.tolist() == chain.cues.tolist()
    assert refitted.links[-1].cue_weights == pytest.approx(chain.links[-1].cue_weights)


def test_empty_training_set_yields_zero_toxicity(spark):
    chain = fit_toxicity_chain(
        make_documents(spark, []), create_local_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert (
        values(make_documents(spark, ["dolt", None]), chain.probabilities())
        == [(0, 0, 0)] * 2
    )
    assert drop_toxic(make_documents(spark, []), chain, ["toxic"]).count() == 0
