"""Tests for I-Match fingerprints, checked against term sets computed in plain Python."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import shiftright, struct, xxhash64

from hangarcast.llm.fingerprints import (
    compute_fingerprints,
    build_idf_lexicon,
    estimate_jaccard_similarity,
)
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
from tests.plans import get_executed_plan, count_input_rows


def make_terms(group_id: int, positions: range) -> str:
    return " ".join(f"term{group_id}x{position}" for position in positions)


def compute_similarities(spark, pairs) -> list[float]:
    return [
        row[0]
        for row in create_local_df(spark, pairs, "a string, b string")
        .select(estimate_jaccard_similarity("a", "b"))
        .collect()
    ]


def test_lexicon_contains_only_terms_within_idf_range(spark):
    texts = [prose(seed) for seed in range(100)]
    doc_freqs = Counter(
        term for text in texts for term in set(re.findall(r"\w+", text.lower()))
    )
    expected = [
        (term,)
        for term, count in doc_freqs.items()
        if 2 <= count <= math.ceil(100 / math.e)
    ]
    assert 0 < len(expected) < len(doc_freqs)
    lexicon = build_idf_lexicon(
        make_documents(spark, texts), min_idf=1, max_idf=math.log(100 / 2.5)
    )
    assert_rows(
        lexicon,
        create_local_df(spark, expected, "word string").select(xxhash64("word")),
    )


def test_fingerprint_ignores_order_case_duplicates_and_terms_outside_idf_range(spark):
    texts = [
        "the alpha beta gamma",
        "Gamma, BETA beta alpha typo!",
        "the alpha beta",
        *["the"] * 37,
    ]
    docs = make_documents(spark, texts)
    fingerprints_df = compute_fingerprints(
        docs, build_idf_lexicon(docs, min_idf=2, max_idf=math.log(40 / 2.5))
    )
    first, second, third, *_ = values(
        fingerprints_df, struct("fingerprint", "signatures")
    )
    assert first == second
    assert (
        first.fingerprint != third.fingerprint
        and first.signatures[0] != third.signatures[0]
    )


def test_at_least_one_signature_usually_matches_after_adding_a_term(spark):
    docs = make_documents(
        spark, [make_terms(i // 2, range(50 + i % 2)) for i in range(200)]
    )
    signatures = np.array(
        values(compute_fingerprints(docs, build_idf_lexicon(docs)), "signatures")
    )
    matches = signatures[::2] == signatures[1::2]
    assert not matches[:, 0].any()
    assert matches.any(axis=1).mean() == pytest.approx(1 - (2 / 3) ** 4, abs=0.12)


@pytest.mark.parametrize("length", [30, 3000])
def test_estimates_jaccard_similarity_for_short_and_long_documents(spark, length):
    shifts = [0, length // 3, length]
    docs = make_documents(
        spark,
        [
            make_terms(i, range(shift, shift + length))
            for shift in shifts
            for i in range(40)
        ],
    )
    fingerprints = values(
        compute_fingerprints(docs, build_idf_lexicon(docs)), "fingerprint"
    )
    identical, edited, unrelated = (
        compute_similarities(
            spark, zip(fingerprints[:40], fingerprints[start : start + 40])
        )
        for start in (0, 40, 80)
    )
    assert set(identical) == {1} and set(unrelated) == {0}
    assert np.mean(edited) == pytest.approx(0.5, abs=0.1)


def test_edge_case_rows_are_fingerprinted_and_identical_texts_match(spark):
    texts = [*EDGE_CASE_TEXTS, "?!", prose(1, 200_000), prose(1, 200_000) + " finale"]
    docs = make_documents_with_ids(
        spark, [*enumerate(texts), (4, "x"), (None, "x"), (None, "other")]
    )
    docs = with_conflicting_columns(
        docs, "term word code exact key_0 fingerprint n_chars"
    )
    rows = compute_fingerprints(docs, build_idf_lexicon(docs, min_idf=0)).collect()
    assert len(rows) == len(texts) + 2
    by_id = {row.doc_id: row for row in rows if row.doc_id is not None}
    for doc_id, text in enumerate(text or "" for text in texts):
        assert (by_id[doc_id].n_chars, by_id[doc_id].sha256) == (
            len(text),
            hashlib.sha256(text.encode()).hexdigest(),
        )
    assert len({(row.sha256, row.fingerprint) for row in rows}) == len(
        {row.sha256 for row in rows}
    )
    assert len({row.fingerprint for row in rows}) == len({row.sha256 for row in rows})
    assert compute_similarities(
        spark,
        [(by_id[0].fingerprint, by_id[1].fingerprint), (by_id[0].fingerprint, None)],
    ) == [1, None]


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        compute_fingerprints(
            make_documents(spark, []), build_idf_lexicon(make_documents(spark, []))
        ).collect()
        == []
    )


def test_shuffle_join_matches_broadcast_join_and_plan_has_no_python_udfs(
    spark, corpus, request
):
    docs = corpus.table("documents")
    lexicon = build_idf_lexicon(docs)
    broadcast_df = compute_fingerprints(docs, lexicon)
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df) and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(broadcast_df)
    )
    request.getfixturevalue("without_broadcasts")
    shuffled_df = compute_fingerprints(docs, lexicon)
    assert "Broadcast" not in get_executed_plan(shuffled_df)
    assert_rows(shuffled_df, broadcast_df)


@pytest.mark.parametrize("rare_terms", [2, 400], ids=["prose", "mostly serial numbers"])
def test_aggregates_only_smaller_of_lexicon_and_rare_term_sets(spark, rare_terms):
    common_terms = make_terms(0, range(30))
    texts = [
        f"{common_terms} {make_terms(1 + i // 4, range(50))} {make_terms(100 + i, range(rare_terms))}"
        for i in range(40)
    ]
    docs = make_documents(spark, texts)
    fingerprints_df = compute_fingerprints(
        docs, build_idf_lexicon(docs, min_idf=1, max_idf=math.log(40 / 2.5))
    )
    assert count_input_rows(fingerprints_df, "partial_collect_set") <= len(texts) * (
        1 + min(50, rare_terms)
    )


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_stop_term_metadata_does_not_change_fingerprints(spark, request, joins):
    if joins == "shuffled":
        request.getfixturevalue("without_broadcasts")
    texts = [
        *(f"the {prose(i // 3)}" for i in range(90)),
        *EDGE_CASE_TEXTS,
        "the",
        "the typo",
    ]
    texts += [f"first {prose(1)}", f"{prose(1)} last"]
    docs = make_documents_with_ids(
        spark,
        [
            *enumerate(texts),
            (0, texts[0]),
            (0, texts[9]),
            (None, texts[9]),
            *[(None, None)] * 2,
        ],
    )
    lexicon = build_idf_lexicon(docs, min_idf=1, max_idf=math.log(docs.count() / 2.5))
    assert lexicon.schema["term"].metadata
    for variant in (
        lexicon,
        lexicon.union(build_idf_lexicon(docs, min_idf=0)),
        lexicon.where("term > 0"),
        lexicon.limit(0),
    ):
        assert_rows(
            compute_fingerprints(docs, variant),
            compute_fingerprints(docs, variant.withMetadata("term", {})),
        )


def test_hash_prefix_collision_with_rare_term_does_not_drop_lexicon_term(spark):
    lexicon_term, rare_term = "w5558", "w108515"
    assert (
        len(
            set(
                values(
                    make_documents(spark, [lexicon_term, rare_term]),
                    shiftright(xxhash64("text"), 32),
                )
            )
        )
        == 1
    )
    docs = make_documents(
        spark,
        [f"{rare_term} alpha {lexicon_term}", f"alpha {lexicon_term}", *["the"] * 38],
    )
    fingerprints_df = compute_fingerprints(
        docs, build_idf_lexicon(docs, min_idf=2, max_idf=math.log(40 / 2.5))
    )
    first, second, *_ = values(fingerprints_df, struct("fingerprint", "signatures"))
    assert first == second
