"""Tests for the corpus pipeline using injected documents. The insults and the credential are synthetic."""

import pytest
import sentencepiece

import corpus_pipeline
from hangarcast.llm.corpus import PIECE_MODEL
from hangarcast.llm.frames import stored
from hangarcast.llm.token_counts import resolve_tokenizer_path
from hangarcast.runtime import create_local_df
from tests.compare import assert_rows
from tests.llm.builders import prose, with_conflicting_columns

CLEAN_TEXT = prose("clean", 300)
INJECTED_DOCS = {
    5000: CLEAN_TEXT,
    5001: CLEAN_TEXT,
    5002: f"{CLEAN_TEXT} And one more sentence.",
    5003: f"{prose('toxic')} You stupid worthless idiot, you pathetic moron.",
    5004: "Log in with password=made-up-for-a-test today.",
    5005: None,
    5006: "",
    5007: prose("long", 100_000),
}


@pytest.fixture(scope="module")
def stages(spark, corpus) -> dict:
    corpus_df = corpus.table("documents")
    injected_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [
            *INJECTED_DOCS.items(),
            (5000, CLEAN_TEXT),
            (None, "No id."),
        ]
    ]
    docs = with_conflicting_columns(
        corpus_df.union(create_local_df(spark, injected_rows, corpus_df.schema)),
        "kept secrets rate toxic ids",
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = stored(stage(spark, docs, corpus.folder), name)
    return results


def get_injected_ids(docs) -> list[int]:
    return sorted(row.doc_id for row in docs.filter("doc_id >= 5000").collect())


def test_all_stages_except_last_preserve_schema(stages):
    assert all(
        docs.dtypes == stages["input"].dtypes for docs in list(stages.values())[:-1]
    )


def test_removes_only_toxic_and_duplicate_documents(stages):
    assert get_injected_ids(stages["toxicity"]) == [
        5000,
        5000,
        5001,
        5002,
        5004,
        5005,
        5006,
        5007,
    ]
    assert get_injected_ids(stages["near_duplicates"]) == [5000, 5004, 5005, 5006, 5007]
    assert stages["near_duplicates"].filter("doc_id IS NULL").count() == 1


def test_secrets_are_redacted_in_place(stages):
    assert stages["secrets"].count() == stages["near_duplicates"].count()
    texts_df = (
        stages["secrets"]
        .filter("doc_id IN (5000, 5004, 5005)")
        .select("text", "n_chars")
    )
    assert_rows(
        texts_df,
        [
            (CLEAN_TEXT, len(CLEAN_TEXT)),
            ("Log in with [REDACTED] today.", 29),
            (None, None),
        ],
    )


def test_mixing_downsamples_and_upsamples_previous_stage_output(stages):
    before = stages["secrets"].collect()
    after = stages["mixing"].collect()
    assert set(after) < set(before) and len(set(after)) < len(after)


def test_every_mixed_row_is_encoded(stages):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )
    expected = [
        (row.doc_id, reference_tokenizer.encode(row.text or ""))
        for row in stages["mixing"].collect()
    ]
    assert_rows(stages["encoding"].select("doc_id", "ids"), expected)


def test_empty_corpus_produces_empty_output(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        corpus.table(name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "lang", "source", "ids", "n_tokens"],
        0,
    )
