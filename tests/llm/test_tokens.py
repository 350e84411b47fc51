"""Tests for token counts and SentencePiece ids, compared against the reference tokenizer libraries."""

import random
import re

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, unhex

from hangarcast.llm.corpus import PIECE_MODEL
from hangarcast.llm.pieces import PieceCodec
from hangarcast.llm.queries import piece_encodings, token_counts
from hangarcast.llm.suffix_array import Patterns
from hangarcast.llm.token_counts import count_tokens, resolve_tokenizer_path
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
from tests.plans import get_executed_plan

FRAGMENTS = [
    *"the international ing ly un a aa s 's 2024 3.5 Straße привет 漢字 ก 🙂 𐍈 ﬁ".split(),
    *"<s> </s> <unk> <0x41> <|endoftext|>".split(),
    *[
        "(",
        ");",
        "==",
        "--",
        ".",
        " ",
        " ",
        " ",
        "  ",
        " " * 19,
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "é",
        "�",
    ],
]
# Switch the model type from BPE to unigram. In the model file, the type field follows the model name.
UNIGRAM_PATCH = (b"tok_v0\x18\x02", b"tok_v0\x18\x01")


def random_texts(count: int) -> list[str]:
    rng = random.Random(6)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(count)]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(resolve_tokenizer_path(PIECE_MODEL))


@pytest.mark.parametrize(
    "name", [PIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_splitting_at_every_word_boundary_preserves_token_counts(spark, library, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(500),
        "a▁ b ▁c",
        prose(1, 20_000),
        "x" * 20_000,
    ]
    if name == PIECE_MODEL:
        expected = [len(library.encode(text or "")) for text in texts]
    else:
        tokenizer = tokenizers.Tokenizer.from_file(str(resolve_tokenizer_path(name)))
        expected = [
            len(tokenizer.encode(text or "", add_special_tokens=False))
            for text in texts
        ]
    count_col = count_tokens(
        "text", resolve_tokenizer_path(name), part_chars=1, batch_bytes=3000
    )
    assert values(make_documents(spark, texts).coalesce(2), count_col) == expected


def test_sample_document_token_counts_match_reference(spark, corpus, library):
    texts = corpus.table("documents").select("doc_id", "text").collect()
    counts = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in texts
    ]
    assert_rows(
        token_counts(spark, corpus.folder), [(*row, row[2] > 4096) for row in counts]
    )


@given(
    st.binary(max_size=200).map(
        lambda data: bytes(b"ab\0\xff"[byte % 7 % 4] for byte in data)
    )
)
@settings(database=None, deadline=None)
def test_suffix_array_finds_every_occurrence(text):
    text += b"ab" * 30 + text
    patterns = [b"a", b"b", b"ab", b"aab", b"bbb", b"ab" * 25, b"ab" * 24 + b"b"]
    pattern_matches = (
        (index, re.finditer(b"(?=%s)" % pattern, text))
        for index, pattern in enumerate(patterns)
    )
    expected = [
        (match.start(), index)
        for index, matches in pattern_matches
        for match in matches
    ]
    assert sorted(zip(*Patterns(patterns).occurrences(text), strict=True)) == sorted(
        expected
    )


def test_token_ids_match_reference_and_round_trip(spark, codec, library):
    vocab_pieces = [library.decode([piece_id]) for piece_id in range(259, 32_000)]
    concatenated = [
        "".join(random.Random(seed).choices(vocab_pieces, k=200)) for seed in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(1000),
        *concatenated,
        prose(1, 200_000),
        "x" * 300_001,
        " " * 1001,
    ]
    encoded_df = (
        make_documents(spark, texts)
        .coalesce(2)
        .withColumn("ids", codec.encode(batch_bytes=50_000))
        .cache()
    )
    assert values(encoded_df, "ids") == library.encode([text or "" for text in texts])
    assert values(encoded_df, codec.decode("ids")) == [text or "" for text in texts]
    encoded_df.unpersist()


def test_encoding_preserves_pieces_across_index_window_boundaries(
    spark, codec, library
):
    texts = ["international" * 45_000, "привет" * 25_000, "=" * 262_147]
    assert values(make_documents(spark, texts), codec.encode()) == library.encode(texts)


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        resolve_tokenizer_path(PIECE_MODEL).read_bytes().replace(*UNIGRAM_PATCH)
    )
    unigram = sentencepiece.SentencePieceProcessor(model_file=str(path))
    assert unigram.nbest_encode("a", nbest_size=2)
    texts = [*(prose(seed, 12) for seed in range(200)), "international𐍈\nrelations"]
    assert values(
        make_documents(spark, texts).coalesce(1), PieceCodec(path).encode()
    ) == unigram.encode(texts)


def test_decodes_edge_case_ids(spark, codec, library):
    word_ids = library.encode("word")
    unknown_text = library.decode([library.unk_id()]).removeprefix(" ")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [None],
        [-5],
        [99_999],
        [library.piece_to_id("<0xC3>")],
        library.encode("a▁b"),
    ]
    decoded = values(
        create_local_df(spark, enumerate(id_lists), "doc_id long, ids array<int>"),
        codec.decode("ids"),
    )
    assert decoded == [
        "",
        "",
        "word",
        unknown_text,
        unknown_text,
        unknown_text,
        "�",
        "a b",
    ]


def test_handles_duplicates_extra_columns_invalid_utf8_and_empty_tables(
    spark, codec, library
):
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, [(None, "one"), (1, "one"), (1, "one")]),
        "ids n_tokens",
    )
    invalid_utf8 = concat("text", unhex(lit("FF")).cast("string"))
    columns = [
        codec.encode(invalid_utf8),
        count_tokens(invalid_utf8, resolve_tokenizer_path(PIECE_MODEL)),
    ]
    ids = library.encode("one�")
    assert_rows(docs.coalesce(1).select("ids", *columns), [("mine", ids, len(ids))] * 3)
    assert make_documents(spark, []).select(*columns).collect() == []


def test_sample_documents_are_encoded_once_and_round_trip(spark, corpus, library):
    texts = corpus.table("documents").select("doc_id", "text").collect()
    result = piece_encodings(spark, corpus.folder)
    assert get_executed_plan(result).count("in_batches(") == 1
    assert_rows(
        result,
        [
            (doc_id, ids := library.encode(text), len(ids), True)
            for doc_id, text in texts
        ],
    )
