"""Tests comparing unigram token counts with `tokenizers` and BPE counts with SentencePiece."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from ordermill.llm import queries
from ordermill.llm.token_counts import (
    SPACE_MARK,
    Vocabulary,
    count_tokens,
    make_token_counter,
)
from ordermill.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support.comparison import assert_rows


def unigram_tokenizer(vocabulary):
    fallback = [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256) if vocabulary.byte_fallback
    ]
    pieces = [("<unk>", 0.0), *fallback, *vocabulary.scores.items()]
    return Tokenizer(Unigram(pieces, 0, vocabulary.byte_fallback))


def tokens_in(text, tokenizer):
    return len(tokenizer.encode(f" {text}".replace(" ", SPACE_MARK)).ids) if text else 0


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_sentencepiece(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def bpe():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )


def test_bpe_counts_match_sentencepiece(vocabulary, bpe):
    rng = random.Random(2)
    counter = make_token_counter(vocabulary, ["bpe"])
    fragments = [
        " ",
        "     ",
        "\n",
        "=",
        "====",
        "a",
        "aa",
        "the",
        "ing",
        "é",
        "梦",
        "7",
        "▁",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(5_000)]
    for text in [*EDGE_CASE_TEXTS[1:], *texts, random_text(rng, 20_000), " " * 999]:
        assert counter(text.encode()) == (len(bpe.encode(text)),)


def test_tie_break_prefers_longest_last_token_over_fewer_tokens():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0, "b": -9.0}
    assert make_token_counter(Vocabulary(scores, False))(b"abc") == (3,)
    assert make_token_counter(Vocabulary(scores | {"c": -0.5}, False))(b"abc") == (2,)


@pytest.mark.parametrize(("byte_fallback", "tokens"), [(False, 4), (True, 8)])
def test_unknown_characters_fuse_or_fall_back_to_bytes(byte_fallback, tokens):
    counter = make_token_counter(Vocabulary({"▁": -1.0, "a": -1.0}, byte_fallback))
    assert counter("é梦ax".encode()) == (tokens,)


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("ab▁é.", min_size=1, max_size=3), st.integers(-3, -1), min_size=1
    ),
    st.text("ab é.x", max_size=25),
    st.booleans(),
)
def test_unigram_counts_match_tokenizer_with_tied_scores(scores, text, byte_fallback):
    vocabulary = Vocabulary(
        {piece: float(score) for piece, score in scores.items()}, byte_fallback
    )
    (token_count,) = make_token_counter(vocabulary)(text.encode())
    assert token_count == tokens_in(text, unigram_tokenizer(vocabulary))


def test_counts_tokens_in_edge_case_duplicate_and_long_texts(spark, vocabulary):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, random_text(random.Random(1), 100_000), "梦x" * 50_000]
        )
    ]
    rows += [(None, "twice")] * 2
    tokenizer = unigram_tokenizer(vocabulary)
    count_col = count_tokens("text", vocabulary)["unigram"]
    assert_rows(
        with_clashing_columns(documents(spark, rows)).select("doc_id", count_col),
        [(doc_id, tokens_in(text, tokenizer)) for doc_id, text in rows],
    )
    assert documents(spark, []).select(count_col).collect() == []


def test_from_tokenizer_json_requires_unigram_model(tmp_path):
    unigram_tokenizer(Vocabulary({"a": -1.5}, False)).save(f"{tmp_path}/unigram.json")
    assert (
        Vocabulary.from_tokenizer_json(f"{tmp_path}/unigram.json").scores["a"] == -1.5
    )
    with pytest.raises(ValueError, match="no piece scores"):
        Vocabulary.from_tokenizer_json(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_query_counts_match_reference_tokenizers(spark, medium_dir, vocabulary, bpe):
    rows = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    tokenizer = unigram_tokenizer(vocabulary)
    expected = [
        (doc_id, tokens_in(text, tokenizer), len(bpe.encode(text)))
        for doc_id, text in rows
    ]
    assert_rows(queries.token_counts(spark, medium_dir), expected)
