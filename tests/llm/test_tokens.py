"""Test token counts against the SentencePiece library."""

import random
from unittest import mock

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm import queries, transducer
from ledgerflow.llm.tokens import count_tokens
from ledgerflow.llm.transducer import SPACE_MARK, CountingTransducer
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose


@pytest.fixture(scope="module")
def library(vocabulary):
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary)


@pytest.fixture(scope="module")
def machine(vocabulary):
    return CountingTransducer(vocabulary)


def lengths(tokenizer, texts: list[str | None]) -> list[int]:
    return [len(tokenizer.encode(text or "")) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(f"aeinrst  .=-\r\n{SPACE_MARK}"), min_size=1, max_size=5
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(machine, library, texts):
    assert machine.count(texts) == lengths(library, texts)


@pytest.mark.parametrize("chunk", [1, 7, transducer.CHUNK_CHARACTERS])
def test_counts_tokens_spanning_chunk_boundaries(machine, library, chunk):
    rng = random.Random(chunk)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(library.vocab_size())]
    texts = [
        "".join(rng.choices(pieces, k=60)).replace(SPACE_MARK, "") for _ in range(40)
    ]
    with mock.patch.object(transducer, "CHUNK_CHARACTERS", chunk):
        assert machine.count(texts) == lengths(library, texts)


@pytest.mark.parametrize("unit", ["a", " ", "=", "ab", "the", "😀", " \r"])
def test_counts_long_runs_that_never_resynchronise(machine, library, unit):
    texts = [
        prefix + unit * repeats
        for prefix in ("", "x")
        for repeats in (15, 16, 17, 20_001)
    ]
    assert machine.count(texts) == lengths(library, texts)


def test_transition_cache_eviction_does_not_change_counts(machine, library):
    texts = [prose(seed, 200) for seed in range(3)]
    with mock.patch.object(transducer, "_MAX_TRANSITIONS", 10):
        assert [machine.count([text])[0] for text in texts] == lengths(library, texts)


def test_count_tokens_handles_edge_case_and_long_texts(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, "<s>a</s> <unk> <0x0A>", prose(1, 1_000) * 400]
    actual = collect_by_doc_id(
        count_tokens(documents(spark, texts), vocabulary), "n_bytes", "n_tokens"
    )
    assert actual == list(
        zip([len((text or "").encode()) for text in texts], lengths(library, texts))
    )


def test_token_counts_query_matches_sentencepiece(spark, medium_dir, library):
    texts = collect_by_doc_id(
        queries.read_table(spark, medium_dir, "documents"), "text"
    )
    actual = collect_by_doc_id(
        queries.token_counts(spark, medium_dir), "n_tokens", "over_limit"
    )
    assert actual == [(count, count > 4096) for count in lengths(library, texts)]
