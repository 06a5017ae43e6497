"""Test that sequence packing preserves every document's token IDs and groups related documents."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeline.llm import bpe
from gaugeline.llm.bm25 import Bm25Index
from gaugeline.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_by_retrieval,
)
from gaugeline.llm.queries import packed_pieces
from tests.llm.corpora import make_documents, generate_text, make_dirty_documents

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "'s",
    "a",
    "É",
    "1",
    "!",
    "! !",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="module")
def quick(tokenizer):
    return bpe.build_fast_encoder(tokenizer)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, quick, texts):
    assert quick is not None
    encoded_texts = bpe.encode([text.encode() for text in texts], tokenizer, quick)
    assert [token_ids.tolist() for token_ids in encoded_texts] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_ordinary_words_are_encoded_once_without_separators(
    tokenizer, quick, monkeypatch
):
    calls = []
    original_encode = tiktoken.Encoding.encode_to_numpy

    def spy_encode(encoding, text, **kwargs):
        calls.append(text)
        return original_encode(encoding, text, **kwargs)

    monkeypatch.setattr(tiktoken.Encoding, "encode_to_numpy", spy_encode)
    [token_ids] = bpe.encode(
        [b"The pump and the fan and the pump stop."], tokenizer, quick
    )
    assert token_ids.tolist() == encode_text(
        tokenizer, "The pump and the fan and the pump stop."
    )
    assert calls == ["The pump and the fan stop."]


@pytest.mark.parametrize(
    "texts",
    [
        ["so! !on"],
        ["in", "to"],
        ["a ", " b"],
        ["a\u3000", "  b"],
        ["x" * 300],
        ["", "a " + "é" * 300 + " b", ""],
    ],
)
def test_tokens_do_not_merge_across_word_boundaries(tokenizer, quick, texts):
    encoded_texts = bpe.encode([text.encode() for text in texts], tokenizer, quick)
    assert [token_ids.tolist() for token_ids in encoded_texts] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    other_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    token_ids, _ = bpe.encode(
        [b"Two  Words", b""], other_tokenizer, bpe.build_fast_encoder(other_tokenizer)
    )
    assert token_ids.tolist() == encode_text(other_tokenizer, "Two  Words")


def test_bm25_scores_match_reference_formula():
    docs = [Counter(generate_text(i, 10 + i).split()) for i in range(40)]
    mean_length = sum(doc.total() for doc in docs) / len(docs)

    def score_term(term, doc):
        doc_freq = sum(term in other for other in docs)
        idf = math.log(1 + (len(docs) - doc_freq + 0.5) / (doc_freq + 0.5)) * (
            doc_freq > 1
        )
        return (
            idf
            * 2.2
            * doc[term]
            / (doc[term] + 1.2 * (0.25 + 0.75 * doc.total() / mean_length))
        )

    index = Bm25Index([" ".join(doc.elements()).encode() for doc in docs])
    expected = [sum(score_term(term, doc) for term in docs[30]) for doc in docs]
    assert index.scores(30, query_terms=100) == pytest.approx(expected, rel=1e-5)


def test_packs_every_token_exactly_once_into_full_sequences(
    spark, corpus_dir, texts, tokenizer
):
    pieces = packed_pieces(spark, corpus_dir).collect()
    token_ids = {
        doc_id: np.array([*encode_text(tokenizer, text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : doc_offsets[piece.doc_id]]
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert set(sorted(sequence_lengths.values())[1:]) == {1024}


def test_sequences_group_documents_by_topic(spark):
    texts = [
        f"{generate_text(i % 8, 12)} {generate_text(f'own {i}', 6)}" for i in range(800)
    ]
    pieces_df = pack_by_retrieval(
        make_documents(spark, texts), window=128, shard_bytes=100_000
    )
    sequences = assemble_sequences(pieces_df).collect()
    assert len({sequence.sequence_id >> 32 for sequence in sequences}) > 1
    assert all(
        len(sequence.ids) == 4 * sum(sequence.lengths) <= 4 * 128
        for sequence in sequences
    )
    assert (
        np.mean(
            [
                len({doc_id % 8 for doc_id in sequence.doc_ids}) == 1
                for sequence in sequences
            ]
        )
        > 0.9
    )


def test_sharding_colocates_related_documents_without_skew_from_duplicates(spark):
    texts = [generate_text(i // 2, 30 + i % 2) for i in range(1000)] + [
        generate_text("flood", 30)
    ] * 1000
    pieces = pack_by_retrieval(
        make_documents(spark, texts), shard_bytes=60_000
    ).collect()
    shard_by_doc = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces}
    assert (
        np.mean(
            [
                shard_by_doc[doc_id] == shard_by_doc[doc_id + 1]
                for doc_id in range(0, 1000, 2)
            ]
        )
        > 0.8
    )
    assert max(Counter(shard_by_doc.values()).values()) < len(texts) / 5


def test_handles_dirty_rows_and_empty_input(spark, empty_dir, tokenizer):
    token_ids = defaultdict(list)
    for piece in (
        pack_by_retrieval(make_dirty_documents(spark), window=64, end_id=7)
        .orderBy("start")
        .collect()
    ):
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    texts = {1: generate_text(1), 2: generate_text(2), 3: generate_text(1), 4: ""}
    assert token_ids == {
        doc_id: [*encode_text(tokenizer, text), 7] for doc_id, text in texts.items()
    }
    assert packed_pieces(spark, empty_dir).count() == 0
