"""Test that sequence packing preserves all tokens, respects limits and needs little padding."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hitmeter.llm import jobs, packing, tokenizing
from hitmeter.llm.packing import Piece, SequenceLimits, fill_sequences, pack_examples
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, read_table_rows

FRAGMENTS = [
    *" \t\n\x0b\x1c\xa0 .,!'|7aZéßΣİ\u0301\0",
    "'s",
    "the",
    "<|endoftext|>",
    "日本",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(tokenizing.read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_by_sequence(pieces):
    """Group pieces by sequence ID, asserting that their offsets are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            other.length for other in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_cached_word_encoder_matches_tokenizer(ids_of, texts):
    encoder = tokenizing.encoder_for(tokenizing.read_tokenizer())
    counts, token_ids = encoder.encode(pa.array(texts))
    assert isinstance(encoder, tokenizing.WordEncoder)
    assert counts.tolist() == [len(ids_of(text)) for text in texts]
    assert token_ids.tolist() == [
        token_id for text in texts for token_id in ids_of(text)
    ]


def test_full_word_cache_does_not_change_token_ids(ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "SLOT_BITS", 4)
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 300)
    encoder = tokenizing.WordEncoder(Tokenizer.from_str(tokenizing.read_tokenizer()))
    for text in (generate_text(seed, 60) for seed in range(20)):
        assert encoder.encode(pa.array([text]))[1].tolist() == ids_of(text)


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    tokenizer_json = tokenizing.read_tokenizer(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    text = "Two  spaces,\n\nand lines."
    _, token_ids = tokenizing.encoder_for(tokenizer_json).encode(pa.array([text]))
    assert token_ids.tolist() == Tokenizer.from_str(tokenizer_json).encode(text).ids


def test_complementary_pieces_are_packed_together():
    def make_piece(num_tokens, num_loss_tokens):
        return Piece(
            0,
            0,
            num_tokens,
            np.zeros(num_tokens),
            np.arange(num_tokens) < num_loss_tokens,
        )

    # Packing by length alone would pair the two long prompts and require a third sequence.
    pieces = [
        make_piece(51, 1),
        make_piece(49, 1),
        make_piece(48, 48),
        make_piece(48, 48),
    ]
    sequences = list(fill_sequences(pieces, SequenceLimits(100, 4, 50), pool_size=8))
    assert [sum(p.demand()[2] for p in sequence) for sequence in sequences] == [49, 49]


def test_job_packs_every_token_once_with_little_padding(spark, medium_dir, ids_of):
    pieces = jobs.packed_pieces(spark, medium_dir).collect()
    documents = read_table_rows(medium_dir, "documents")
    expected = {row["doc_id"]: [*ids_of(row["text"]), 1] for row in documents}
    doc_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(expected[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    lengths = [
        sum(piece.length for piece in sequence)
        for sequence in group_by_sequence(pieces)
    ]
    assert max(lengths) <= 2_048 and np.mean(lengths) > 0.98 * 2_048


def test_conversation_packing_respects_limits_and_preserves_loss_masks(spark, ids_of):
    rng = random.Random(1)
    # Synthetic conversation turns.
    turns = [
        (
            conv_id,
            turn,
            ("user", "assistant", None)[turn % 3],
            generate_text(rng.random(), rng.randint(0, 12)),
        )
        for conv_id in range(60)
        for turn in range(rng.randint(1, 6))
    ]
    df = spark.createDataFrame(
        [*reversed(turns), turns[0]], ["conv_id", "turn", "role", "text"]
    )
    examples_df = packing.build_conversation_examples(df)
    pieces = pack_examples(
        examples_df, SequenceLimits(128, 3, 40), pool_size=16
    ).collect()
    for sequence in group_by_sequence(pieces):
        assert sum(piece.length for piece in sequence) <= 128
        assert len(sequence) <= 3 and sum(piece.loss_tokens for piece in sequence) <= 40

    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        mask = np.unpackbits(
            np.frombuffer(piece.loss_mask, np.uint8), bitorder="little"
        )
        assert mask.sum() == piece.loss_tokens
        actual[piece.doc_id] += zip(np.frombuffer(piece.ids, "<u4"), mask)
    for conv_id, _, role, text in turns:
        expected[conv_id] += [
            (token_id, role == "assistant") for token_id in ids_of(text)
        ]
    assert actual == {
        conv_id: [*tokens, (1, True)] for conv_id, tokens in expected.items()
    }


def test_packs_all_tokens_of_edge_case_documents(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "twice")] * 2,
        (None, "x" * 9_000),
        (4, generate_text(0, 200_000)),
    ]
    df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "7 AS parts", "7 AS start"
    )
    actual, expected = Counter(), Counter()
    for piece in pack_examples(packing.build_document_examples(df)).collect():
        actual.update(
            (piece.doc_id, token_id)
            for token_id in np.frombuffer(piece.ids, "<u4").tolist()
        )
    for doc_id, text in rows:
        expected.update((doc_id, token_id) for token_id in [*ids_of(text), 1])
    assert actual == expected
    assert pack_examples(packing.build_document_examples(df.limit(0))).collect() == []
