"""Tests for the streaming encoder: parity with SentencePiece, and round trips through Spark."""

from __future__ import annotations

import os
import struct
from itertools import product
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.building import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents,
    generate_text,
    read_rows_by_id,
    with_conflicting_columns,
)
from tillpoints.llm import pieces, queries
from tillpoints.llm.piece_model import PieceModel
from tillpoints.llm.viterbi import Encoder
from tillpoints.session import create_literal_df


def encode_proto_field(field_number: int, value: bytes | int) -> bytes:
    """Encode a protobuf field whose tag and integer value or length each fit in a one-byte varint."""
    if isinstance(value, int):
        return bytes([field_number << 3, value])
    return bytes([field_number << 3 | 2, len(value)]) + value


def build_unigram_model(squeezes_spaces: bool = False, all_tied: bool = False) -> bytes:
    """Build a synthetic unigram model whose scores sum exactly and, by default, rarely tie."""
    rng = Random(0)
    texts = [
        "".join(letters)
        for size in (1, 2, 3, 5)
        for letters in product("ab", repeat=size)
    ]
    entries = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    entries += [
        (text, -rng.randint(4096, 40_000) / 4096, 1) for text in [*texts, "▁", "▁a"]
    ]
    entries = [
        (text, -len(text) if all_tied else score, kind) for text, score, kind in entries
    ]
    serialized_pieces = (
        encode_proto_field(
            1,
            encode_proto_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + encode_proto_field(3, kind),
        )
        for text, score, kind in entries
    )
    byte_fallback = b"\x98\x02\x01"
    return (
        b"".join(serialized_pieces)
        + encode_proto_field(2, byte_fallback)
        + encode_proto_field(3, encode_proto_field(4, int(squeezes_spaces)))
    )


@pytest.fixture(scope="module")
def bpe():
    model_bytes = Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()
    return Encoder(PieceModel(model_bytes)), SentencePieceProcessor(
        model_proto=model_bytes
    )


@pytest.fixture(scope="module")
def unigram():
    return Encoder(PieceModel(build_unigram_model())), SentencePieceProcessor(
        model_proto=build_unigram_model()
    )


REPEATED_RUNS = st.tuples(
    st.sampled_from([*" \n\t\r=-.a0é中😀▁", "the", "<s>", "ing"]), st.integers(1, 40)
)
TEXTS = st.text() | st.lists(
    REPEATED_RUNS.map(lambda run: run[0] * run[1]), max_size=8
).map("".join)


@settings(max_examples=600, deadline=None)
@given(TEXTS)
def test_bpe_ids_match_sentencepiece(bpe, text):
    encoder, reference = bpe
    ids = encoder.encode(text).tolist()
    assert ids == reference.encode(text)
    assert encoder.model.decode(ids) == text.replace("▁", " ")


@settings(max_examples=300, deadline=None)
@given(st.text("aaabbb é", max_size=120))
def test_unigram_path_scores_match_sentencepiece(unigram, text):
    encoder, reference = unigram
    ids = encoder.encode(text)
    assert sum(map(reference.get_score, ids)) == sum(
        map(reference.get_score, reference.encode(text))
    )
    assert encoder.model.decode(ids) == text


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_segment_streams_pieces_with_bounded_lookahead(request, kind):
    encoder, _ = request.getfixturevalue(kind)
    text = generate_text(1, 3000).replace(" ", "") + "".join(
        Random(1).choices("ab", k=9000)
    )
    stream, emitted_chars = iter(text), 0
    for piece in encoder.segment(stream):
        assert text.startswith(piece, emitted_chars)
        emitted_chars += len(piece)
        assert len(text) - stream.__length_hint__() - emitted_chars < 150
    assert emitted_chars == len(text)


def test_rejects_model_with_lossy_normalization():
    with pytest.raises(ValueError, match="normalise"):
        PieceModel(build_unigram_model(squeezes_spaces=True))


def test_edge_case_rows_round_trip(spark):
    docs = build_documents(spark, EDGE_CASE_ROWS)
    encoded = pieces.encode(with_conflicting_columns(docs))
    assert set(to_sorted_tuples(encoded, "round_trip")) == {(True,)}
    assert to_sorted_tuples(pieces.decode(encoded)) == to_sorted_tuples(
        docs.fillna(""), "doc_id", "text"
    )
    assert pieces.decode(pieces.encode(build_documents(spark, []))).count() == 0
    assert not pieces.encode(build_documents(spark, [(1, "a▁b")])).first().round_trip


def test_decode_handles_edge_case_ids(spark, tmp_path):
    (tmp_path / "own.model").write_bytes(build_unigram_model())
    id_lists = [None, [None], [-1], [9999], [], [1 + ord("x"), 1 + 0xC3]]
    encoded = create_literal_df(
        spark, enumerate(id_lists), "doc_id long, ids array<int>"
    )
    decoded = to_sorted_tuples(pieces.decode(encoded, str(tmp_path / "own.model")))
    assert [text for _, text in decoded] == [None] * 4 + ["", "x�"]


def test_sample_corpus_ids_match_sentencepiece(spark, sample, bpe):
    docs = read_rows_by_id(sample, "documents")
    for row in queries.token_ids(spark, sample).collect():
        assert row.ids == bpe[1].encode(docs.pop(row.doc_id)["text"])
        assert row.round_trip and row.n_tokens == len(row.ids)
    assert not docs


def test_invalid_utf8_becomes_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'C328') AS text")
    assert to_sorted_tuples(pieces.decode(pieces.encode(malformed_df))) == [
        (1, "\ufffd(")
    ]


def test_tie_break_prefers_longer_last_piece():
    encoder = Encoder(PieceModel(build_unigram_model(all_tied=True)))
    assert list(encoder.segment("abbabbaaabab")) == ["ab", "babba", "aabab"]
