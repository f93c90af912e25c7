"""Tests for encode and decode parity between the converted tokenizer and SentencePiece on full documents."""

import struct
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import normalizers

from tallyhouse.llm import queries
from tallyhouse.llm.sentencepiece_codec import decode_documents, encode_documents
from tallyhouse.llm.sentencepiece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    SentencePieceModel,
)
from tests.building import table
from tests.comparing import normalize_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_edge_case_texts,
)


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_path(queries.SENTENCEPIECE_MODEL)


def encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def encode_message(*fields: tuple[int, object]) -> bytes:
    def encode_field(field_number, value):
        if isinstance(value, bytes):
            return (
                encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
            )
        if isinstance(value, float):
            return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
        return encode_varint(8 * field_number) + encode_varint(value)

    return b"".join(encode_field(*field) for field in fields)


def write_unigram_model(
    path: Path, byte_fallback: bool, model_type: int = UNIGRAM
) -> str:
    """Write a small SentencePiece model with synthetic pieces and scores, and return its path."""
    scores = {
        "▁": -2.1,
        "a": -3.03,
        "b": -3.2,
        "▁a": -2.51,
        "ab": -4.07,
        "▁ab": -7.3,
        "▁the": -3.37,
    }
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("<|endoftext|>", 0.0, USER_DEFINED),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(piece, score, NORMAL) for piece, score in scores.items()]
    piece_fields = (
        (1, encode_message((1, piece.encode()), (2, score), (3, piece_type)))
        for piece, score, piece_type in pieces
    )
    trainer_spec = encode_message((3, model_type), (35, byte_fallback))
    normalizer_spec = encode_message((1, b"identity"))
    path.write_bytes(
        encode_message(*piece_fields, (2, trainer_spec), (3, normalizer_spec))
    )
    return str(path)


def assert_agrees_with_sentencepiece(spark, rows, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    expected = [
        (doc_id, text or "", reference.encode(text or "")) for doc_id, text in rows
    ]
    encoded_df = encode_documents(create_documents_df(spark, rows), model_file)
    assert collect_sorted_rows(encoded_df) == normalize_rows(
        (doc_id, ids, len(ids), True, reference.decode(ids) == text)
        for doc_id, text, ids in expected
    )
    expected_decoded = normalize_rows(
        (doc_id, reference.decode(ids)) for doc_id, _, ids in expected
    )
    assert (
        collect_sorted_rows(decode_documents(encoded_df, model_file))
        == expected_decoded
    )


def test_bpe_model_parity(spark, sample_data, model_file):
    sample_rows = run_sql(
        str(sample_data / "sf0.01"), "SELECT doc_id, text FROM documents"
    )
    repeated_char_texts = [f"a{' ' * n}b{'=' * n}{' ' * n}" for n in range(70)]
    rows = [
        *sample_rows,
        *enumerate([*generate_edge_case_texts(Random(9), 2000), *repeated_char_texts]),
        *EDGE_CASE_ROWS,
    ]
    assert_agrees_with_sentencepiece(spark, rows, model_file)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_parity_with_extra_whitespace_removal(
    spark, tmp_path, byte_fallback
):
    rows = [*enumerate(generate_edge_case_texts(Random(10), 500)), (None, None)]
    assert_agrees_with_sentencepiece(
        spark, rows, write_unigram_model(tmp_path / "unigram.model", byte_fallback)
    )


def test_parity_check_detects_tokenizer_mismatch(spark, model_file, monkeypatch):
    original_normalizer = SentencePieceModel._normalizer

    def build_lowercase_normalizer(model):
        return normalizers.Sequence(
            [normalizers.Lowercase(), original_normalizer(model)]
        )

    monkeypatch.setattr(SentencePieceModel, "_normalizer", build_lowercase_normalizer)
    encoded_df = encode_documents(
        create_documents_df(spark, [(1, "all small"), (2, "one Capital")]), model_file
    )
    checks_df = encoded_df.selectExpr(
        "doc_id", "has_parity", "round_trips", "array_min(ids) > 0"
    )
    assert collect_sorted_rows(checks_df) == [
        (1, True, True, True),
        (2, False, False, True),
    ]


def test_decode_skips_null_control_and_out_of_range_ids(spark, model_file):
    hello_ids = SentencePieceProcessor(model_file=model_file).encode("Hello")
    encoded_df = table(
        spark,
        "doc_id bigint, ids array<bigint>",
        [(1, None), (2, []), (3, [1, None, *hello_ids, -4, 2**40, 2])],
    )
    assert collect_sorted_rows(decode_documents(encoded_df, model_file)) == [
        (1, ""),
        (2, ""),
        (3, "Hello"),
    ]


def test_rejects_word_level_model(spark, tmp_path):
    with pytest.raises(ValueError, match="unigram and BPE"):
        encode_documents(
            create_documents_df(spark, []),
            write_unigram_model(tmp_path / "word.model", False, model_type=3),
        )


def test_empty_corpus(spark, model_file):
    assert (
        collect_sorted_rows(
            decode_documents(
                encode_documents(create_documents_df(spark, []), model_file), model_file
            )
        )
        == []
    )
