"""Test that encoding matches the sentencepiece library and that decoding is its exact inverse."""

import os
import random
import struct
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    make_documents_df,
    read_document_texts,
    with_colliding_columns,
)
from zonetrail.llm.queries import sentencepiece_round_trip
from zonetrail.llm.tokenization import Tokenizer, decode, encode, encode_and_verify
from zonetrail.llm.vocabulary import DEFAULT_MODEL, read_vocabulary


@pytest.fixture(scope="module")
def model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model_bytes):
    return SentencePieceProcessor(model_proto=model_bytes)


def random_piece_texts(processor, count: int) -> list[str]:
    """Generate texts by concatenating random vocabulary pieces to exercise merges across piece boundaries."""
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(len(processor))
    ]
    pieces += [" ", "  ", " " * 17, "\n", "\t", "𓀀", "aaaaa", "====="] * 400
    return ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(count)]


def test_query_token_ids_match_sentencepiece(spark, small_dir, library):
    rows = sentencepiece_round_trip(spark, small_dir).collect()
    expected = {
        doc_id: library.encode(text) for doc_id, text in read_document_texts(small_dir)
    }
    assert {row.doc_id: row.token_ids for row in rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_random_texts_match_sentencepiece_and_round_trip(vocabulary, library):
    texts = random_piece_texts(library, 5_000)
    tokenizer = Tokenizer(vocabulary)
    token_ids = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts)
    assert tokenizer.decode(token_ids).to_pylist() == texts


def test_unigram_model_selects_best_scoring_segmentation(tmp_path, model_bytes):
    # Append a trainer spec to override the model type. Replace the last merge rank, which is not a usable log probability.
    unigram_bytes = (
        model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -99))
        + b"\x12\x02\x18\x01"
    )
    (path := tmp_path / "unigram.model").write_bytes(unigram_bytes)
    processor = SentencePieceProcessor(model_file=str(path))
    texts = random_piece_texts(processor, 1_000)
    assert Tokenizer(read_vocabulary(str(path))).encode(
        pa.array(texts)
    ).to_pylist() == processor.encode(texts)


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    docs_df = with_colliding_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (20, "<s> </s><unk><0x41>")]),
        "token_ids",
        "decoded",
    )
    rows = collect_and_check_columns(
        decode(encode(docs_df, vocabulary), vocabulary, into="decoded")
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        assert row["decoded"] == row["text"]
        assert row["token_ids"] == (
            None if row["text"] is None else library.encode(row["text"])
        )


def test_only_literal_whitespace_marker_fails_round_trip(spark, vocabulary):
    rows = (
        encode_and_verify(
            make_documents_df(spark, ["a▁b", "a b", None, ""]), vocabulary
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_tokens, row.round_trip) for row in rows] == [
        (2, False),
        (2, True),
        (0, True),
        (0, True),
    ]


def test_decodes_special_and_invalid_token_ids(vocabulary, library):
    hello_ids = library.encode("hello")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    token_ids = pa.array(
        [[1, *hello_ids, 2], [-1], [10**6, None], [invalid_byte_id], [], None],
        pa.list_(pa.int32()),
    )
    assert Tokenizer(vocabulary).decode(token_ids).to_pylist() == [
        "hello",
        " ⁇ ",
        " ⁇  ⁇ ",
        "�",
        "",
        None,
    ]


def test_rejects_lossy_model(vocabulary):
    with pytest.raises(ValueError, match="lossless"):
        Tokenizer(replace(vocabulary, rewrites_text=True))


def test_handles_empty_input(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )
