"""Tests for sequence packing, using the tokenizers library as the reference."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_text_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import byte_bpe
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    packed_pieces,
    table,
    tokenizer_file,
)

EDGE_CASE_FRAGMENTS = [
    "a",
    "'s",
    "1",
    ".",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    "　",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(pieces, length):
    """Assert that the pieces are contiguous from offset 0 and never cross a sequence boundary."""
    stream_offset = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(stream_offset, length)
        assert 0 < piece.length <= length - piece.offset
        stream_offset += piece.length


def test_packs_each_sample_token_exactly_once(spark, sample_dir, ids_of):
    texts = collect_sorted_rows(table(spark, sample_dir, "documents"), "doc_id", "text")
    ids = {doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in texts}
    pieces = packed_pieces(spark, sample_dir).orderBy("start").collect()
    packed_counts = defaultdict(int)
    assert_contiguous(pieces, 1024)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }


def test_edge_case_rows_round_trip_through_sequences(spark, ids_of):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs = with_conflicting_columns(
        create_text_df(spark, rows), "ids", "partition", "offset"
    )
    pieces = pack_documents(
        docs, tokenizer_file(BYTE_TOKENIZER), length=100, end_id=60_000
    )
    assert_contiguous(pieces.collect(), 100)
    sequences = assemble_sequences(pieces, 100).orderBy("sequence_id").collect()
    stream = np.concatenate(
        [np.frombuffer(row.ids, "<u4", row.n_tokens) for row in sequences]
    )
    unpacked = np.split(stream, np.flatnonzero(stream == 60_000) + 1)[:-1]
    assert sorted(ids[:-1].tolist() for ids in unpacked) == sorted(
        ids_of(text) for _, text in rows
    )
    assert sum(
        piece.start == 0 for row in sequences for piece in row.boundaries
    ) == len(rows)


@pytest.mark.parametrize(
    ("count", "expected"),
    [(0, []), (8, [[0] * 8]), (10, [[0] * 8, [0, 0]]), (3, [[0, 0, 0, 7, 7, 7, 7, 7]])],
)
def test_pads_only_when_length_is_not_power_of_two(spark, count, expected):
    pieces = pack_documents(
        documents(spark, [None] * count), tokenizer_file(BYTE_TOKENIZER), 8
    )
    sequences = assemble_sequences(pieces, 8, pad_id=7).orderBy("sequence_id").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == expected


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(documents(spark, []), tokenizer_file(WORD_TOKENIZER))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_piecewise_encoding_matches_reference(ids_of, texts):
    encoder = byte_bpe.load(tokenizer_file(BYTE_TOKENIZER))
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_encoding_matches_reference_when_piece_cache_is_full(monkeypatch, ids_of):
    monkeypatch.setattr(byte_bpe, "MAX_KNOWN_PIECES", 50)
    encoder = byte_bpe.load(tokenizer_file(BYTE_TOKENIZER))
    for text in (generate_text(seed % 3, 200) for seed in range(6)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)
