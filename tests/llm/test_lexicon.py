"""Tests for the transducer and lexicon encoding, using the tokenizers library as the reference."""

from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_text_df,
    sha256,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm.lexicon import build_lexicon, decode, encode
from tillhouse.llm.queries import WORD_TOKENIZER, table, token_digests, tokenizer_file
from tillhouse.llm.transducer import Transducer
from tillhouse.llm.word_bpe import WordBpe

WORDS = st.text("abé", max_size=5)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def bpe():
    return WordBpe(Path(tokenizer_file(WORD_TOKENIZER)).read_text(encoding="utf-8"))


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def apply_bpe_merges(bpe, text):
    words = bpe.split(pa.array(split_words(text), pa.large_string())).flatten()
    return bpe.merge(words).flatten().to_pylist()


def test_token_digests_match_reference_tokenizer(spark, sample_dir, library):
    expected = []
    for doc_id, text in collect_sorted_rows(
        table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids, decoded = reference_round_trip(library, text)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert collect_sorted_rows(token_digests(spark, sample_dir)) == expected


@pytest.mark.parametrize("size", [0, 10, 1000])
def test_edge_case_rows_match_reference_for_any_lexicon_size(spark, library, size):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs = with_conflicting_columns(
        create_text_df(spark, rows), "ids", "decoded", "word"
    )
    lexicon = build_lexicon(docs, tokenizer_file(WORD_TOKENIZER), size)
    actual = decode(encode(docs, lexicon), lexicon).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.ids, row.decoded) == reference_round_trip(
            library, row.text
        ) and row.word == "mine"


def test_handles_empty_input_and_invalid_token_ids(spark):
    empty_df = create_text_df(spark, [])
    lexicon = build_lexicon(empty_df, tokenizer_file(WORD_TOKENIZER))
    assert encode(empty_df, lexicon).isEmpty()
    ids_df = create_df(spark, "ids array<int>", [(None,), ([0, None, -1, 10**6, 1],)])
    assert collect_sorted_rows(decode(ids_df, lexicon), "decoded") == [("",), ('! "',)]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        build_lexicon(create_text_df(spark, []), tokenizer_file("byte_bpe_50k.json"))


@settings(deadline=None)
@given(st.text() | st.text("aAt'sl1.!é×İЖ́ <|>"))
def test_bpe_matches_reference_on_arbitrary_text(bpe, library, text):
    assert apply_bpe_merges(bpe, text) == reference_round_trip(library, text)[0]


def test_bpe_matches_reference_on_low_code_points(bpe, library):
    text = " ".join(f"a{chr(code)}{chr(code)}1{chr(code)}." for code in range(0x600))
    assert apply_bpe_merges(bpe, text) == reference_round_trip(library, text)[0]


@settings(deadline=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(WORDS))
def test_transducer_matches_dictionary_and_is_minimal(entries, extra_words):
    transducer = Transducer.compile(
        (word.encode(), ids) for word, ids in entries.items()
    )
    query_words = [*extra_words, *entries]
    is_known, ids = transducer.look_up(pa.array(query_words, pa.string()))
    assert is_known.tolist() == [word in entries for word in query_words]
    assert ids.to_pylist() == [entries[word] for word in query_words if word in entries]

    encoded = {word.encode(): ids for word, ids in entries.items()}
    state_signatures = set()
    for prefix in {word[: end + 1] for word in encoded for end in range(len(word))}:
        ids_by_suffix = {
            w[len(prefix) :]: ids for w, ids in encoded.items() if w.startswith(prefix)
        }
        common_len = len(commonprefix(list(ids_by_suffix.values())))
        state_signatures.add(
            frozenset(
                (suffix, tuple(ids[common_len:]))
                for suffix, ids in ids_by_suffix.items()
            )
        )
    assert transducer.start == (len(state_signatures) + 1 if entries else 0)


def test_serialized_transducer_is_memory_mapped(tmp_path):
    path = tmp_path / "lexicon.fst"
    path.write_bytes(
        Transducer.compile([(b"walking", [1, 9]), (b"talking", [2, 9])]).to_bytes()
    )
    transducer = Transducer.open(str(path))
    assert (
        isinstance(transducer.arcs, np.memmap)
        and len(transducer.arcs) == 2 + len("alking") + 1
    )
    assert transducer.look_up(pa.array(["talking", "talk"]))[1].to_pylist() == [[2, 9]]
