"""Tests for content-defined chunking and passage deduplication."""

import pyarrow as pa
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_text_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.chunk_dedup import (
    ChunkingConfig,
    Chunks,
    gear_hashes,
    remove_repeated_passages,
)
from tillhouse.llm.queries import table, texts_without_repeats
from tillhouse.llm.words import Words


def word_ngrams(text, length):
    words = split_words(text)
    return {
        " ".join(words[start : start + length])
        for start in range(len(words) - length + 1)
    }


def test_gear_hash_matches_recurrence_and_resets_per_text():
    texts = [generate_text(1, 50), "", "a é", generate_text(2, 50)]
    expected = []
    for text in texts:
        rolling_hash = 0
        for word in text.split():
            for byte in word.encode():
                rolling_hash = (
                    (rolling_hash << 4) + xxhash.xxh32_intdigest(bytes([byte]))
                ) % 2**32
            expected.append(rolling_hash)
    assert gear_hashes(Words.of(pa.array(texts))).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    prefix = generate_text(1, 1000)
    suffix = generate_text(2, 1000)
    old_digests, new_digests = (
        set(Chunks.of(pa.array([text]), ChunkingConfig()).digests)
        for text in (f"{prefix} {suffix}", f"{prefix} something new {suffix}")
    )
    assert len(old_digests) > 2000 / 8 and len(old_digests - new_digests) <= 6


def test_removes_long_duplicates_and_preserves_unique_text_in_sample(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    seen_short_ngrams = set()
    seen_long_ngrams = set()
    total_removed = 0
    for row in texts_without_repeats(spark, sample_dir).orderBy("doc_id").collect():
        original = remaining = texts.pop(row.doc_id)
        for span in reversed(row.removed_spans.split(",") if row.removed_spans else []):
            start, end = map(int, span.split(":"))
            assert word_ngrams(original[start:end], 1) <= seen_short_ngrams
            assert (
                len(word_ngrams(original[start:end], 4) - seen_short_ngrams)
                <= 0.1 * (end - start) / 6
            )
            remaining = remaining[:start] + remaining[end:]
        assert row.text == remaining
        assert row.n_removed_words == len(split_words(original)) - len(
            split_words(remaining)
        )
        assert not word_ngrams(remaining, 50) & seen_long_ngrams
        seen_short_ngrams |= word_ngrams(original, 1) | word_ngrams(original, 4)
        seen_long_ngrams |= word_ngrams(original, 50)
        total_removed += row.n_removed_words
    assert total_removed and not texts


def test_removes_fifty_word_duplicate_at_any_offset(spark, as_if_large):
    passages = [generate_text(seed, 50) for seed in range(100)]
    texts = [
        f"{generate_text(1000 + doc_id, doc_id % 23)} {passage.replace(' ', separator)} {generate_text(2000 + doc_id, doc_id % 19)}"
        for start_id, separator in ((0, " "), (100, " "), (200, " \n"))
        for doc_id, passage in enumerate(passages, start_id)
    ]
    deduped_rows = (
        remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in deduped_rows[:100]] == texts[:100]
    assert all(34 <= row.n_removed_words <= 52 for row in deduped_rows[100:])


def test_keeps_short_shared_lines_and_within_document_dedup_is_opt_in(spark):
    shared_line = generate_text(1, 30)
    passage = generate_text(2, 80)
    texts = [
        f"{shared_line} first",
        f"{shared_line} second {generate_text(3, 99)}",
        f"{passage}\n{passage}",
    ]
    docs = documents(spark, texts)
    assert collect_sorted_rows(
        remove_repeated_passages(docs), "doc_id", "text"
    ) == list(enumerate(texts))
    deduped_df = remove_repeated_passages(docs, ChunkingConfig(within_documents=True))
    (row,) = deduped_df.filter("n_removed_words > 0").collect()
    assert row.text.startswith(passage) and row.n_removed_words > 70


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 80)
    duplicates = [
        (10 + doc_id, edge_case) for doc_id, edge_case in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicates,
        (30, text),
        (30, text),
        (31, text),
        (None, text),
    ]
    extra_columns = ["own_chunks", "shortened", "digest"]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(
            create_text_df(spark, rows), *extra_columns, "removed_spans"
        )
    )
    expected = dict(rows) | {duplicates[-1][0]: "", 31: ""}
    assert dict(
        collect_sorted_rows(deduped_df, "doc_id", "text")
    ) == expected and deduped_df.count() == len(expected)
    assert set(collect_sorted_rows(deduped_df, *extra_columns)) == {("mine",) * 3}
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
