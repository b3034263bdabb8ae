"""Tests for homomorphic fingerprints and pairing documents with their neighbours."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, upper

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from tillhouse.llm import multiset_hash
from tillhouse.llm.multiset_hash import (
    LANES,
    fingerprint,
    tanimoto_similarity,
    to_hex,
    with_fingerprints,
)
from tillhouse.llm.neighbours import with_next_document


def of(*paragraphs):
    return fingerprint(lit("\n".join(paragraphs)))


def values(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_fingerprint_ignores_order_but_not_duplicates_or_content(spark):
    texts = ["a\nb", "b\n\na", "a\nb\nb", "a\nc", "ab", "a \nb"]
    original, reordered, *others = values(spark, *(to_hex(of(text)) for text in texts))
    assert original == reordered and len({original, *others}) == 5
    assert len(bytes.fromhex(original)) == 4 * LANES


def test_incremental_updates_match_full_rehash(spark):
    updated = multiset_hash.delete(
        multiset_hash.add_fingerprints(of("a", "b", "b"), of("c", "d")), of("b")
    )
    emptied = multiset_hash.delete(of("a"), of("a"))
    assert values(spark, updated, emptied) == values(
        spark, of("d", "c", "b", "a"), of()
    )


def test_tanimoto_similarity_approximates_paragraph_jaccard_index(spark):
    def make_text(start):
        return "\n".join(f"paragraph {i}" for i in range(start, start + 100))

    shifts = [0, 10, 33, 60, 100]
    shifted_df = create_df(
        spark,
        "shift int, other string",
        [(shift, make_text(shift)) for shift in shifts],
    )
    similarity_df = shifted_df.select(
        "shift", tanimoto_similarity(of(make_text(0)), fingerprint(col("other")))
    )
    scores = [score for _, score in collect_sorted_rows(similarity_df)]
    assert scores == pytest.approx(
        [(100 - shift) / (100 + shift) for shift in shifts], abs=0.15
    )
    assert scores[0] == 1 and min(scores) >= 0
    assert values(
        spark, tanimoto_similarity(of(), of()), tanimoto_similarity(of(), of("a"))
    ) == [1, 0]


def test_hashes_edge_case_rows_without_python_udfs(spark):
    texts = [*EDGE_CASE_TEXTS, "one", "line\n" * 70_000]
    hashed_df = with_fingerprints(
        with_conflicting_columns(documents(spark, texts), "fingerprint")
    )
    fingerprints = [
        tuple(row.fingerprint) for row in hashed_df.orderBy("doc_id").collect()
    ]
    assert (
        fingerprints[0] == fingerprints[1] == (0,) * LANES
        and fingerprints[3] == fingerprints[-2]
    )
    assert len(set(fingerprints)) == len(texts) - 2
    assert not any(
        keyword in get_physical_plan(hashed_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [5],
        [None],
        [None, None, 3, 3, 3, 9, 9],
        [2**62 + i * i for i in range(2000)],
    ],
    ids=["empty", "single", "null", "repeated", "many"],
)
def test_pairs_each_document_with_next_lower_id_and_wraps_around(spark, ids):
    rows = [(doc_id, f"text {i:04}") for i, doc_id in enumerate(ids)]
    docs = with_conflicting_columns(
        create_text_df(spark, rows), "slice", "guest", "next"
    )
    paired_df = with_next_document(
        docs, lambda df: df.withColumn("loud", upper("text"))
    )
    assert collect_sorted_rows(paired_df, "text", "next.loud") == [
        (text, rows[i - 1][1].upper()) for i, (_, text) in enumerate(rows)
    ]
    if len(ids) > 1000:
        partition_counts = (
            paired_df.groupBy(spark_partition_id()).agg(F.count("next")).collect()
        )
        assert max(count for _, count in partition_counts) < len(ids) / 3
