"""Tests for document quality rules. The low-quality text is synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, create_df, collect_sorted_rows
from tillhouse.llm.divergence import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tillhouse.llm.queries import quality_verdicts, table
from tillhouse.llm.sql import BASE_QUALITY_COUNTS_SQL

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
OTHER_STOP_WORDS = "der die und zu ein im ist das".split()


def select_base_counts(quality_df):
    column_names = (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
    )
    return quality_df.select(*column_names.split())


@pytest.fixture(scope="module")
def references(spark):
    rows = [(doc_id, generate_text(doc_id, 400), "en") for doc_id in range(20)]
    rows += [
        (doc_id, generate_text(doc_id, 400, OTHER_STOP_WORDS), "de")
        for doc_id in range(20, 30)
    ]
    rows += [
        (30, generate_text(30, 50), "rare"),
        (31, "spam " * 9000, "en"),
        (None, None, None),
    ]
    return fit_references(
        with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows), "kind", "count"),
        common_words=8,
    )


def test_sample_counts_match_sql_and_low_quality_docs_are_rejected(spark, sample_dir):
    quality_df = quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        select_base_counts(quality_df), sample_dir, BASE_QUALITY_COUNTS_SQL
    )
    assert quality_df.where("base_failed AND kept").isEmpty()
    labelled_df = quality_df.where("NOT base_failed").join(
        table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.2


def test_edge_case_counts_match_sql(spark, references, tmp_path):
    eight_words = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        f"{eight_words} x {eight_words}",
        eight_words,
        eight_words,
        "a\n \na\n \na \n<#>",
        "z " * 9,
    ]
    rows = [
        *((doc_id, text, None) for doc_id, text in enumerate(texts)),
        *[(None, "no id", "en")] * 2,
    ]
    docs = create_df(spark, DOCS_SCHEMA, rows)
    docs.toPandas().astype({"doc_id": "Int64"}).to_parquet(
        tmp_path / "documents.parquet"
    )
    quality_df = evaluate_quality(
        with_conflicting_columns(docs, "kept", "n_words"), references
    )
    assert_matches_sql(
        select_base_counts(quality_df), str(tmp_path), BASE_QUALITY_COUNTS_SQL
    )
    blank_df = quality_df.where("n_words = 0").select(
        "kept", "reference_lang", "word_distance"
    )
    assert collect_sorted_rows(blank_df) == [(False, None, None)] * 3


def test_references_use_only_valid_docs_from_languages_with_enough_text(references):
    assert [reference.lang for reference in references] == ["en", "de"]
    assert sorted(references[1].words) == sorted(OTHER_STOP_WORDS)
    assert "spam" not in references[0].words
    assert references[0].word_shares[-1] == pytest.approx(0.65, abs=0.02)


def test_rejects_on_either_histogram_but_tolerates_wrong_language_tag(
    spark, references
):
    german_text = generate_text(50, 300, OTHER_STOP_WORDS)
    texts = [
        german_text,
        german_text.upper(),
        generate_text(51, 300, ["buy", "cheap"]),
        generate_text(52, 25, ["buy"]),
    ]
    quality_df = evaluate_quality(
        create_df(spark, DOCS_SCHEMA, [(*row, "en") for row in enumerate(texts)]),
        references,
    )
    mistagged, uppercase, keyword_spam, short = quality_df.orderBy("doc_id").collect()
    assert mistagged.kept and mistagged.reference_lang == "de"
    assert not uppercase.kept and uppercase.word_distance == mistagged.word_distance
    assert not keyword_spam.kept and keyword_spam.character_distance < 0.1
    assert short.kept and short.word_distance is None


def test_near_duplicate_spam_does_not_dominate_reference(spark):
    spam = generate_text(99, 400, ["buy", "cheap"]).upper()
    rows = [(doc_id, generate_text(doc_id, 400), "en") for doc_id in range(40)]
    rows += [
        (doc_id, replace_random_words(spam, doc_id, 2), "en")
        for doc_id in range(40, 200)
    ]
    docs = create_df(spark, DOCS_SCHEMA, rows)
    accepted_df = evaluate_quality(docs, fit_references(docs)).where("kept")
    assert collect_sorted_rows(accepted_df, "doc_id") == [
        (doc_id,) for doc_id in range(40)
    ]


def test_falls_back_to_base_rules_without_references(spark):
    empty_df = create_df(spark, DOCS_SCHEMA, [])
    assert fit_references(empty_df) == [] and evaluate_quality(empty_df, []).isEmpty()
    quality_df = evaluate_quality(
        create_df(spark, DOCS_SCHEMA, [(1, generate_text(1, 99).upper(), "en")]), []
    )
    assert collect_sorted_rows(quality_df, "kept", "character_distance") == [
        (True, None)
    ]


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[1, 0], [0, 1], [0.5, 0.5]]), np.array([1, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
