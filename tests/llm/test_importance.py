"""Tests for importance resampling. The low-quality text is synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    create_text_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm.importance import (
    fit_log_ratios,
    resample,
    sample_target_ids,
    with_importance_weights,
)
from tillhouse.llm.queries import importance_sample, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def create_weighted_df(spark, log_weights):
    rows = [(doc_id, 0.0, log_weight) for doc_id, log_weight in enumerate(log_weights)]
    return create_df(spark, "doc_id bigint, log_ratio double, log_weight double", rows)


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (table(spark, sample_dir, name) for name in ("documents", "labels"))
    is_held_out = F.hash("doc_id") % 2 == 0
    sample_df = resample(
        with_importance_weights(
            docs, fit_log_ratios(docs, sample_target_ids(labels.filter(~is_held_out)))
        )
    )
    held_out_df = sample_df.join(labels.filter(is_held_out), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_query_returns_one_row_per_document(spark, sample_dir):
    expected_ids = collect_sorted_rows(table(spark, sample_dir, "documents"), "doc_id")
    assert (
        collect_sorted_rows(importance_sample(spark, sample_dir), "doc_id")
        == expected_ids
    )


def test_log_ratio_matches_smoothed_target_and_raw_models(spark):
    docs = documents(spark, ["a b", "a c c"])
    log_ratios = fit_log_ratios(
        docs, create_df(spark, "doc_id bigint", [(0,)]), smoothing=1
    )
    # The raw corpus has 8 n-grams, with "a" occurring twice; the target has "a", "b" and "a b".
    shared = (8 / 3 + 1) / 3
    target_only = (8 / 3 + 1) / 2
    raw_only = 1 / 2
    expected = [
        math.log(shared * target_only**2) / 3,
        math.log(shared * raw_only**4) / 5,
    ]
    weighted_rows = (
        with_importance_weights(docs, log_ratios).orderBy("doc_id").collect()
    )
    assert [row.n_ngrams for row in weighted_rows] == [3, 5]
    assert [row.log_ratio for row in weighted_rows] == pytest.approx(expected)


def test_resample_selects_top_sample_keys_and_respects_weights(spark):
    rows = resample(
        create_weighted_df(spark, [0.0, math.log(4)] * 10_000), size=1000
    ).collect()
    sampled_ids = {row.doc_id for row in rows if row.kept}
    assert sampled_ids == {
        row.doc_id for row in sorted(rows, key=lambda row: -row.sample_key)[:1000]
    }
    assert sum(doc_id % 2 for doc_id in sampled_ids) == pytest.approx(795, abs=45)


@pytest.mark.parametrize(("size", "drawn"), [(0, 0), (2, 2), (9, 3)])
def test_resample_handles_equal_weights_and_size_above_row_count(spark, size, drawn):
    assert (
        resample(create_weighted_df(spark, [1.0, 1.0, 1.0, None]), size)
        .filter("kept")
        .count()
        == drawn
    )


def test_handles_edge_case_rows(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(60)]
    noisy_rows = [
        (doc_id, generate_text(doc_id, 300).replace(" ", " ### "))
        for doc_id in range(60, 70)
    ]
    edge_case_rows = [
        (70, None),
        (71, " "),
        (None, generate_text(99, 300)),
        clean_rows[0],
        (72, generate_text(72, 100_000)),
    ]
    docs = with_conflicting_columns(
        create_text_df(spark, clean_rows + noisy_rows + edge_case_rows),
        "kept",
        "in_target",
        "value",
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [*((doc_id, 1) for doc_id in range(30)), (0, 1), (None, 1), (60, None)],
    )
    log_ratios = fit_log_ratios(
        docs.filter("doc_id IS DISTINCT FROM 72"), sample_target_ids(labels)
    )
    sample_df = resample(with_importance_weights(docs, log_ratios))
    assert collect_sorted_rows(sample_df.filter("NOT kept"), "doc_id") == [
        (doc_id,) for doc_id in range(60, 72)
    ]
    assert sample_df.filter("value = 'mine' AND `a.b` = 'mine'").count() == 75


@pytest.mark.parametrize("changes", [0, 4], ids=["exact", "near"])
@pytest.mark.parametrize("in_target", [False, True])
def test_large_duplicate_cluster_does_not_affect_selection(spark, changes, in_target):
    clean_rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(300)]
    noisy_rows = [
        (doc_id, generate_text(doc_id, 300).replace(" ", " ### "))
        for doc_id in range(300, 350)
    ]
    duplicate_rows = [
        (doc_id, replace_random_words(clean_rows[-1][1], doc_id, changes))
        for doc_id in range(350, 1000)
    ]
    docs = create_text_df(spark, clean_rows + noisy_rows + duplicate_rows)
    target_ids = [
        (doc_id,) for doc_id, _ in clean_rows[:100] + duplicate_rows * in_target
    ]
    sample_df = resample(
        with_importance_weights(
            docs, fit_log_ratios(docs, create_df(spark, "doc_id bigint", target_ids))
        )
    )
    assert collect_sorted_rows(sample_df.filter("NOT kept"), "doc_id") == [
        (doc_id,) for doc_id, _ in noisy_rows
    ]


def test_target_sample_respects_max_documents(spark):
    labels = create_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(50)])
    assert sample_target_ids(labels, max_documents=7).count() == 7


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_empty_target_keeps_all_non_blank_texts(spark, texts):
    docs = documents(spark, texts)
    log_ratios = fit_log_ratios(
        docs, sample_target_ids(create_df(spark, LABELS_SCHEMA, []))
    )
    assert not np.any(log_ratios)
    actual = collect_sorted_rows(
        resample(with_importance_weights(docs, log_ratios)), "doc_id", "kept"
    )
    assert actual == [(doc_id, doc_id > 2) for doc_id in range(len(texts))]
