"""Tests for downweighting texts in large duplicate clusters."""

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import crowds
from tillhouse.llm.crowds import Crowds
from tillhouse.llm.words import Words


def compute_weights(spark, texts):
    clusters = Crowds.of(
        with_conflicting_columns(documents(spark, texts), "key", "count")
    )
    return clusters.weights(
        Words.of(pa.array([text or "" for text in texts], pa.string()))
    )


def test_downweights_duplicates_but_not_texts_sharing_one_line(spark):
    shared_line = generate_text(1, 12)
    distinct_texts = [
        f"{shared_line} {generate_text(seed, 300)}" for seed in range(100, 150)
    ]
    near_duplicates = [
        replace_random_words(generate_text(2, 300), seed, 4) for seed in range(500)
    ]
    weights = compute_weights(
        spark, [*distinct_texts, *near_duplicates, *[generate_text(3, 300)] * 200]
    )
    assert weights[:50].tolist() == [1] * 50
    assert 1 <= weights[50:550].sum() < 3
    assert weights[550:].sum() == pytest.approx(1)


def test_collects_only_keys_above_min_share(spark, monkeypatch):
    monkeypatch.setattr(crowds, "MIN_SHARE", 0.1)
    texts = [generate_text(seed // 2, 50) for seed in range(80)] + [
        generate_text(99, 50)
    ] * 20
    assert (
        Crowds.of(documents(spark, texts)).sizes.tolist() == [20] * crowds.KEYS_PER_TEXT
    )


@pytest.mark.parametrize(
    "texts",
    [[], EDGE_CASE_TEXTS, ["too short"] * 3],
    ids=["empty", "odd", "without windows"],
)
def test_unclustered_texts_have_unit_weight(spark, texts):
    assert compute_weights(spark, texts).tolist() == [1] * len(texts)
