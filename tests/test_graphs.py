"""Tests for connected components and product pairs on inputs that break naive implementations."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.support import assert_same_rows, create_df
from tillhouse.operators import components
from tillhouse.operators.baskets import find_product_pairs


def reference_component_roots(edges):
    groups = {}
    for src, dst in edges:
        merged = groups.get(src, {src}) | groups.get(dst, {dst})
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items() if node != min(group)}


def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    step_calls = []
    original_step = components._move_towards_roots
    monkeypatch.setattr(
        components,
        "_move_towards_roots",
        lambda df: step_calls.append(1) or original_step(df),
    )
    edges = list(pairwise(random.Random(1).sample(range(-500, 500), 500)))
    result_df = components.connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert dict(result_df.collect()) == reference_component_roots(edges)
    assert len(step_calls) <= math.log2(500) + 3


def test_components_handle_hubs_self_loops_and_duplicate_edges(spark, as_if_large):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(100)] * 2 + [
        (400, 400)
    ]
    edges += [(9000, leaf) for leaf in range(1000, 4000)]
    result_df = components.connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert dict(result_df.collect()) == reference_component_roots(edges)


@pytest.mark.parametrize("min_buyers", [1, 5])
def test_product_pairs_are_exact_when_large_basket_count_exceeds_limit(
    spark, min_buyers
):
    rng = random.Random(3)
    products = [f"p{i}" for i in range(30)]
    basket_sizes = [30] * 3 + [24] * 4 + [rng.randint(1, 5) for _ in range(60)]
    baskets = [sorted(rng.sample(products, size)) for size in basket_sizes]
    purchases = [
        (buyer, product) for buyer, basket in enumerate(baskets) for product in basket
    ]
    purchases_df = create_df(
        spark, "id_client bigint, produit string", purchases * 2 + [(999, None)]
    )

    buyer_counts = Counter(product for _, product in purchases)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    assert_same_rows(
        find_product_pairs(purchases_df, min_buyers, tile_size=4).collect(),
        [
            (
                a,
                b,
                count,
                buyer_counts[a],
                buyer_counts[b],
                count * len(baskets) / (buyer_counts[a] * buyer_counts[b]),
            )
            for (a, b), count in pair_counts.items()
            if count >= min_buyers
        ],
    )
