"""Tests for the synthetic data generator."""

from datetime import date, timedelta

import pytest

from tests.support import collect_sorted_rows
from tillhouse.queries import snapshot
from tillhouse.sources import synthetic

TODAY = date(2025, 3, 15)


def test_customers_have_unique_keys_and_valid_attributes(spark):
    customers = synthetic.synthetic_customers(
        synthetic.generate_customer_keys(spark, 2000), TODAY
    ).collect()
    assert sorted(row.id_client for row in customers) == list(range(1, 2001))
    assert len({row.email for row in customers}) == 2000
    assert {row.pays for row in customers} == set(synthetic.COUNTRIES)
    assert all(
        30 <= (TODAY - row.date_inscription).days <= 3 * 365 for row in customers
    )


def test_purchases_are_numbered_in_customer_order_and_priced_by_product(spark):
    keys = synthetic.generate_customer_keys(spark, 4000)
    purchases = synthetic.synthetic_purchases(keys, TODAY).orderBy("id_achat").collect()
    assert [row.id_achat for row in purchases] == list(range(1, len(purchases) + 1))
    customer_ids = [row.id_client for row in purchases]
    assert customer_ids == sorted(customer_ids) and len(set(customer_ids)) == 4000
    # Expected value of max(1, int(Normal(5, 2.5))).
    assert len(purchases) / 4000 == pytest.approx(4.59, abs=0.12)
    assert {row.produit for row in purchases} == set(synthetic.PRICE_RANGES)
    for row in purchases:
        min_price, max_price = synthetic.PRICE_RANGES[row.produit]
        assert min_price <= row.montant <= max_price and row.montant == round(
            row.montant, 2
        )
        assert TODAY - timedelta(days=3 * 365) <= row.date_achat <= TODAY


def test_output_depends_on_the_seed_but_not_on_partitioning(spark, as_if_large):
    keys = synthetic.generate_customer_keys(spark, 300)
    purchases = collect_sorted_rows(
        synthetic.synthetic_purchases(keys.coalesce(1), TODAY)
    )
    assert (
        collect_sorted_rows(synthetic.synthetic_purchases(keys.repartition(7), TODAY))
        == purchases
    )
    assert (
        collect_sorted_rows(synthetic.synthetic_purchases(keys, TODAY, seed=1))
        != purchases
    )


@pytest.mark.parametrize(
    "make_up", [synthetic.synthetic_customers, synthetic.synthetic_purchases]
)
def test_generates_data_for_every_input_key(spark, awkward_dir, make_up):
    customers = snapshot.customers(spark, awkward_dir)
    keys = make_up(customers, TODAY).select("id_client").distinct()
    assert collect_sorted_rows(keys) == collect_sorted_rows(customers, "id_client")
