"""Tests that the models outperform simple baselines on holdout purchases without data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests import small_shop
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import FEATURE_COLUMNS, segment_customers
from tillhouse.queries import models, snapshot
from tillhouse.schemas import CUSTOMERS, PURCHASES

CUSTOMER_CUTOFF = date(2024, 11, 30)
FORECAST_CUTOFF = date(2025, 1, 31)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, snapshots):
    return str(snapshots / request.param)


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def read_purchases(data_dir):
    return pd.read_parquet(f"{data_dir}/achats.parquet")


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_segments_have_lower_inertia_than_spending_quintiles(spark, data_dir):
    customers = to_pandas(models.customer_segments(spark, data_dir))
    customers = customers.sort_values(["ca_total", "id_client"])
    log_features = np.log1p(customers[list(FEATURE_COLUMNS)].to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_centroid_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[np.arange(len(points)), labels], squared_distances.min(
            axis=1
        )

    assert set(customers.segment) == {1, 2, 3, 4, 5}
    assert sorted(customers.id_client) == sorted(
        read_purchases(data_dir).id_client.unique()
    )
    assigned_dist, nearest_dist = compute_centroid_distances(
        customers.segment.to_numpy() - 1
    )
    assert (assigned_dist <= nearest_dist).mean() >= 0.95
    assert (
        assigned_dist.sum()
        < compute_centroid_distances(np.arange(len(points)) * 5 // len(points))[0].sum()
    )


def test_identical_customers_share_a_segment(spark):
    rows = [(key, key, date(2025, 4, 1), 5.0, "Pen", key) for key in range(20)]
    customers = segment_customers(
        create_df(spark, PURCHASES.silver_schema, rows), date(2025, 3, 15)
    )
    assert set(collect_sorted_rows(customers, "recence_jours", "segment")) == {(0, 1)}


def test_repeat_purchase_model_against_base_rate_and_recency_baselines(spark, data_dir):
    predictions = to_pandas(models.repeat_purchase_model(spark, data_dir))
    predictions = predictions.set_index("id_client").sort_index()
    purchases = read_purchases(data_dir)
    train_mask = purchases.date_achat <= CUSTOMER_CUTOFF
    last_purchase = (
        purchases[train_mask].groupby("id_client").date_achat.max().map(date.toordinal)
    )
    holdout_ids = purchases[
        ~train_mask & (purchases.date_achat <= date(2025, 2, 28))
    ].id_client

    labels = predictions.bought_again
    assert list(predictions.index) == list(last_purchase.index)
    assert list(labels) == list(last_purchase.index.isin(holdout_ids))
    assert predictions.probability.between(0, 1).all()
    assert ((predictions.probability - labels) ** 2).mean() < labels.var(ddof=0)
    assert (
        area_under_roc(predictions.probability, labels)
        > area_under_roc(last_purchase, labels) - 0.02
    )


def test_probability_defaults_to_half_without_training_examples(spark):
    purchases = create_df(spark, PURCHASES.silver_schema, small_shop.SILVER_PURCHASES)
    predictions = predict_repeat_purchases(purchases, date(2025, 1, 5))
    assert collect_sorted_rows(predictions) == [(1, 0.5, True), (2, 0.5, False)]


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    forecast = to_pandas(models.revenue_forecast(spark, data_dir))
    sales = read_purchases(data_dir).merge(
        pd.read_parquet(f"{data_dir}/clientele.parquet")
    )
    daily_revenue = sales.groupby(["pays", "date_achat"]).montant.sum()

    def same_weekday_of_last_week(day):
        return FORECAST_CUTOFF - timedelta(days=(FORECAST_CUTOFF - day).days % 7)

    actual = np.array(
        [daily_revenue.get(key, 0) for key in zip(forecast.pays, forecast.date)]
    )
    baseline = [
        daily_revenue.get(key, 0)
        for key in zip(forecast.pays, forecast.date.map(same_weekday_of_last_week))
    ]
    assert (
        len(forecast) == 28 * sales[sales.date_achat <= FORECAST_CUTOFF].pays.nunique()
    )
    assert np.allclose(forecast.ca_reel, actual)
    assert (forecast.ca_prevu >= 0).all()
    assert ((forecast.ca_prevu - actual) ** 2).sum() < 0.8 * (
        (baseline - actual) ** 2
    ).sum()


def test_forecast_reproduces_constant_weekly_seasonality(spark):
    days = [FORECAST_CUTOFF + timedelta(days=offset) for offset in range(-419, 29)]
    rows = [
        (key, 1, day, 10.0 * day.weekday(), "Pen", key) for key, day in enumerate(days)
    ]
    customers = create_df(spark, CUSTOMERS.silver_schema, small_shop.SILVER_CUSTOMERS)
    forecast = forecast_revenue(
        create_df(spark, PURCHASES.silver_schema, rows), customers, FORECAST_CUTOFF
    )
    assert_same_rows(
        collect_sorted_rows(forecast, "date", "ca_prevu"),
        collect_sorted_rows(forecast, "date", "ca_reel"),
    )


def assert_valid_recommendations(recommendations, train_purchases):
    """Assert each customer gets five unpurchased products (all if fewer), by descending score."""
    purchased = train_purchases.groupby("id_client").produit.agg(set)
    catalog = set(train_purchases.produit)
    by_customer = recommendations.sort_values("rang").groupby("id_client").agg(list)
    assert set(by_customer.index) == {
        customer_id
        for customer_id, products in purchased.items()
        if products != catalog
    }
    for customer_id, ranks, products, scores in by_customer.itertuples():
        candidates = catalog - purchased[customer_id]
        assert ranks == list(range(1, min(5, len(candidates)) + 1))
        assert len(set(products) & candidates) == len(products)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return purchased


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    recommendations = to_pandas(models.product_recommendations(spark, data_dir))
    purchases = read_purchases(data_dir).dropna(subset="produit")
    train_mask = purchases.date_achat <= CUSTOMER_CUTOFF
    purchased = assert_valid_recommendations(recommendations, purchases[train_mask])

    customer_counts = purchases[train_mask].groupby("produit").id_client.nunique()
    best_sellers = sorted(
        customer_counts.index, key=lambda product: (-customer_counts[product], product)
    )
    baseline = {
        (customer_id, product)
        for customer_id, products in purchased.items()
        for product in [
            p for p in best_sellers[: len(products) + 5] if p not in products
        ][:5]
    }
    holdout_pairs = set(
        zip(purchases[~train_mask].id_client, purchases[~train_mask].produit)
    )
    hits = holdout_pairs & set(zip(recommendations.id_client, recommendations.produit))
    assert len(hits) > 1.2 * len(holdout_pairs & baseline)


def test_recommends_remaining_products_when_most_are_already_purchased(
    spark, as_if_large
):
    rows = [
        (
            100 * customer_id + product,
            customer_id,
            date(2024, 1, 1),
            1.0,
            f"p{product}",
            0,
        )
        for customer_id in range(1, 41)
        for product in range(customer_id)
    ]
    purchases = create_df(spark, PURCHASES.silver_schema, rows)
    assert_valid_recommendations(
        to_pandas(recommend_products(purchases, CUSTOMER_CUTOFF)), to_pandas(purchases)
    )


def test_purchases_after_cutoff_do_not_leak_into_predictions(spark, awkward_dir):
    purchases, customers = snapshot.read_silver_tables(spark, awkward_dir)
    predict_fns = [
        lambda df: predict_repeat_purchases(df, CUSTOMER_CUTOFF).drop("bought_again"),
        lambda df: forecast_revenue(df, customers, CUSTOMER_CUTOFF).drop("ca_reel"),
        lambda df: recommend_products(df, CUSTOMER_CUTOFF),
    ]
    train_purchases = purchases.where(col("date_achat") <= CUSTOMER_CUTOFF)
    for predict in predict_fns:
        assert_same_rows(
            predict(purchases).collect(), predict(train_purchases).collect()
        )


@pytest.mark.parametrize(
    "model",
    [
        models.customer_segments,
        models.repeat_purchase_model,
        models.revenue_forecast,
        models.product_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).isEmpty()
