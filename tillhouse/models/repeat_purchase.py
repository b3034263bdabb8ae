"""Repeat purchase prediction for each buyer."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from tillhouse.runtime import materialize

HORIZON_DAYS = 90
REGULARISATION = 0.001


def predict_repeat_purchases(
    purchases: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the ``probability`` of another purchase within the horizon and the actual outcome,
    ``bought_again``, for every customer who had made a purchase by ``cutoff``.

    A logistic regression is trained on features from one horizon earlier, whose labels are known
    by the cutoff. Unless both classes are present, every buyer gets the same probability.
    """
    horizon = timedelta(days=horizon_days)
    train_df = materialize(
        _build_buyer_features(purchases, cutoff - horizon, horizon), "lessons"
    )
    scoring_df = _build_buyer_features(purchases, cutoff, horizon)

    num_examples, num_positives = train_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if 0 < num_positives < num_examples:
        probability = _fit_probability_expr(train_df)
    else:
        probability = lit((num_positives + 1) / (num_examples + 2))
    return scoring_df.select(
        "id_client", probability.alias("probability"), "bought_again"
    )


def _build_buyer_features(
    purchases: DataFrame, as_of: date, horizon: timedelta
) -> DataFrame:
    """Build each buyer's ``history`` features up to ``as_of`` and label for the next horizon."""
    days_ago = datediff(lit(as_of), "date_achat")
    observed_days_ago = when(days_ago >= 0, days_ago)
    features = [
        F.min(observed_days_ago),
        F.max(observed_days_ago),
        count(observed_days_ago),
        count_if(observed_days_ago < 90),
        count_if(observed_days_ago < 365),
    ]
    return (
        purchases.filter(col("date_achat") <= as_of + horizon)
        .groupBy("id_client")
        .agg(
            array(*map(log1p, features)).alias("history"),
            bool_or(days_ago < 0).alias("bought_again"),
        )
        .filter(col("history")[0].isNotNull())
    )


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit the logistic regression and return it as a column expression over ``history``."""
    examples = train_df.select(
        array_to_vector("history").alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(examples)
    weights = model.coefficients.toArray().tolist()
    terms = (col("history")[index] * weight for index, weight in enumerate(weights))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
