"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, lit, log1p

from tillhouse.operators.customers import build_buyer_profiles
from tillhouse.runtime import materialize

FEATURE_COLUMNS = ("recence_jours", "nb_achats", "ca_total")
MAX_ITERATIONS = 100
# Training stops once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01


def segment_customers(
    purchases: DataFrame, as_of: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's profile with a 1-based ``segment`` assigned by k-means.

    All three features are heavily skewed, so they are log-transformed and standardized.
    Otherwise the walk-in account would form a segment of its own.
    """
    recency = greatest("recence_jours", lit(0))
    profiles = materialize(
        build_buyer_profiles(purchases, as_of).withColumn("recence_jours", recency),
        "profiles",
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(1))

    log_df = profiles.withColumn(
        "logs", array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled_df = scaler.fit(log_df).transform(log_df)
    model = KMeans(
        k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(scaled_df)
    segment = (col("prediction") + 1).alias("segment")
    return model.transform(scaled_df).select(*profiles.columns, segment)
