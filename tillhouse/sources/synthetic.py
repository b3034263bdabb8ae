"""Generate synthetic customers and purchases at any scale for demos and load tests.

Random values are derived from a hash of the seed, row key and field name, so the output is
deterministic regardless of partitioning or task retries.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    cos,
    date_sub,
    explode,
    floor,
    get,
    greatest,
    initcap,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from tillhouse.operators.ordering import with_running_sums
from tillhouse.schemas import CUSTOMERS, PURCHASES
from tillhouse.sources.formats import write_table

# The sample shop's markets, spelt as its reports expect them.
COUNTRIES = (
    "France",
    "Germany",
    "Spain",
    "Italy",
    "Belgium",
    "Netherland",
    "Switzerland",
    "UK",
    "Canada",
)
# The sample shop's catalogue, with each product's minimum and maximum price in euros.
PRICE_RANGES = {
    "Laptop": (800, 2500),
    "Phone": (200, 1200),
    "Tablet": (150, 800),
    "Headphones": (50, 400),
    "Monitor": (100, 800),
    "Keyboard": (30, 200),
    "Mouse": (10, 150),
    "Webcam": (40, 300),
    "Speaker": (50, 500),
    "Charger": (15, 100),
}
SYLLABLES = (
    "ba",
    "cel",
    "da",
    "fen",
    "gri",
    "jo",
    "ka",
    "lu",
    "mir",
    "nel",
    "or",
    "sa",
    "tre",
)
HISTORY_DAYS = 3 * 365
MIN_SIGNUP_AGE_DAYS = 30
DEFAULT_CUSTOMER_COUNT = 1500
DEFAULT_MEAN_PURCHASES = 5
DEFAULT_SEED = 42


def generate_customer_keys(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``id_client`` values from 1 to ``count``."""
    return spark.range(1, count + 1).toDF("id_client")


def write_sample_data(
    spark: SparkSession,
    folder: str,
    today: date,
    customer_count: int = DEFAULT_CUSTOMER_COUNT,
    mean_purchases: float = DEFAULT_MEAN_PURCHASES,
    seed: int = DEFAULT_SEED,
) -> None:
    """Write ``clients.csv`` and ``achats.csv`` to ``folder``. Neither may already exist."""
    keys = generate_customer_keys(spark, customer_count)
    purchases_df = synthetic_purchases(keys, today, mean_purchases, seed)
    write_table(
        synthetic_customers(keys, today, seed), f"{folder}/{CUSTOMERS.file_suffix}"
    )
    write_table(purchases_df, f"{folder}/{PURCHASES.file_suffix}")


def synthetic_customers(
    keys: DataFrame, today: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one customer per ``id_client``, with a signup date one month to three years ago."""

    def uniform(field: str) -> Column:
        return _hash_uniform(seed, field, "id_client")

    def random_name(field: str, length: int) -> Column:
        return concat(
            *(
                _random_choice(SYLLABLES, uniform(f"{field}{index}"))
                for index in range(length)
            )
        )

    first_name = random_name("first", 2)
    last_name = random_name("last", 3)
    email = concat(first_name, lit("."), last_name, "id_client", lit("@example.com"))
    return keys.select(
        "id_client",
        initcap(concat_ws(" ", first_name, last_name)).alias("nom"),
        email.alias("email"),
        _random_past_date(today, MIN_SIGNUP_AGE_DAYS, uniform("signup")).alias(
            "date_inscription"
        ),
        _random_choice(COUNTRIES, uniform("country")).alias("pays"),
    )


def synthetic_purchases(
    keys: DataFrame,
    today: date,
    mean_purchases: float = DEFAULT_MEAN_PURCHASES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate the last three years of purchases per ``id_client``, with IDs from 1 in key order.

    Each customer's purchase count is sampled from a normal distribution with mean
    ``mean_purchases`` and a standard deviation of half that, rounded down, with a minimum of one.
    """

    def uniform(field: str) -> Column:
        return _hash_uniform(seed, field, "id_client", "nth")

    # Box-Muller transform: derive a standard normal sample from two uniform samples.
    radius = sqrt(-2 * log(1 - _hash_uniform(seed, "radius", "id_client")))
    normal_sample = radius * cos(math.tau * _hash_uniform(seed, "angle", "id_client"))
    purchase_count = greatest(floor(mean_purchases * (1 + normal_sample / 2)), lit(1))
    counts_df = with_running_sums(
        keys.select("id_client", purchase_count.alias("quota")),
        {"last_id": col("quota")},
        ["id_client"],
    )

    min_price, max_price = (
        _random_choice(prices, uniform("product"))
        for prices in zip(*PRICE_RANGES.values())
    )
    return counts_df.withColumn("nth", explode(sequence(lit(1), "quota"))).select(
        (col("last_id") - col("quota") + col("nth")).alias("id_achat"),
        "id_client",
        _random_past_date(today, 0, uniform("day")).alias("date_achat"),
        F.round(min_price + (max_price - min_price) * uniform("price"), 2).alias(
            "montant"
        ),
        _random_choice(tuple(PRICE_RANGES), uniform("product")).alias("produit"),
    )


def _hash_uniform(seed: int, field: str, *keys: str) -> Column:
    """Return a deterministic uniform sample in [0, 1) from the top 53 bits of a hash."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(field), *keys), 11) / float(
        1 << 53
    )


def _random_choice(options: Sequence[str | int], uniform_sample: Column) -> Column:
    return get(lit(list(options)), (uniform_sample * len(options)).cast("int"))


def _random_past_date(today: date, min_age_days: int, uniform_sample: Column) -> Column:
    age_days = min_age_days + (uniform_sample * (HISTORY_DAYS - min_age_days + 1)).cast(
        "int"
    )
    return date_sub(lit(today), age_days)
