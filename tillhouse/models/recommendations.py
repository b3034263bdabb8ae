"""Product recommendations for each buyer, based on what similar buyers have purchased.

Buyers are clustered with a mixture of multinomials. Each cluster is seeded with the buyers of one
best-seller. A refinement step estimates every product's probability in every cluster, then
reassigns each buyer to the cluster that maximizes the likelihood of their products. Each buyer is
recommended the most probable products in their cluster that they have not purchased yet.

Every step is a join or an aggregation over one row per buyer and product. No product pairs or
buyer pairs are generated, and every product is a candidate for every buyer.
"""

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    getbit,
    lit,
    ln,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillhouse.operators.baskets import get_customer_products
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import with_running_sums, top_per_group
from tillhouse.runtime import materialize

NUM_CLUSTERS = 24
# Aggregated as an extra cluster that contains every buyer.
GLOBAL_CLUSTER_ID = -1
# Pseudo-counts added to each cluster, distributed by overall product popularity.
SMOOTHING = 200
# The number of consecutive product ranks covered by one bitmask.
BITMASK_WIDTH = 32


def recommend_products(
    purchases: DataFrame, cutoff: date, count: int = 5, refinements: int = 1
) -> DataFrame:
    """Recommend ``count`` products each buyer had not bought by ``cutoff``, or all if fewer remain.

    ``score`` is the product's probability in the buyer's cluster and is non-increasing in ``rang``.
    """
    if refinements < 1:
        raise ValueError("Buyers only get a group of their own in the first refinement")
    customer_products = get_customer_products(
        purchases.filter(col("date_achat") <= cutoff)
    )
    buyers = _seed_clusters(customer_products)
    for _ in range(refinements):
        buyers = _reassign_clusters(
            customer_products, _compute_product_probabilities(customer_products, buyers)
        )

    rankings = with_running_sums(
        _compute_product_probabilities(customer_products, buyers).select(
            "produit", posexplode("probabilities").alias("taste", "score")
        ),
        {"place": lit(1)},
        [desc("score"), "produit"],
        within=["taste"],
    )
    rankings = materialize(rankings.drop("place_overall"), "menus")
    buyers = buyers.select("id_client", get("tastes", 0).alias("taste"), "nb_held")
    top_ranks = materialize(
        _top_unpurchased_ranks(customer_products, buyers, rankings, count), "offers"
    )
    recommendations = lookup(
        top_ranks, rankings, ["taste", "place"], spread_by="id_client", how="inner"
    )
    return recommendations.select(
        "id_client", col("rang").cast("int"), "produit", "score"
    )


def _seed_clusters(customer_products: DataFrame) -> DataFrame:
    """Seed a cluster per best-seller and return its buyers, with their cluster ids as ``tastes``."""
    best_sellers = (
        customer_products.groupBy("produit")
        .count()
        .orderBy(desc("count"), "produit")
        .take(NUM_CLUSTERS)
    )
    seed_products = lit([row.produit for row in best_sellers]).cast("array<string>")
    cluster_id = array_position(seed_products, col("produit")).cast("int") - 1
    seeds = (
        customer_products.filter(cluster_id >= 0)
        .groupBy("id_client")
        .agg(collect_list(cluster_id).alias("tastes"))
    )
    return materialize(seeds, "tastes")


def _compute_product_probabilities(
    customer_products: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Compute each product's smoothed probability per cluster, as a ``probabilities`` array."""
    cluster_ids = array_append(coalesce("tastes", array()), GLOBAL_CLUSTER_ID)
    counts = materialize(
        lookup(
            customer_products,
            buyers.select("id_client", "tastes"),
            "id_client",
            spread_by="produit",
        )
        .select("produit", explode(cluster_ids).alias("taste"))
        .groupBy("produit", "taste")
        .count(),
        "product-counts",
    )
    totals = Counter(dict(counts.groupBy("taste").sum("count").collect()))
    buyer_counts = col("holders")
    pseudo_count = (
        SMOOTHING * buyer_counts[GLOBAL_CLUSTER_ID] / totals[GLOBAL_CLUSTER_ID]
    )

    def smoothed_probability(total: Column, cluster_id: Column) -> Column:
        return (zeroifnull(buyer_counts[cluster_id]) + pseudo_count) / (
            total + SMOOTHING
        )

    cluster_totals = lit([totals[cluster_id] for cluster_id in range(NUM_CLUSTERS)])
    return (
        counts.groupBy("produit")
        .agg(map_from_entries(collect_list(struct("taste", "count"))).alias("holders"))
        .select(
            "produit",
            transform(cluster_totals, smoothed_probability).alias("probabilities"),
        )
    )


def _reassign_clusters(customer_products: DataFrame, products: DataFrame) -> DataFrame:
    """Return each buyer's single most likely cluster as ``tastes``, with their product count."""
    log_probs = products.select("produit", transform("probabilities", ln).alias("logs"))
    log_likelihoods = array(*(F.sum(col("logs")[i]) for i in range(NUM_CLUSTERS)))
    best_cluster = (
        array_position("likelihoods", array_max("likelihoods")).cast("int") - 1
    )
    return materialize(
        lookup(customer_products, log_probs, "produit", spread_by="id_client")
        .groupBy("id_client")
        .agg(log_likelihoods.alias("likelihoods"), F.count("*").alias("nb_held"))
        .select("id_client", array(best_cluster).alias("tastes"), "nb_held"),
        "tastes",
    )


def _top_unpurchased_ranks(
    customer_products: DataFrame, buyers: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return the ranks of each buyer's top ``count`` unpurchased products in their cluster.

    Purchased ranks are recorded in one bitmask per page of the ranking. Every result is at most
    ``count`` ranks after the top or after a purchased rank, so only those pages are scanned. The
    result is exact, and a buyer's products are never collected into a list.
    """
    rank = col("place")
    clustered = materialize(
        lookup(customer_products, buyers, "id_client", spread_by="produit"), "holdings"
    )
    purchased_ranks = (
        lookup(
            clustered,
            rankings,
            ["taste", "produit"],
            spread_by="id_client",
            how="inner",
        )
        .filter(rank < col("nb_held") + count)
        .select("id_client", "taste", "place")
        .union(buyers.select("id_client", "taste", lit(0)))
    )
    rank_page = floor(rank / BITMASK_WIDTH)
    last_page = floor((rank + count) / BITMASK_WIDTH)
    rank_bit = when(
        col("page") == rank_page, F.pow(2, rank % BITMASK_WIDTH).cast("bigint")
    ).otherwise(0)
    unset_bits = F.filter(
        lit(list(range(BITMASK_WIDTH))), lambda bit: getbit("marks", bit) == 0
    )
    unpurchased_ranks = (
        purchased_ranks.withColumn("page", explode(sequence(rank_page, last_page)))
        .groupBy("id_client", "taste", "page")
        .agg(bit_or(rank_bit).alias("marks"))
        .withColumn("line", explode(F.slice(unset_bits, 1, count)))
        .select(
            "id_client",
            "taste",
            (col("page") * BITMASK_WIDTH + col("line")).alias("place"),
        )
    )
    return top_per_group(unpurchased_ranks, ["id_client"], ["place"], count)
