"""Market basket analysis: products purchased by the same customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import with_row_number
from tillhouse.runtime import materialize

# Products per side of one tile of the co-purchase matrix.
TILE_SIZE = 256
# The maximum number of accounts counted by bitmask; each uses one bit of a bigint.
MASK_BITS = 63


def get_customer_products(purchases: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``id_client`` and non-null ``produit``, materialized for reuse.

    Each buyer's rows are co-located, so later per-buyer aggregations happen mostly map-side.
    Rebalancing still splits a buyer with too many rows for one task.
    """
    customer_products = (
        purchases.filter(col("produit").isNotNull())
        .select("id_client", "produit")
        .distinct()
    )
    return materialize(customer_products.hint("rebalance", "id_client"), "holdings")


def find_product_pairs(
    purchases: DataFrame, min_buyers: int = 5, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the product pairs bought by at least ``min_buyers`` customers, with their ``lift``:
    the observed count divided by the count expected under independence. All counts are exact.

    A walk-in account has bought nearly everything, so generating all its pairs is infeasible.
    Three optimizations limit the work without dropping any pair:

    * Products with too few buyers cannot be in a pair and are pruned, which removes one-off names.
    * The ``min_buyers - 1`` largest accounts cannot reach the threshold alone, so every pair also
      appears in another basket. Those accounts are never expanded: each product has a bitmask of
      which of them bought it, and a pair's count is completed by intersecting the two masks.
    * The remaining baskets are expanded into pairs one bounded tile of the matrix at a time.
    """
    customer_products = get_customer_products(purchases)
    basket_sizes = customer_products.groupBy("id_client").count()
    largest_accounts = basket_sizes.orderBy(desc("count")).take(
        min(min_buyers - 1, MASK_BITS)
    )
    account_bit = coalesce(
        *(
            when(col("id_client") == account.id_client, 1 << bit)
            for bit, account in enumerate(largest_accounts)
        ),
        lit(0),
    )
    frequent_products = with_row_number(
        customer_products.groupBy("produit")
        .agg(count("*").alias("nb_clients"), bit_or(account_bit).alias("mask"))
        .filter(col("nb_clients") >= min_buyers),
        [desc("nb_clients"), "produit"],
        "code",
    )
    encoded_df = lookup(
        customer_products.filter(account_bit == 0),
        frequent_products.select("produit", "code"),
        "produit",
        spread_by="id_client",
        how="inner",
    )

    product = struct("produit", "nb_clients", "mask")
    a = least("one", "other")
    b = greatest("one", "other")
    pair_count = col("count") + bit_count(a["mask"].bitwiseAND(b["mask"]))
    total_buyers = basket_sizes.agg(count("*")).scalar()
    lift_denominator = a["nb_clients"].cast("double") * b["nb_clients"]
    return (
        _count_cooccurrences(encoded_df, tile_size)
        .join(
            frequent_products.select(col("code").alias("low"), product.alias("one")),
            "low",
        )
        .join(
            frequent_products.select(col("code").alias("high"), product.alias("other")),
            "high",
        )
        .filter(pair_count >= min_buyers)
        .select(
            a["produit"].alias("produit_a"),
            b["produit"].alias("produit_b"),
            pair_count.alias("nb_clients"),
            a["nb_clients"].alias("nb_clients_a"),
            b["nb_clients"].alias("nb_clients_b"),
            (pair_count.cast("double") * total_buyers / lift_denominator).alias("lift"),
        )
    )


def build_basket_tiles(encoded_df: DataFrame, tile_size: int) -> DataFrame:
    """Split each customer's product codes into upper-triangular tiles of ``lows`` and ``highs``.

    Codes are ordered by popularity, so most baskets fit in one block. The blocks of a wide basket
    are repartitioned before pairing, so its rows of tiles are built by separate tasks.
    """
    blocks = encoded_df.groupBy(
        "id_client", floor(col("code") / tile_size).alias("block")
    ).agg(collect_list("code").alias("codes"))
    block_rank = row_number().over(Window.partitionBy("id_client").orderBy("block"))
    blocks = materialize(
        blocks.select("id_client", block_rank.alias("nth"), "codes"), "baskets"
    )
    col_blocks = (
        blocks.filter(col("nth") > 1)
        .repartition("id_client", "nth")
        .select("id_client", explode(sequence(lit(1), col("nth") - 1)), "codes")
    )
    join_keys = ["id_client", "row"]
    row_blocks = blocks.toDF(*join_keys, "lows").hint("merge")
    off_diagonal = row_blocks.join(
        col_blocks.toDF(*join_keys, "highs"), join_keys
    ).select("lows", "highs")
    return off_diagonal.union(blocks.select("codes", "codes"))


def _count_cooccurrences(encoded_df: DataFrame, tile_size: int) -> DataFrame:
    """Return the ``count`` of customers who bought both product codes ``low`` and ``high``.

    This is a block multiplication of the sparse customer-product matrix with its transpose. Each
    task partially aggregates its tiles before the shuffle.
    """
    return (
        build_basket_tiles(encoded_df, tile_size)
        .select(explode("lows").alias("low"), "highs")
        .select("low", explode("highs").alias("high"))
        .filter(col("low") < col("high"))
        .groupBy("low", "high")
        .count()
    )
