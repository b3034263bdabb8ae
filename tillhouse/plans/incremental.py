"""Incremental load: merge a new delivery into existing tables without a full rebuild.

Silver is always updated last, so retrying a run that was interrupted earlier detects the same new
purchases and changed customers. All preceding steps are idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, when, zeroifnull

from tillhouse.functions.periods import DAY, Grain
from tillhouse.operators import deliveries, star
from tillhouse.operators.cleaning import with_extra_columns, with_iso_dates
from tillhouse.operators.columns import column
from tillhouse.operators.joins import (
    HotKeys,
    detect_hot_keys,
    lookup,
    salt_join_inputs,
    get_shuffle_partitions,
)
from tillhouse.plans.bronze import run_bronze
from tillhouse.plans.gold import ROLLUPS, make_subtotals_provider, make_summary_builders
from tillhouse.plans.publish import PublishingError, run_publish
from tillhouse.plans.silver import read_silver
from tillhouse.runtime import (
    run_parallel_by_name,
    run_in_parallel,
    materialize,
    utc_now,
    create_scratch_dir,
)
from tillhouse.schemas import (
    CUSTOMERS,
    GOLD_SCHEMAS,
    LINEAGE_COLUMNS,
    PURCHASES,
    SOURCE_ORDER,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.layer import Layer

_CUSTOMER_DEPENDENT_TABLES = ("fact_achats", "dim_clients", "ca_par_pays")


@dataclass(frozen=True)
class Changes:
    """Change set for a delivery: new ``purchases`` and all ``customers`` with their ``_action``.

    ``hot_buyers`` holds the hot customer keys across existing and new purchases, if known.
    """

    purchases: DataFrame
    customers: DataFrame
    hot_buyers: HotKeys | None = None

    @property
    def changed_customers(self) -> DataFrame:
        return self.customers.filter(col("_action") != "unchanged").select("id_client")


def apply_delivery(
    delivery_dir: str,
    lake: Lake,
    as_of: datetime | None = None,
    date_formats: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Ingest a directory of newly delivered CSV files and load them with ``run_increment``.

    :return: the row ``count`` per ``dataset`` and ``outcome``.
    """
    spark = lake.silver.spark
    bronze_dfs = run_bronze(
        delivery_dir, Layer(spark, create_scratch_dir(spark, "delivery")), multiline
    )
    raw_dfs = (
        with_iso_dates(bronze_dfs[d.bronze_table], d, date_formats)
        for d in (PURCHASES, CUSTOMERS)
    )
    stored_count = read_silver(lake.silver, PURCHASES).count()
    changes = run_increment(*raw_dfs, lake, as_of or utc_now())
    count_map = create_map(
        lit("stored"), lit(stored_count), lit("inserted"), F.count("*")
    )
    purchase_counts = changes.purchases.select(lit(PURCHASES.name), explode(count_map))
    customer_counts = changes.customers.groupBy(lit(CUSTOMERS.name), "_action").count()
    return purchase_counts.union(customer_counts).toDF("dataset", "outcome", "count")


def run_increment(
    raw_purchases: DataFrame, raw_customers: DataFrame, lake: Lake, as_of: datetime
) -> Changes:
    """Incrementally load bronze deliveries into silver, gold and the serving store.

    The result matches a full rebuild from the updated silver tables. Tables that the deliveries
    cannot affect are neither written nor published.
    """
    spark, silver = lake.silver.spark, lake.silver
    stored_purchases, stored_customers = (
        silver.read_for_change(d.silver_table, d.silver_schema)
        for d in (PURCHASES, CUSTOMERS)
    )
    detection_tasks = [
        partial(find_new_purchases, stored_purchases, raw_purchases, as_of),
        lambda: materialize(
            _merge_customer_delivery(stored_customers, raw_customers, as_of),
            "customers",
        ),
    ]
    changes = Changes(*run_in_parallel(spark, detection_tasks))
    has_new_purchases = not changes.purchases.isEmpty()
    has_customer_changes = not changes.changed_customers.isEmpty()
    affected_tables = [
        name
        for name in GOLD_SCHEMAS
        if (has_new_purchases and name != "dim_clients")
        or (has_customer_changes and name in _CUSTOMER_DEPENDENT_TABLES)
    ]
    if affected_tables:
        changes = _update_gold(lake.gold, affected_tables, stored_purchases, changes)
    failure = (
        run_publish(lake.gold, lake.store, affected_tables)
        .filter(col("status") != "ok")
        .first()
    )
    if failure:
        raise PublishingError(
            f"Could not publish {failure.table_name}: {failure.error}"
        )
    if has_customer_changes:
        silver.write(CUSTOMERS.silver_table, changes.customers.drop("_action"))
    if has_new_purchases:
        silver.append(PURCHASES.silver_table, changes.purchases)
    return changes


def with_fact_actions(facts: DataFrame, changes: Changes) -> DataFrame:
    """Label each fact as ``inserted``, ``restated`` (its customer changed) or ``unchanged``.

    The wide facts are shuffled once, by customer, so that repeated column values compress well.
    A marker row per new purchase lands in the same partition as its fact, which avoids a second
    shuffle by purchase key.
    """
    columns = GOLD_SCHEMAS["fact_achats"].names
    markers = changes.purchases.select(
        "id_achat", "id_client", lit(True).alias("_marker")
    )
    restated_flags = changes.changed_customers.withColumn("_restated", lit(True))
    combined_df = facts.select(*columns).unionByName(markers, allowMissingColumns=True)
    combined_df, restated_flags, join_keys = salt_join_inputs(
        combined_df,
        restated_flags,
        "id_client",
        spread_by="id_achat",
        hot=changes.hot_buyers,
    )
    action = when(col("_inserted"), "inserted").when(col("_restated"), "restated")
    return (
        combined_df.repartition(*join_keys)
        .withColumn(
            "_inserted",
            F.max("_marker").over(Window.partitionBy(*join_keys, "id_achat")),
        )
        .filter(col("_marker").isNull())
        .join(restated_flags, join_keys, "left")
        .select(*columns, action.otherwise("unchanged").alias("action"))
    )


def merge_purchases(
    delivery: DataFrame, silver: Layer, as_of: datetime, gold: Layer | None = None
) -> DataFrame:
    """Insert the purchases from a bronze delivery whose keys are not yet in silver.

    Stored purchases are immutable, so the merge is append-only. If ``gold`` is given, its daily
    rollup is updated too.

    :return: the merged table, with ``origine`` set to ``stored`` or ``inserted``.
    """
    stored = silver.read_for_change(PURCHASES.silver_table, PURCHASES.silver_schema)
    new_purchases = find_new_purchases(stored, delivery, as_of)
    if gold:
        update_rollup(gold, stored, new_purchases)
    silver.append(PURCHASES.silver_table, new_purchases)
    is_new = col(SOURCE_ORDER) >= new_purchases.agg(F.min(SOURCE_ORDER)).scalar()
    origin = when(is_new, "inserted").otherwise("stored")
    return read_silver(silver, PURCHASES).withColumn("origine", origin)


def find_new_purchases(
    stored: DataFrame, delivery: DataFrame, as_of: datetime
) -> DataFrame:
    """Materialize the delivery's new purchases, with extra columns, before any table is modified.

    Their source order is offset to follow all stored purchases, which keeps product keys stable.
    """
    new_purchases = deliveries.get_new_purchases(
        stored, with_extra_columns(delivery, PURCHASES), as_of
    )
    max_stored_order = stored.agg(F.max(SOURCE_ORDER)).scalar()
    min_delivery_order = delivery.agg(F.min(SOURCE_ORDER)).scalar()
    order = col(SOURCE_ORDER) + zeroifnull(max_stored_order + 1 - min_delivery_order)
    untracked_cols = [name for name in LINEAGE_COLUMNS if name not in stored.columns]
    return materialize(
        new_purchases.withColumn(SOURCE_ORDER, order).drop(*untracked_cols),
        "new-purchases",
    )


def update_rollup(
    gold: Layer,
    stored: DataFrame,
    new: DataFrame,
    grain: Grain = DAY,
    new_days: DataFrame | None = None,
) -> DataFrame:
    """Recompute the rollup periods affected by adding ``new`` purchases to the ``stored`` ones.

    :param new_days: all ``date_achat`` values in ``new``, if already computed.
    :return: the full rollup, with ``refreshed`` flagging the recomputed periods.
    """
    name = f"agg_{grain.name}"
    refresh = partial(
        deliveries.refreshed_rollup,
        stored=stored,
        new=new,
        grain=grain,
        new_days=new_days,
    )
    return gold.update(name, GOLD_SCHEMAS[name], refresh, notes=["refreshed"])


def upsert_customers(
    delivery: DataFrame, layer: Layer, name: str, as_of: datetime
) -> DataFrame:
    """Upsert a delivery into a stored customer table. Customers are never deleted.

    :return: the full table, with the ``action`` taken for each customer.
    """
    upsert = partial(_merge_customer_delivery, delivery=delivery, as_of=as_of)
    upserted_df = layer.update(name, CUSTOMERS.silver_schema, upsert, notes=["_action"])
    return upserted_df.withColumn("action", col("_action")).drop("_action")


def _merge_customer_delivery(
    customers: DataFrame, delivery: DataFrame, as_of: datetime
) -> DataFrame:
    versions = deliveries.get_latest_customer_versions(
        with_extra_columns(delivery, CUSTOMERS), as_of
    )
    return deliveries.merge_customer_versions(customers, versions)


def _update_gold(
    gold: Layer, tables: list[str], stored: DataFrame, changes: Changes
) -> Changes:
    """Apply ``changes`` to the given gold tables.

    Only ``kpis`` and ``ca_par_pays`` re-aggregate all purchases, in one scan of three columns,
    because an exact median and distinct buyer counts cannot be derived from previous aggregates.

    Inputs shared by several tables are computed once: the new purchase dates and the hot customer
    keys, which reuse the counts from that scan.

    :return: ``changes``, with ``hot_buyers`` set if ``kpis`` was rebuilt.
    """
    new_purchases = changes.purchases
    customers = changes.customers.drop("_action")
    purchases = stored.unionByName(new_purchases, allowMissingColumns=True)
    new_days = materialize(new_purchases.groupBy("date_achat").count(), "new-days")
    new_count = sum(count for _, count in new_days.collect())
    get_subtotals = make_subtotals_provider(purchases, tables)
    # Without kpis the subtotals are not materialized, so sampling for hot keys per join is cheaper.
    if "kpis" in tables:
        hot_keys = detect_hot_keys(
            get_subtotals().buyers,
            "id_client",
            get_shuffle_partitions(gold.spark),
            "nb_achats",
        )
        changes = replace(changes, hot_buyers=hot_keys)
    builders = make_summary_builders(get_subtotals, customers) | {
        "dim_clients": partial(star.customer_dimension, customers)
    }

    def update_table(name: str) -> None:
        if name in ROLLUPS:
            update_rollup(gold, stored, new_purchases, ROLLUPS[name], new_days)
        elif name == "fact_achats":
            _update_facts(gold, purchases, changes, new_count)
        elif name == "dim_produits":
            gold.update(
                name,
                GOLD_SCHEMAS[name],
                partial(star.with_new_products, purchases=new_purchases),
            )
        elif name == "dim_dates":
            gold.update(
                name,
                GOLD_SCHEMAS[name],
                partial(star.with_new_dates, purchases=new_days),
            )
        else:
            gold.write(name, builders[name]())

    run_parallel_by_name(gold.spark, tables, update_table)
    return changes


def _update_facts(
    gold: Layer, purchases: DataFrame, changes: Changes, new_count: int
) -> None:
    """Insert new facts and rewrite only the files that contain facts for changed customers."""
    name = "fact_achats"
    customers = changes.customers.drop("_action")
    facts = gold.read_for_change(name, GOLD_SCHEMAS[name])
    hot_keys = changes.hot_buyers
    if (
        star.build_fact_table(purchases.limit(0), customers.limit(0)).columns
        != facts.columns
    ):
        gold.write(name, star.build_fact_table(purchases, customers, hot_keys))
        return
    # An interrupted run may already have inserted some of the new purchases.
    missing_df = deliveries.exclude_existing_keys(facts, changes.purchases, new_count)
    changed_keys = materialize(changes.changed_customers, "changed-customers")

    def filter_affected_facts(df: DataFrame) -> DataFrame:
        return lookup(
            df,
            changed_keys,
            "id_client",
            spread_by="id_achat",
            how="left_semi",
            hot=hot_keys,
        )

    def rebuild_facts(df: DataFrame) -> DataFrame:
        base_df = df.select(*map(column, purchases.drop(*LINEAGE_COLUMNS).columns))
        return star.build_fact_table(
            base_df.unionByName(missing_df, allowMissingColumns=True),
            customers,
            hot_keys,
        )

    gold.patch(name, GOLD_SCHEMAS[name], filter_affected_facts, rebuild_facts)
