"""Tests that incremental loads are idempotent and can be retried after a partial failure."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    when,
)

from tests import small_shop
from tests.support import (
    assert_compressed,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
    list_part_files,
    submitted_plans,
    write_files,
)
from tillhouse.functions.periods import DAY
from tillhouse.operators.deliveries import exclude_existing_keys, refreshed_rollup
from tillhouse.operators.rollups import period_rollup
from tillhouse.plans.end_to_end import run_all
from tillhouse.plans.gold import read_gold, run_gold
from tillhouse.plans.incremental import (
    Changes,
    apply_delivery,
    merge_purchases,
    run_increment,
    upsert_customers,
    with_fact_actions,
)
from tillhouse.plans.silver import read_silver
from tillhouse.queries import incremental, snapshot
from tillhouse.queries.snapshot import AS_OF
from tillhouse.schemas import CUSTOMERS, GOLD_SCHEMAS, PURCHASES
from tillhouse.sources.lake import Lake
from tillhouse.sources.layer import Layer


class PartialAppendLayer(Layer):
    def write(self, name, df):
        should_fail = monotonically_increasing_id() > 20
        with pytest.raises(Exception, match="bad disk"):
            super().write(
                name, df.filter(when(should_fail, raise_error("bad disk")).isNull())
            )
        raise OSError("Connection lost")

    def append(self, name, df):
        super().append(name, df.limit(20))
        raise OSError("Connection lost")


@pytest.mark.parametrize("stopping", ["silver", "gold"])
def test_merge_retry_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, lake, stopping
):
    batch_df = snapshot.read_bronze_purchases(spark, awkward_dir)
    lake.silver.write("achats", snapshot.purchases(spark, awkward_dir))
    run_gold(Layer(spark, awkward_dir), lake.gold, ["agg_jour"])
    layers = {"silver": lake.silver, "gold": lake.gold}
    failing_layers = layers | {
        stopping: PartialAppendLayer(spark, layers[stopping].root)
    }

    with pytest.raises(OSError, match="Connection lost"):
        merge_purchases(batch_df, as_of=AS_OF, **failing_layers)
    merge_purchases(batch_df, as_of=AS_OF, **layers)
    rerun_df = merge_purchases(batch_df, as_of=AS_OF, **layers)

    assert set(collect_sorted_rows(rerun_df, "origine")) == {("stored",)}
    merged_df = read_silver(lake.silver, PURCHASES)
    expected_df = incremental.silver_achats_merge(spark, awkward_dir)
    assert collect_sorted_rows(merged_df, *PURCHASES.fields) == collect_sorted_rows(
        expected_df, *PURCHASES.fields
    )
    assert_same_rows(
        read_gold(lake.gold, "agg_jour").collect(),
        period_rollup(merged_df, DAY).collect(),
    )


def test_upsert_retry_matches_uninterrupted_run(spark, awkward_dir, lake):
    updates_df = snapshot.read_bronze_customers(spark, awkward_dir)
    run_gold(Layer(spark, awkward_dir), lake.gold, ["dim_clients"])
    with pytest.raises(OSError, match="Connection lost"):
        upsert_customers(
            updates_df, PartialAppendLayer(spark, lake.gold.root), "dim_clients", AS_OF
        )
    original_rows = collect_sorted_rows(snapshot.customers(spark, awkward_dir))
    assert collect_sorted_rows(read_gold(lake.gold, "dim_clients")) == original_rows
    upsert_customers(updates_df, lake.gold, "dim_clients", AS_OF)
    rerun_df = upsert_customers(updates_df, lake.gold, "dim_clients", AS_OF)

    assert set(collect_sorted_rows(rerun_df, "action")) == {("unchanged",)}
    expected_df = incremental.dim_clients_upsert(spark, awkward_dir).drop("action")
    assert collect_sorted_rows(
        read_gold(lake.gold, "dim_clients")
    ) == collect_sorted_rows(expected_df)


def assert_matches_full_rebuild(lake, tmp_path):
    for name, rebuilt_df in run_gold(
        lake.silver, replace(lake.gold, root=f"{tmp_path}/anew")
    ).items():
        stored_df = read_gold(lake.gold, name)
        assert stored_df.columns == rebuilt_df.columns
        assert_same_rows(stored_df.collect(), rebuilt_df.collect())
        assert_same_rows(
            lake.store.read(name).collect(), rebuilt_df.to(GOLD_SCHEMAS[name]).collect()
        )


def test_incremental_run_matches_rebuild_after_two_failures(
    spark, awkward_dir, lake, tmp_path
):
    class FailingWriteLayer(Layer):
        def write(self, name, df):
            if name in ("agg_mois", "clientele"):
                raise OSError("Connection lost")
            return super().write(name, df)

    for dataset in (PURCHASES, CUSTOMERS):
        lake.silver.write(
            dataset.silver_table, read_silver(Layer(spark, awkward_dir), dataset)
        )
    run_all(None, lake, start_at="gold")
    original_products = collect_sorted_rows(read_gold(lake.gold, "dim_produits"))
    raw_dfs = snapshot.read_bronze_purchases(
        spark, awkward_dir
    ), snapshot.read_bronze_customers(spark, awkward_dir)
    for name, layer in (("gold", lake.gold), ("silver", lake.silver)):
        with pytest.raises(OSError, match="Connection lost"):
            run_increment(
                *raw_dfs,
                replace(lake, **{name: FailingWriteLayer(spark, layer.root)}),
                AS_OF,
            )
    run_increment(*raw_dfs, lake, AS_OF)
    assert_matches_full_rebuild(lake, tmp_path)
    assert set(original_products) <= set(
        collect_sorted_rows(read_gold(lake.gold, "dim_produits"))
    )

    output_dirs = lake.silver.root, lake.gold.root, f"{lake.store.root}/collections"
    files_before = list_part_files(*output_dirs)
    run_increment(*raw_dfs, lake, AS_OF)
    assert list_part_files(*output_dirs) == files_before


@pytest.mark.parametrize("format", ["parquet", "csv"])
def test_new_facts_are_appended_and_extra_columns_propagate(spark, tmp_path, format):
    def apply_batch(dir_name, purchases_csv, customers_csv):
        files = {
            "achats.csv": f"id_achat,id_client,date_achat,montant,produit{purchases_csv}",
            "clients.csv": f"id_client,nom,email,date_inscription,pays{customers_csv}",
        }
        apply_delivery(write_files(tmp_path / dir_name, files), lake, AS_OF)

    lake = Lake.at(spark, str(tmp_path / "lake"), format)
    small_shop.write_silver(lake.silver)
    run_all(None, lake, start_at="gold")
    old_files = set(lake.gold.read("fact_achats").inputFiles())
    apply_batch("first", "\n20,1,2025-03-02,5,Cable", "")
    assert old_files < set(lake.gold.read("fact_achats").inputFiles())
    assert lake.store.log.read().filter("collection = 'gold_dim_clients'").count() == 1

    # Synthetic batch: Ada changes country, and both source files gain a note column.
    apply_batch(
        "second",
        ",note\n21,2,2025-03-03,6,Pen,gift",
        ",note\n1,Ada,a@b,2024-01-10,Italy,vip",
    )
    facts_df = read_gold(lake.gold, "fact_achats").filter("id_achat IN (1, 21)")
    assert set(
        collect_sorted_rows(facts_df, "id_achat", "pays", "note", "note_client")
    ) == {(1, "Italy", None, "vip"), (21, "Spain", "gift", None)}
    assert_matches_full_rebuild(lake, tmp_path)


def test_single_day_batch_scans_less_than_a_month_of_purchases(spark, lake):
    day = date_add(lit(date(2022, 1, 1)), pmod(F.hash("id"), lit(1000)))
    history_df = spark.range(0, 400_000, numPartitions=4).select(
        "id", "id", day, lit(1.0)
    )
    columns = PURCHASES.silver_schema.names[:4]
    stored_df = lake.silver.write("achats", history_df.toDF(*columns))
    batch_df = create_df(spark, stored_df.schema, [(-1, 1, date(2023, 5, 5), 1.0)])
    refreshed_df = refreshed_rollup(
        create_df(spark, GOLD_SCHEMAS["agg_jour"], []), stored_df, batch_df, DAY
    )
    assert 0 < count_scanned_rows(refreshed_df) < 400_000 * 30 / 1000


def test_incremental_run_leaves_no_uncompressed_documents(
    spark, awkward_dir, query_lake
):
    facts_df = incremental.incremental_run(spark, awkward_dir)
    assert_compressed(query_lake.store.root, "gold_fact_achats", facts_df.count())
    history_files = Path(query_lake.store.root, "collections", "_history").rglob(
        "part-*"
    )
    assert {file.suffix for file in history_files} == {".gz"}


def test_fact_actions_use_single_salted_shuffle_join(spark, as_if_large):
    keys_df = spark.range(9000).selectExpr(
        "id AS id_achat", "nullif(id % 3, 2) AS id_client"
    )
    facts_df = keys_df.to(GOLD_SCHEMAS["fact_achats"])
    customers_df = spark.range(2).selectExpr(
        "id AS id_client", "if(id = 0, 'updated', 'unchanged') AS _action"
    )
    actions_df = with_fact_actions(
        facts_df, Changes(keys_df.filter("id_achat % 5 = 0"), customers_df)
    )
    shuffles = [
        line
        for line in get_physical_plan(actions_df).splitlines()
        if "Exchange" in line
    ]
    assert len(shuffles) == 2 and all(
        "id_client" in line and "_salt" in line for line in shuffles
    )
    assert collect_sorted_rows(actions_df, "id_achat", "action") == [
        (
            key,
            "inserted" if key % 5 == 0 else "restated" if key % 3 == 0 else "unchanged",
        )
        for key in range(9000)
    ]


def test_excluding_few_existing_keys_does_not_shuffle_batch(spark):
    batch_df = spark.range(5_000_000).toDF("id_achat")
    new_keys_df = exclude_existing_keys(batch_df, spark.range(-2, 3).toDF("id_achat"))
    assert "Exchange hashpartitioning" not in get_physical_plan(new_keys_df)
    assert collect_sorted_rows(new_keys_df) == [(-2,), (-1,)]


def test_incremental_run_detects_affected_dates_and_hot_keys_once(
    spark, lake, tmp_path, as_if_large
):
    # Synthetic purchases: a third are Ada's, a third have a null buyer, and a few are duplicates.
    stored_df = spark.range(9000).selectExpr(
        "id AS id_achat",
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS id_client",
        "date_add(DATE '2025-01-01', int(id % 50)) AS date_achat",
        "double(id % 7) AS montant",
        "if(id % 2 = 0, 'Pen', NULL) AS produit",
        "id AS src_ord",
    )
    small_shop.write_silver(lake.silver)
    lake.silver.write("achats", stored_df.union(stored_df.filter("id_achat < 3")))
    run_gold(lake.silver, lake.gold)
    new_purchases = [
        (i, str(9000 + i // 2), "1", "2025-03-02", "5", None) for i in range(3)
    ]
    customer_updates = [(1, "1", "Ada", "a@b", "2024-01-10", "Italy")]
    raw_dfs = create_df(spark, PURCHASES.raw_schema, new_purchases), create_df(
        spark, CUSTOMERS.raw_schema, customer_updates
    )

    with submitted_plans() as plans:
        changes = run_increment(*raw_dfs, lake, AS_OF)
        actions_df = with_fact_actions(read_gold(lake.gold, "fact_achats"), changes)

    sampling_plans = [
        plan for plan in plans if "key_hash" in plan and "xxhash64(id_client" in plan
    ]
    assert len(sampling_plans) == 1 and "/subtotals-" in sampling_plans[0]
    assert "_salt" in get_physical_plan(actions_df)
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "/new-purchases-" in line
    ]
    assert sum(scan.endswith("struct<date_achat:date>") for scan in scans) <= 1
    assert collect_sorted_rows(actions_df.groupBy("action").count()) == [
        ("inserted", 2),
        ("restated", 3003),
        ("unchanged", 6000),
    ]
    run_increment(
        raw_dfs[0].limit(0), raw_dfs[1].withColumn("pays", lit("Spain")), lake, AS_OF
    )
    assert_matches_full_rebuild(lake, tmp_path)
