"""Streaming job tests, including recovery from a crash between a batch's write and its commit."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests import small_shop
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    session_settings,
    submitted_plans,
    write_files,
)
from tillhouse.operators.cleaning import compute_outlier_cutoff
from tillhouse.operators.star import build_fact_table
from tillhouse.plans.silver import read_silver, run_silver
from tillhouse.queries import snapshot
from tillhouse.queries.catalog import sql_statements
from tillhouse.queries.snapshot import AS_OF
from tillhouse.runtime import utc_now
from tillhouse.schemas import BIGINT, CUSTOMERS, PURCHASES, table
from tillhouse.sources.csv_folder import stream_lines
from tillhouse.streaming import summaries
from tillhouse.streaming.facts import FactTable
from tillhouse.streaming.ingest import BronzeIngest, SilverTable
from tillhouse.streaming.job import STATE_STORE_CONF, read_parquet_stream
from tillhouse.streaming.replay import ReplayFeed, replay
from tillhouse.streaming.tables import BatchPartitionedTable, BucketedTable, UpsertTable

JOBS = [
    "bronze_ingest",
    "stream_silver_clients",
    "stream_silver_achats",
    "stream_fact_achats",
    "stream_kpis",
    "stream_agg_jour",
    "stream_ca_par_pays",
    "stream_latest_refresh",
]


def create_job_and_feeds(name, spark, data_dir, job_dir):
    purchases = ReplayFeed(snapshot.purchases(spark, data_dir), "src_ord")
    customers = ReplayFeed(snapshot.customers(spark, data_dir), "email")
    match name:
        case "bronze_ingest":
            return BronzeIngest(spark, job_dir), ReplayFeed(
                snapshot.source_lines(spark, data_dir), "file_name"
            )
        case "stream_silver_clients":
            job = SilverTable.of_customers(spark, job_dir, AS_OF)
            return job, ReplayFeed(
                snapshot.read_bronze_customers(spark, data_dir), "email"
            )
        case "stream_silver_achats":
            job = SilverTable.of_purchases(
                spark, job_dir, compute_outlier_cutoff(purchases.rows), AS_OF
            )
            return job, ReplayFeed(
                snapshot.read_bronze_purchases(spark, data_dir), "montant"
            )
        case "stream_fact_achats":
            return FactTable(spark, job_dir), purchases, customers
        case "stream_kpis":
            return summaries.HeadlineIndicators(spark, job_dir), purchases
        case "stream_agg_jour":
            return summaries.DailyRollup(spark, job_dir), purchases
        case "stream_ca_par_pays":
            return summaries.CountryRevenue(spark, job_dir, customers.rows), purchases
        case "stream_latest_refresh":
            log = ReplayFeed(snapshot.refresh_log(spark, data_dir), "log_id")
            return summaries.LatestExports(spark, job_dir), log


def crash_once_after_batch(job, crash_batch_id):
    """Patch the job to crash once after writing the given batch, then restart. Return a list
    that records the ID of each batch written."""
    store = job.store
    catch_up = job.catch_up
    stored_batch_ids = []

    def store_then_crash(batch_df, batch_id):
        store(batch_df, batch_id)
        stored_batch_ids.append(batch_id)
        if batch_id == crash_batch_id and stored_batch_ids.count(batch_id) == 1:
            raise OSError("Power cut")

    def catch_up_with_restart(*streams, **options):
        try:
            catch_up(*streams, **options)
        except StreamingQueryException:
            catch_up(*streams, **options)

    job.store, job.catch_up = store_then_crash, catch_up_with_restart
    return stored_batch_ids


def test_fact_table_emits_purchases_immediately_and_backfills_late_customers(
    spark, tmp_path
):
    input_dirs = {
        dataset.name: tmp_path / dataset.name for dataset in (PURCHASES, CUSTOMERS)
    }
    for input_dir in input_dirs.values():
        input_dir.mkdir()

    def ingest_and_collect_names(dataset, rows):
        create_df(spark, dataset.silver_schema, rows).write.parquet(
            str(input_dirs[dataset.name]), "append"
        )
        job = FactTable(spark, str(tmp_path / "job"))
        job.catch_up(
            *(
                read_parquet_stream(spark, str(input_dirs[d.name]), d.silver_schema)
                for d in (PURCHASES, CUSTOMERS)
            )
        )
        return [row.nom for row in job.read().orderBy("id_achat").collect()]

    assert (
        ingest_and_collect_names(PURCHASES, small_shop.SILVER_PURCHASES) == [None] * 5
    )
    assert ingest_and_collect_names(CUSTOMERS, small_shop.SILVER_CUSTOMERS[:1]) == [
        "Ada",
        None,
        "Ada",
        None,
        None,
    ]
    assert ingest_and_collect_names(CUSTOMERS, small_shop.SILVER_CUSTOMERS[2:]) == [
        "Ada",
        None,
        "Ada",
        "Cy",
        None,
    ]
    assert collect_sorted_rows(
        FactTable(spark, str(tmp_path / "job")).waiting(), "id_achat"
    ) == [(2,), (5,)]


def test_fact_batch_is_scanned_at_most_four_times(spark, tmp_path, as_if_large):
    job = FactTable(spark, str(tmp_path))
    scan_counts = []
    store = job.store

    def store_and_count_scans(batch_df, batch_id):
        with submitted_plans() as plans:
            store(batch_df, batch_id)
        scan_counts.append(
            sum(plan.count("Scan ExistingRDD[purchase") for plan in plans)
        )

    job.store = store_and_count_scans
    purchases = create_df(spark, PURCHASES.silver_schema, small_shop.SILVER_PURCHASES)
    customers = create_df(spark, CUSTOMERS.silver_schema, small_shop.SILVER_CUSTOMERS)
    replay(
        job,
        ReplayFeed(purchases, "src_ord"),
        ReplayFeed(customers, "src_ord"),
        deliveries=2,
    )
    assert 1 <= max(scan_counts) <= 4


def test_fact_table_handles_null_keys_duplicates_and_empty_batches(spark, tmp_path):
    def create_edge_case_df(dataset, rows):
        base_df = create_df(spark, dataset.silver_schema, [*rows, rows[0]])
        return base_df.union(base_df.withColumn("id_client", lit(None)))

    purchases = create_edge_case_df(PURCHASES, small_shop.SILVER_PURCHASES)
    customers = create_edge_case_df(CUSTOMERS, small_shop.SILVER_CUSTOMERS)
    batch_filters = [
        ("id_achat < 3", "false"),
        ("false", "id_client <=> 1"),
        ("false", "false"),
        ("id_achat >= 3", "NOT id_client <=> 1"),
    ]
    job = FactTable(spark, str(tmp_path / "job"))
    for conditions in batch_filters:
        streams = []
        for name, df, condition in zip(
            ("achats", "clients"), (purchases, customers), conditions
        ):
            df.filter(condition).write.parquet(str(tmp_path / name), "append")
            streams.append(read_parquet_stream(spark, str(tmp_path / name), df.schema))
        job.catch_up(*streams)
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(
        build_fact_table(purchases, customers)
    )


def test_extra_stream_columns_are_preserved(spark, tmp_path):
    def create_feed_with_note(schema, rows, note):
        return ReplayFeed(
            create_df(spark, schema, rows).withColumn("note", lit(note)), "src_ord"
        )

    raw_feed = create_feed_with_note(
        PURCHASES.raw_schema, [(1, "1", "7", "2025-01-01", "5", None)], "gift"
    )
    replay(
        SilverTable.of_purchases(spark, f"{tmp_path}/silver", None, AS_OF),
        raw_feed,
        deliveries=1,
    )
    silver = SilverTable.of_purchases(spark, f"{tmp_path}/silver", None).read()
    assert collect_sorted_rows(silver, "id_achat", "note") == [(1, "gift")]

    facts = replay(
        FactTable(spark, f"{tmp_path}/facts"),
        create_feed_with_note(
            PURCHASES.silver_schema, small_shop.SILVER_PURCHASES, "gift"
        ),
        create_feed_with_note(
            CUSTOMERS.silver_schema, small_shop.SILVER_CUSTOMERS, "vip"
        ),
    )
    assert collect_sorted_rows(facts, "note", "note_client") == [
        ("gift", None),
        *[("gift", "vip")] * 4,
    ]


def test_bucketed_table_reads_replaces_and_compacts_individual_buckets(spark, tmp_path):
    bucketed_table = BucketedTable(
        spark, str(tmp_path), table(id=BIGINT), "id", 4, compact_every=2
    )
    for batch_id in range(3):
        bucketed_table.write(
            spark.range(100 * batch_id, 100 * batch_id + 100), batch_id
        )
    assert collect_sorted_rows(bucketed_table.read()) == [(key,) for key in range(300)]
    assert all("batch_id=2" in file for file in bucketed_table.read().inputFiles())

    target_buckets = bucketed_table.buckets_of(spark.range(7, 8))
    target_rows = set(collect_sorted_rows(bucketed_table.read(target_buckets)))
    assert (7,) in target_rows and len(target_rows) < 120
    bucketed_table.write(spark.range(0), 3, replacing=target_buckets)
    assert (
        set(collect_sorted_rows(bucketed_table.read()))
        == set(collect_sorted_rows(bucketed_table.read(before=3))) - target_rows
    )


def test_bronze_stream_ingests_files_once_and_is_readable_by_silver(
    spark, lake, tmp_path
):
    for name, text in small_shop.FILES.items():
        source = write_files(tmp_path / "source", {name: text})
        BronzeIngest(spark, lake.bronze.root).catch_up(stream_lines(spark, source))
    report = run_silver(lake.bronze, lake.silver, small_shop.AS_OF)
    assert collect_sorted_rows(report) == [
        ("achats", 11, 5, 6, 1, 5),
        ("clients", 9, 5, 4, 1, 3),
    ]
    assert_same_rows(
        collect_sorted_rows(read_silver(lake.silver, PURCHASES), *PURCHASES.fields),
        [row[:-1] for row in small_shop.SILVER_PURCHASES],
    )


def test_bronze_stream_rejects_batch_loaded_layer(spark, lake):
    lake.bronze.write("achats_raw", spark.range(3))
    with pytest.raises(FileExistsError, match="not written by a stream"):
        BronzeIngest(spark, lake.bronze.root)


def test_date_validation_uses_batch_time_when_as_of_is_unset(spark, tmp_path):
    timestamps = [
        utc_now() - timedelta(days=3652),
        utc_now() - timedelta(hours=1),
        utc_now() + timedelta(hours=1),
    ]
    rows = [
        (key, str(key), "1", f"{ts:%Y-%m-%d %H:%M:%S}", "5", None)
        for key, ts in enumerate(timestamps)
    ]
    job = SilverTable.of_purchases(spark, str(tmp_path), cutoff=None)
    silver = replay(
        job,
        ReplayFeed(create_df(spark, PURCHASES.raw_schema, rows), "src_ord"),
        deliveries=1,
    )
    assert collect_sorted_rows(silver, "id_achat") == [(1,)]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_partitioned_batch_commits_with_dynamic_partition_overwrite(spark, tmp_path):
    schema = table(key=BIGINT, part=BIGINT)
    partitioned_table = BatchPartitionedTable(
        spark, str(tmp_path), schema, partition_by=["part"]
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        partitioned_table.write(create_df(spark, schema, [(1, 2)]), 0)
    assert collect_sorted_rows(partitioned_table.read()) == [(1, 2)]


def test_upsert_table_merges_only_batches_since_last_snapshot(spark, tmp_path):
    schema = table(key=BIGINT, version=BIGINT)
    upsert_table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=3)
    for batch_id in [0, 1, 2, 2, 3]:
        upsert_table.upsert(
            create_df(spark, schema, [(-1, batch_id), (batch_id, batch_id)]), batch_id
        )
    (tmp_path / "changes" / "batch_id=4").mkdir()

    assert collect_sorted_rows(upsert_table.read()) == [
        (-1, 3),
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert collect_sorted_rows(upsert_table.read(before=2)) == [(-1, 1), (0, 0), (1, 1)]
    scanned_dirs = {
        tuple(file.split("/")[-3:-1]) for file in upsert_table.read().inputFiles()
    }
    assert scanned_dirs == {("snapshots", "batch_id=2"), ("changes", "batch_id=3")}
