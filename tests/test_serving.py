"""Tests for publishing, pagination and the freshness check."""

import json
import logging
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error, when

from tests import small_shop
from tests.support import (
    assert_compressed,
    assert_matches_sql,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)
from tillhouse.functions.json_text import is_single_json_object
from tillhouse.operators import paging
from tillhouse.operators.documents import from_documents
from tillhouse.operators.freshness import MONITORED_TABLES, NEVER_EXPORTED
from tillhouse.operators.paging import fact_page
from tillhouse.plans.gold import run_gold
from tillhouse.plans.monitoring import check_collection, check_freshness
from tillhouse.queries import freshness, serving, snapshot, storage
from tillhouse.queries.catalog import expand_sql_includes
from tillhouse.runtime import utc_now
from tillhouse.schemas import DOCUMENTS_SCHEMA, GOLD_SCHEMAS, STORE_DUMP_SCHEMA
from tillhouse.sources import refresh_log
from tillhouse.sources.connector import Connector
from tillhouse.sources.serving import ConnectorStore


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_refresh_times_of_all_nine_tables(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    report = freshness.refresh_time(spark, data_dir)
    assert all(
        seconds >= 0
        for (seconds,) in collect_sorted_rows(report, "read_duration_seconds")
    )
    statement = expand_sql_includes("FROM {{untimed/refresh_time}}")
    assert_matches_sql(report.drop("read_duration_seconds"), data_dir, statement)


def test_fact_documents_deserialize_to_fact_rows(spark, awkward_dir):
    with connect_duckdb(awkward_dir) as conn:
        facts = conn.sql(expand_sql_includes("FROM {{fact_achats}}")).fetchall()
    expected = {
        row[0]: dict(zip(GOLD_SCHEMAS["fact_achats"].names, row)) for row in facts
    }
    documents = serving.publish_fact_documents(spark, awkward_dir).collect()
    assert sorted(row.id_achat for row in documents) == sorted(expected)
    for key, collection, text in documents:
        assert collection == "gold_fact_achats"
        assert json.loads(text) == json.loads(json.dumps(expected[key], default=str))


def test_failed_publish_preserves_existing_documents(spark, lake):
    lake.store.publish("numbers", spark.range(3))
    failing_df = spark.range(100).filter(
        when(col("id") == 99, raise_error("bad row")).isNull()
    )
    with pytest.raises(Exception, match="bad row"):
        lake.store.publish("numbers", failing_df)
    assert lake.store.documents("numbers").count() == 3
    assert lake.store.log.read().count() == 1


def test_publishes_through_spark_data_source(spark, lake, tmp_path):
    small_shop.write_silver(lake.silver)
    daily_rollup = run_gold(lake.silver, lake.gold, ["agg_jour"])["agg_jour"]
    options = {"path": f"{tmp_path}/{{collection}}"}
    store = ConnectorStore(Connector(spark, "orc", options))
    for _ in range(2):
        assert store.publish("agg_jour", daily_rollup).record_count == 5
    assert collect_sorted_rows(
        spark.read.orc(f"{tmp_path}/gold_agg_jour")
    ) == collect_sorted_rows(daily_rollup)
    assert collect_sorted_rows(store.read("agg_jour")) == collect_sorted_rows(
        daily_rollup
    )
    assert store.read("kpis").isEmpty() and store.log.read().count() == 2
    assert spark.read.orc(f"{tmp_path}/_refresh_metadata").count() == 2
    assert not Path(lake.store.root).exists()

    (tmp_path / "gold_kpis").mkdir()
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        store.read("kpis")


def test_refresh_log_failure_warns_without_failing_publish(spark, lake, caplog):
    Path(lake.store.log.path).parent.mkdir(parents=True)
    Path(lake.store.log.path).write_text("a file where the log's folder should be")
    assert lake.store.publish("numbers", spark.range(3)).record_count == 3
    assert "Could not log the export of gold_numbers" in caplog.text


def test_store_rejects_path_traversal_and_unknown_tables(lake):
    with pytest.raises(ValueError, match="cannot name a collection"):
        replace(lake.store, prefix="../").documents("kpis")
    with pytest.raises(ValueError, match="must be one of"):
        lake.store.read("unheard_of")


@pytest.mark.parametrize("name", GOLD_SCHEMAS)
def test_collection_without_documents_reads_as_empty_table(lake, name):
    assert lake.store.read(name).schema.toNullable() == GOLD_SCHEMAS[name]
    assert lake.store.read(name).isEmpty()


def test_freshness_check_uses_prefix_and_warns_about_unexported_tables(lake, caplog):
    small_shop.write_silver(lake.silver)
    store = replace(lake.store, prefix="shop1_")
    export = store.publish(
        "agg_jour", run_gold(lake.silver, lake.gold, ["agg_jour"])["agg_jour"]
    )
    with caplog.at_level(logging.INFO, "tillhouse"):
        report = check_freshness(store, export.write_end + timedelta(seconds=90))
    exported = report.filter("error IS NULL")
    assert collect_sorted_rows(
        exported, "full_collection_name", "record_count", "refresh_time_seconds"
    ) == [("shop1_agg_jour", 5, 90.0)]
    assert caplog.text.count(NEVER_EXPORTED) == len(MONITORED_TABLES) - 1
    assert "mean 90.0 s" in caplog.text


def test_pagination_returns_each_purchase_once(spark, awkward_dir):
    purchases, customers = snapshot.read_silver_tables(spark, awkward_dir)
    keys = [key for (key,) in collect_sorted_rows(purchases, "id_achat")]

    def get_page_keys(skip, limit):
        rows = fact_page(purchases, customers, skip, limit).collect()
        assert all(row.nb_rows == len(rows) for row in rows)
        return [row.id_achat for row in rows]

    assert [
        key for skip in range(0, 2000, 500) for key in get_page_keys(skip, 500)
    ] == keys
    assert get_page_keys(3, 0) == keys[3:]
    with pytest.raises(ValueError, match="negative"):
        get_page_keys(-1, 10)


def test_document_must_be_single_json_object(spark):
    # Synthetic invalid inputs that could be mistaken for a single JSON object.
    invalid_docs = [
        '{"id_achat":1},"x":2',
        '{"id_achat":2},"complete":true} junk',
        '{"id_achat":4},"fields":{"id_achat":44}',
        '{"id_achat":5},{"_seal":5}] junk',
        '{"id_achat":6},{"id_achat":7}',
        '{"id_achat":8},{"x":[1',
        '{"id_achat":9,"nom":"\\q}',
        *[
            '{"montant":NaN}',
            '{"id_achat":1,}',
            "[{}]",
            "[]",
            "null",
            "7",
            '""',
            "",
            None,
        ],
    ]
    valid_docs = [
        ' {"id_achat":1,"_seal":"x"}\t',
        '{"id_achat":"2","nom":"\\u00e9"}',
        "{}",
    ]
    documents = create_df(
        spark, "doc_json string", [(text,) for text in invalid_docs + valid_docs]
    )
    assert collect_sorted_rows(
        documents.filter(is_single_json_object(col("doc_json")))
    ) == [(t,) for t in valid_docs]
    assert collect_sorted_rows(
        from_documents(documents, GOLD_SCHEMAS["fact_achats"]), "id_achat", "nom"
    ) == [(None, None), (None, "é"), (1, None)]


@pytest.mark.parametrize("most_sorted", [0, 100], ids=["numbered", "sorted"])
def test_pagination_handles_duplicate_large_and_null_keys(
    spark, monkeypatch, most_sorted
):
    monkeypatch.setattr(paging, "MAX_SORTED_ROWS", most_sorted)
    monkeypatch.setattr(paging, "SPARE_ROWS", most_sorted)
    keys = [1, 2, 2, 2, 2**60, 2**60 + 1, 2**60 + 1, None, None]
    facts = [(key, str(index)) for index, key in enumerate(keys)]
    rows = [
        (int(name), "c", json.dumps({"id_achat": key, "nom": name}))
        for key, name in facts
    ]
    documents = create_df(spark, STORE_DUMP_SCHEMA, [*rows, (99, "c", "{")])
    pages = [
        paging.get_published_page(documents, skip, 2).collect()
        for skip in range(0, 12, 2)
    ]
    assert [[(row.id_achat, row.nom) for row in page] for page in pages] == [
        facts[skip : skip + 2] for skip in range(0, 12, 2)
    ]
    assert collect_sorted_rows(
        paging.paginate_published_facts(documents, 2),
        "page",
        "position",
        "nom",
        "nb_rows",
    ) == [
        (page_number, position, row.nom, len(page))
        for page_number, page in enumerate(pages, 1)
        for position, row in enumerate(page, 1)
    ]
    assert paging.get_published_page(documents.drop("storage_id"), 3, 0).count() == 6


def test_refresh_log_records_write_start_and_end(spark, awkward_dir):
    start_time = utc_now()
    entries = storage.refresh_log_append(spark, awkward_dir)
    untimed = entries.select("collection", "record_count", "nb_entries")
    assert_matches_sql(
        untimed, awkward_dir, expand_sql_includes("FROM {{untimed/refresh_log_append}}")
    )
    entry = entries.first()
    assert start_time <= entry.write_start < entry.write_end <= utc_now()
    elapsed = (entry.write_end - entry.write_start).total_seconds()
    assert 0 < entry.duration_seconds == pytest.approx(elapsed, abs=0.05)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_store_refresh_log_preserves_existing_entries_and_appends_one(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    log = serving.refresh_log_in_store(spark, data_dir)
    existing_entries = snapshot.refresh_log(spark, data_dir)
    assert collect_sorted_rows(log.filter("log_id IS NOT NULL")) == collect_sorted_rows(
        existing_entries
    )
    (new_entry,) = log.filter("log_id IS NULL").collect()
    timestamps = list(
        map(
            datetime.fromisoformat,
            (new_entry.write_start, new_entry.write_end, new_entry.timestamp),
        )
    )
    assert (
        timestamps == sorted(timestamps) and new_entry.collection == "gold_dim_clients"
    )
    assert new_entry.record_count == snapshot.customers(spark, data_dir).count()


def test_refresh_log_compacts_small_files(lake, monkeypatch):
    monkeypatch.setattr(refresh_log, "MAX_SMALL_FILES", 4)
    for log_id in range(11):
        lake.store.log.record(
            refresh_log.ExportRecord(log_id, "gold_kpis", utc_now(), utc_now(), 0.0, 1)
        )
    log = lake.store.log.read()
    assert collect_sorted_rows(log, "log_id") == [(log_id,) for log_id in range(11)]
    assert len(log.inputFiles()) < 4


def test_check_collection_matches_store_audit_row(spark, sample_dir, lake):
    snapshot.restore_store(spark, sample_dir, lake.store)
    audit = {
        row[0]: row
        for row in collect_sorted_rows(freshness.serving_store_audit(spark, sample_dir))
    }
    shop_collection = min(name for name in audit if name.startswith("shop"))
    store = replace(lake.store, prefix="")
    start_time = utc_now()
    for name in ("gold_fact_achats", "gold_dim_produits", shop_collection):
        *row, read_start, seconds = check_collection(
            store, name, snapshot.AS_OF
        ).first()
        assert tuple(row) == audit[name]
        assert start_time <= read_start <= utc_now() and seconds > 0

    unknown_status = check_collection(lake.store, "unheard_of").first()
    assert (
        unknown_status.record_count,
        unknown_status.nb_broken,
        unknown_status.error,
    ) == (0, 0, NEVER_EXPORTED)
    kpis_status = check_collection(lake.store, "kpis").first()
    assert (
        kpis_status.refresh_time_seconds
        == (kpis_status.read_start - kpis_status.write_timestamp).total_seconds()
    )


def test_restore_compresses_and_preserves_all_documents(spark, lake):
    # Synthetic documents to restore; the last one is truncated.
    texts = [
        *(json.dumps({"id_client": key, "pays": "Italy"}) for key in range(500)),
        '{"id_cl',
    ]
    lake.store.restore(
        create_df(
            spark, DOCUMENTS_SCHEMA, [("gold_dim_clients", text) for text in texts]
        )
    )
    assert_compressed(lake.store.root, "gold_dim_clients", len(texts))
    assert collect_sorted_rows(
        lake.store.documents("dim_clients"), "doc_json"
    ) == sorted(zip(texts))


def test_freshness_check_counts_compressed_documents(spark, awkward_dir, query_lake):
    report = serving.publish_and_check_freshness(spark, awkward_dir)
    purchase_count = snapshot.purchases(spark, awkward_dir).count()
    assert ("fact_achats", purchase_count) in collect_sorted_rows(
        report, "collection", "record_count"
    )
    assert_compressed(query_lake.store.root, "gold_fact_achats", purchase_count)


def test_compressed_fact_documents_overwrite_uncompressed_ones(
    spark, awkward_dir, query_lake
):
    store = query_lake.store
    replace(store, compression="none").publish(
        "fact_achats", spark.range(1, numPartitions=1)
    )
    (uncompressed_file,) = Path(store.root).glob(
        "collections/collection=gold_fact_achats/part-*"
    )
    assert uncompressed_file.read_text() == '{"id":0}\n'
    assert collect_sorted_rows(store.documents("fact_achats"), "doc_json") == [
        ('{"id":0}',)
    ]

    keys = collect_sorted_rows(snapshot.purchases(spark, awkward_dir), "id_achat")
    assert (
        collect_sorted_rows(
            serving.publish_fact_documents(spark, awkward_dir), "id_achat"
        )
        == keys
    )
    assert_compressed(store.root, "gold_fact_achats", len(keys))
