"""CLI tests that run commands in sequence against one lake, as an operator would."""

from pathlib import Path

import pytest

from tests import small_shop
from tests.support import create_df, collect_sorted_rows, write_files
from tillhouse.cli import STREAM_INPUTS, build_parser, main
from tillhouse.runtime import utc_now
from tillhouse.schemas import CUSTOMERS
from tillhouse.sources.lake import Lake

AS_OF_ARGS = ["--as-of", small_shop.AS_OF.isoformat()]
# Synthetic second batch: Ada changes country, Hal is new, and one of two purchases is a duplicate.
NEXT_BATCH_FILES = {
    "clients.csv": "id_client,nom,email,date_inscription,pays\n"
    "1,Ada,ada@example.com,2024-01-10,Italy\n"
    "8,Hal,hal@example.com,2025-03-10,UK\n",
    "achats.csv": "id_achat,id_client,date_achat,montant,produit\n"
    "20,8,2025-03-01,12,Cable\n"
    "1,1,2024-12-30,11,Phone\n",
}


@pytest.fixture
def command(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its output as a DataFrame."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        assert main([*args, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_individual_stages_then_incremental_merge(spark, command, tmp_path):
    source_args = ["--source", write_files(tmp_path / "source", small_shop.FILES)]
    lake_args = ["--lake", str(tmp_path / "lake"), "--prefix", "shop_"]

    assert collect_sorted_rows(
        command("audit", *source_args), "nb_records", "usable"
    ) == [(9, True), (11, True)]
    assert collect_sorted_rows(
        command("bronze", *source_args, *lake_args), "nb_rows"
    ) == [(9,), (11,)]
    assert collect_sorted_rows(
        command("silver", *lake_args, *AS_OF_ARGS), "nb_final"
    ) == [(3,), (5,)]
    assert (
        dict(command("quarantine", "clients", *lake_args, *AS_OF_ARGS).collect())[
            "missing"
        ]
        == 2
    )
    assert (
        dict(collect_sorted_rows(command("gold", *lake_args), "table_name", "nb_rows"))
        == small_shop.GOLD_ROW_COUNTS
    )
    assert ("shop_kpis", "ok") in collect_sorted_rows(
        command("publish", *lake_args), "collection", "status"
    )
    sink_args = [
        "--sink",
        "orc",
        "--sink-option",
        "path",
        f"{tmp_path}/orc/{{collection}}",
    ]
    command("publish", *lake_args, *sink_args)
    assert command("read", "agg_mois", *lake_args, *sink_args).count() == 3
    assert (
        command("freshness", *lake_args).filter("refresh_time_seconds > 0").count() == 6
    )
    assert command("read", "kpis", *lake_args).first().ca_total == 200
    page_df = command("read", "fact_achats", "--skip", "3", "--limit", "1", *lake_args)
    assert collect_sorted_rows(page_df, "id_achat") == [(4,)]
    assert command("dashboard", *lake_args).count() == 3
    assert command("query", "ca_par_produit", f"{lake_args[1]}/silver").count() == 3

    batch_dir = write_files(tmp_path / "next", NEXT_BATCH_FILES)
    assert collect_sorted_rows(
        command("merge", "--source", batch_dir, *lake_args, *AS_OF_ARGS)
    ) == [
        ("achats", "inserted", 1),
        ("achats", "stored", 5),
        ("clients", "inserted", 1),
        ("clients", "unchanged", 2),
        ("clients", "updated", 1),
    ]
    query = """SELECT ca_total, (SELECT pays FROM dim_clients WHERE id_client = 1) AS pays
                  FROM agg_jour WHERE date = '2025-03-01'"""
    assert collect_sorted_rows(command("sql", query, *lake_args)) == [(42.0, "Italy")]
    assert command("export", *lake_args).first()["CA Total"] == 212
    command("run", "--start-at", "gold", *lake_args)
    assert (5, "Cable") in collect_sorted_rows(
        command("read", "dim_produits", *lake_args)
    )
    freshness_df = command("freshness", "dim_dates", *lake_args)
    assert collect_sorted_rows(
        freshness_df, "collection", "record_count", "count_gap"
    ) == [("shop_dim_dates", 5, 0)]


def test_date_format_and_multiline_options(command, tmp_path):
    files = {
        "clients.csv": 'id_client,nom,email,date_inscription\n1,"Ann\nLee",a@b,31.01.2025\n',
        "achats.csv": "id_achat,id_client,date_achat,montant\n1,1,2025/01/31,5\n",
    }
    source_args = ["--source", write_files(tmp_path / "source", files), "--multiline"]
    lake_args = ["--lake", str(tmp_path / "lake"), "--store", str(tmp_path / "store")]
    command("run", *source_args, *lake_args, "--date-format", "dd.MM.yyyy")
    assert collect_sorted_rows(command("read", "dim_clients", *lake_args), "nom") == [
        ("Ann\nLee",)
    ]
    assert collect_sorted_rows(
        command("quarantine", "achats", *lake_args, *AS_OF_ARGS)
    ) == [("bad_date", 1)]
    replayed_df = command(
        "replay", "achats", *lake_args, *AS_OF_ARGS, "--date-format", "yyyy/MM/dd"
    )
    assert collect_sorted_rows(replayed_df) == [("inserted", 1)]


def test_query_as_of_defaults_to_current_time(spark, command, lake):
    small_shop.write_silver(lake.silver)

    def get_min_recency(*as_of_args):
        scores_df = command("query", "rfm_scores", lake.silver.root, *as_of_args)
        return collect_sorted_rows(scores_df, "recence_jours")[0][0]

    assert get_min_recency("--as-of", "2025-03-25") == 10
    assert get_min_recency() == pytest.approx(
        (utc_now() - small_shop.AS_OF).days, abs=1
    )


def test_stream_preserves_declared_extra_columns(spark, command, lake):
    raw_df = create_df(
        spark, CUSTOMERS.raw_schema, [(1, "1", "Ada", "a@b", "2024-01-01", None)]
    )
    lake.bronze.write("inbox", raw_df.selectExpr("*", "'vip' AS note"))
    options = ["--lake", lake.silver.root, "--extra-columns", "note string"]
    silver_df = command("stream", "silver_clients", lake.bronze.path("inbox"), *options)
    assert collect_sorted_rows(silver_df, "note") == [("vip",)]


def test_generated_files_have_no_invalid_or_duplicate_rows(command, tmp_path):
    source_args = ["--source", str(tmp_path / "source")]
    lake_args = ["--lake", str(tmp_path / "lake")]
    assert main(["generate", "--customers", "40", *source_args]) == 0
    command("watch", *source_args, *lake_args)
    report_df = command("silver", *lake_args)
    assert collect_sorted_rows(report_df, "nb_invalid", "nb_duplicates") == [(0, 0)] * 2
    assert report_df.filter("dataset = 'clients'").first().nb_final == 40


def test_stream_reads_from_directory(spark, command, tmp_path):
    silver = Lake.at(spark, str(tmp_path)).silver
    small_shop.write_silver(silver)
    countries_df = command(
        "stream", "ca_par_pays", silver.path("achats"), "--lake", str(tmp_path)
    )
    assert collect_sorted_rows(countries_df, "pays", "ca_total") == [
        ("France", 50.0),
        ("Spain", 100.0),
    ]


@pytest.mark.parametrize("table", STREAM_INPUTS)
def test_stream_starts_with_empty_input_directory(spark, command, tmp_path, table):
    small_shop.write_silver(Lake.at(spark, str(tmp_path)).silver)
    (tmp_path / "inbox").mkdir()
    input_dirs = [str(tmp_path / "inbox")] * len(STREAM_INPUTS[table])
    assert command("stream", table, *input_dirs, "--lake", str(tmp_path)).count() == (
        table == "kpis"
    )


@pytest.mark.parametrize(
    ("name", "option", "message"),
    [
        ("gold", "--lake", "There is no table achats"),
        ("publish", "--lake", "could be published"),
        ("audit", "--source", "There is no source folder"),
    ],
)
def test_missing_input_logs_error_and_fails(
    spark, tmp_path, caplog, name, option, message
):
    assert main([name, option, str(tmp_path / "nowhere")]) == 1
    assert message in caplog.text


def test_timezone_aware_as_of_is_converted_to_utc():
    args = build_parser().parse_args(
        ["silver", "--lake", "x", "--as-of", "2025-03-15T14:00+02:00"]
    )
    assert args.as_of == small_shop.AS_OF


def test_output_does_not_overwrite_existing_path(spark, sample_dir, tmp_path, caplog):
    output_path = write_files(tmp_path, {"precious.txt": "keep"})
    assert main(["query", "kpi_totals", sample_dir, "--output", output_path]) == 1
    assert "already exists" in caplog.text
    assert Path(output_path, "precious.txt").exists()
