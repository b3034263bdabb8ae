"""Tests for table storage: the CSV dialect, overwrites, and recovery from interrupted updates."""

import csv
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.support import assert_same_rows, create_df, collect_sorted_rows, write_files
from tillhouse.filesystem import Location
from tillhouse.queries import snapshot
from tillhouse.queries.gold import dim_clients_csv
from tillhouse.runtime import (
    run_in_parallel,
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_shared_dir,
)
from tillhouse.schemas import BIGINT, CUSTOMERS, table
from tillhouse.sources.layer import Layer, MissingTableError


def test_csv_round_trips_and_matches_reported_records(spark, awkward_dir, tmp_path):
    customers = snapshot.customers(spark, awkward_dir).orderBy("id_client").coalesce(1)
    layer = Layer(spark, str(tmp_path), "csv")
    expected = [
        [None if value == "" else value for value in row] for row in customers.collect()
    ]
    assert_same_rows(layer.write("dim_clients", customers).collect(), expected)

    (part_file,) = Path(layer.path("dim_clients")).glob("part-*")
    records = [
        record for _, record in collect_sorted_rows(dim_clients_csv(spark, awkward_dir))
    ]
    assert part_file.read_bytes().decode() == "\n".join(
        [",".join(CUSTOMERS.fields), *records, ""]
    )
    with part_file.open(newline="", encoding="utf-8") as file:
        expected_text = [
            ["" if value is None else str(value) for value in row] for row in expected
        ]
        assert list(csv.reader(file))[1:] == expected_text


def test_external_csv_file_maps_columns_by_header(spark, tmp_path):
    layer = Layer(spark, write_files(tmp_path, {"pairs.csv": "b,a\r\n1,2\r\n"}), "csv")
    assert layer.has("pairs")
    assert collect_sorted_rows(
        layer.read_columns("pairs", table(a=BIGINT, b=BIGINT))
    ) == [(2, 1)]


@pytest.mark.parametrize("format", ["parquet", "csv"])
def test_write_overwrites_table_even_with_empty_input(spark, tmp_path, format):
    layer = Layer(spark, str(tmp_path / "new"), format)
    with pytest.raises(MissingTableError):
        layer.read("numbers")
    layer.write("numbers", spark.range(5))
    assert layer.write("numbers", spark.range(2)).count() == 2
    assert layer.write("numbers", spark.range(0)).isEmpty()
    assert layer.read("numbers").columns == ["id"]


def test_failed_write_does_not_create_empty_table(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    with pytest.raises(Exception, match="bad row"):
        layer.write("numbers", spark.range(3).filter(raise_error("bad row").isNull()))
    with pytest.raises(MissingTableError):
        layer.read_columns("numbers", table(id=BIGINT))


def test_rejects_path_traversal_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot name a table"):
        Layer(spark, str(tmp_path)).write("../numbers", spark.range(1))


@contextmanager
def stopping_before_a_rename_to(path):
    """Inject an OSError before any move into `path` and assert that the block raises it."""
    original_move_to = Location.move_to

    def move_or_fail(source, target):
        if target.uri.startswith(path):
            raise OSError("Connection lost")
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="Connection lost"
    ):
        patch.setattr(Location, "move_to", move_or_fail)
        yield


def test_update_interrupted_between_renames_is_completed_by_next_update(
    spark, tmp_path
):
    layer = Layer(spark, str(tmp_path))
    schema = table(id=BIGINT)
    layer.write("numbers", spark.range(3))

    def add_row(row_id):
        return lambda df: df.union(create_df(spark, schema, [(row_id,)])).distinct()

    with stopping_before_a_rename_to(layer.path("numbers")):
        layer.update("numbers", schema, add_row(10))
    assert layer.has("numbers") and collect_sorted_rows(layer.read("numbers")) == [
        (0,),
        (1,),
        (2,),
    ]
    layer.update("numbers", schema, add_row(20))
    assert collect_sorted_rows(layer.read("numbers")) == [
        (0,),
        (1,),
        (2,),
        (10,),
        (20,),
    ]


def test_interrupted_update_does_not_revert_later_overwrite(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    schema = table(id=BIGINT)
    layer.write("numbers", spark.range(3))
    with stopping_before_a_rename_to(layer.path("numbers")):
        layer.update("numbers", schema, lambda df: df)
    layer.write("numbers", spark.range(7, 9))
    layer.update("numbers", schema, lambda df: df)
    assert collect_sorted_rows(layer.read("numbers")) == [(7,), (8,)]


@pytest.mark.parametrize("format", ["parquet", "csv"])
def test_patch_rewrites_only_affected_files_even_if_interrupted(
    spark, tmp_path, format
):
    layer = Layer(spark, str(tmp_path), format)
    schema = table(id=BIGINT)
    original_files = set(
        layer.write("numbers", spark.range(0, 8, numPartitions=4)).inputFiles()
    )
    with stopping_before_a_rename_to(layer.path("numbers")):
        layer.patch(
            "numbers",
            schema,
            lambda df: df.filter("id = 5"),
            lambda df: df.filter("id <> 5"),
        )
    patched = layer.read_for_change("numbers", schema)
    assert collect_sorted_rows(patched) == [(key,) for key in range(8) if key != 5]
    assert len(original_files & set(patched.inputFiles())) == 3


def test_overwrite_preserves_table_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    layer = Layer(spark, str(tmp_path))
    layer.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="bad row"):
        layer.write("numbers", spark.range(9).filter(raise_error("bad row").isNull()))
    assert layer.has("numbers") and layer.read("numbers").count() == 3
    layer.write("numbers", spark.range(1))
    (archived_path,) = tmp_path.glob("_history/numbers/*/old/numbers.parquet")
    assert spark.read.parquet(str(archived_path)).count() == 3


@pytest.mark.parametrize("format", ["parquet", "csv"])
def test_append_allows_new_and_missing_columns(spark, tmp_path, format):
    layer = Layer(spark, str(tmp_path), format)
    layer.write("notes", create_df(spark, "id bigint, old string", [(1, "a")]))
    layer.append("notes", create_df(spark, "`a.b` string, id bigint", [("b", 2)]))
    layer.append("notes", create_df(spark, "id bigint", [(3,)]))
    stored = layer.read("notes", table(id=BIGINT))
    assert stored.columns == ["id", "old", "a.b"]
    assert collect_sorted_rows(stored) == [
        (3, None, None),
        (2, None, "b"),
        (1, "a", None),
    ]


def test_update_failure_during_staging_leaves_table_unchanged(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    schema = table(id=BIGINT)
    layer.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="bad row"):
        layer.update(
            "numbers", schema, lambda df: df.filter(raise_error("bad row").isNull())
        )
    assert collect_sorted_rows(layer.update("numbers", schema, lambda df: df)) == [
        (0,),
        (1,),
        (2,),
    ]


def test_new_folder_rejects_existing_directory(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path)).new_folder("theirs")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_dir = create_scratch_dir(spark, "outside")
    with scratch_scope():
        (scoped_dir,) = run_in_parallel(
            spark, [lambda: create_scratch_dir(spark, "inside")]
        )
        assert Location(spark, scoped_dir).exists()
    assert (
        Location(spark, unscoped_dir).exists()
        and not Location(spark, scoped_dir).exists()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_in_parallel_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(9).count())]
        )
    assert counts == [9]
