"""Tests for bronze ingestion from source folders on disk. The malformed lines are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    submitted_plans,
    write_files,
)
from tillhouse.operators import csv_records, quoted_lines
from tillhouse.operators.csv_records import LINES_PER_STRETCH, audit_files
from tillhouse.operators.quoted_lines import join_quoted_lines
from tillhouse.operators.temporal import as_of_join
from tillhouse.plans.bronze import union_landed_records, with_record_numbers, run_bronze
from tillhouse.queries.catalog import expand_sql_includes
from tillhouse.schemas import MALFORMED_TABLE, SOURCE_LINES_SCHEMA
from tillhouse.sources.csv_folder import MissingSourceError, read_lines, stream_lines


def test_line_numbers_follow_file_order_across_input_splits(
    spark, tmp_path, as_if_large
):
    files = {
        "b shop+é%20/achats.csv": [f"purchase {number}" for number in range(3000)],
        "a/old_clients.csv": ["header", "", "record"],
        "c/clients.csv/part-00000.csv": ["part"],
    }
    texts = {name: "\n".join(lines) for name, lines in files.items()}
    folder = write_files(
        tmp_path / "in box", texts | {"a/horaires.csv": "x", "readme.txt": "x"}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        actual = collect_sorted_rows(read_lines(spark, folder + "/"))
    name_overrides = {
        "c/clients.csv/part-00000.csv": "c/clients.csv/part-00000.csv#clients.csv"
    }
    expected_lines = [
        (name_overrides.get(name, name), line)
        for name in sorted(files)
        for line in files[name]
    ]
    assert actual == [(number, *line) for number, line in enumerate(expected_lines, 1)]


def test_ingesting_files_matches_ingesting_source_lines_table(
    spark, sample_dir, lake, tmp_path
):
    with connect_duckdb(sample_dir) as connection:
        files = connection.sql(
            """SELECT file_name, string_agg(line_text || chr(10), '' ORDER BY line_id)
               FROM source_lines GROUP BY file_name"""
        ).fetchall()
    landed_df = union_landed_records(
        run_bronze(write_files(tmp_path / "source", dict(files)), lake.bronze)
    )
    query = expand_sql_includes("SELECT * EXCLUDE (line_id) FROM {{bronze_ingest}}")
    assert_matches_sql(landed_df.drop("line_id"), sample_dir, query)


def test_preserves_raw_values_and_quarantines_malformed_lines(lake, tmp_path):
    files = {
        "clients.csv": '﻿pays,note,id_client,Pays\r\nNA," a, b ",007,x\r\n\r\n"open\r\n,,8\r\n',
        "achats.csv": "id_achat\n1,too many\n",
    }
    tables = run_bronze(write_files(tmp_path / "source", files), lake.bronze)
    customers_df = (
        tables["clients_raw"]
        .orderBy("src_ord")
        .select("id_client", "pays", "extra_fields")
    )
    assert list(map(tuple, customers_df.collect())) == [
        ("007", "NA", {"note": " a, b ", "Pays": "x"}),
        ("8", None, {"note": None, "Pays": None}),
    ]
    assert tables["achats_raw"].isEmpty()
    assert_same_rows(
        tables[MALFORMED_TABLE].collect(),
        [
            (2, "achats.csv", "achats", "1,too many"),
            (6, "clients.csv", "clients", '"open'),
        ],
    )


def test_missing_source_file_fails_before_writing(lake, tmp_path):
    with pytest.raises(MissingSourceError, match="achats.csv"):
        run_bronze(
            write_files(tmp_path / "source", {"clients.csv": "id_client\n1\n"}),
            lake.bronze,
        )
    assert not Path(lake.bronze.root).exists()


def test_reads_only_source_files_including_hidden_ones(spark, tmp_path):
    source_files = [
        "_achats.csv",
        ".clients.csv",
        "_late/achats.csv",
        ".a/_achats.csv",
        "achats.csv",
    ]
    ignored_files = [
        "old/achats.csv/part-notes.txt",
        "x/achats.csv/_temporary/0/part-1.csv",
        "_notes.csv",
    ]
    folder = write_files(
        tmp_path / "in", {name: name for name in source_files + ignored_files}
    )
    assert collect_sorted_rows(read_lines(spark, folder)) == [
        (number, name, name) for number, name in enumerate(sorted(source_files), 1)
    ]
    with pytest.raises(MissingSourceError, match="_late/achats.csv"):
        stream_lines(spark, folder)


def test_source_lines_are_matched_by_file_name_suffix(spark):
    names = ["old/achats.csv/part-notes.txt", "achats.csv/part-0.csv", "_achats.csv"]
    lines_df = create_df(
        spark,
        SOURCE_LINES_SCHEMA,
        [(i, name, "id_achat") for i, name in enumerate(names)],
    )
    assert collect_sorted_rows(audit_files(lines_df), "file_name") == [("_achats.csv",)]


def test_multiline_option_parses_quoted_newlines_across_input_splits(
    spark, lake, tmp_path, as_if_large
):
    rng, buffer = random.Random(1), io.StringIO()
    names = [
        "".join(rng.choices('ab,"\n\n\r ', k=rng.randint(1, 9))) for _ in range(1500)
    ]
    records = [(str(i), name, name[::-1]) for i, name in enumerate(names)]
    csv.writer(buffer).writerows([("id_client", "nom", "pays"), *records])
    files = {
        "clients.csv": buffer.getvalue(),
        "achats.csv": 'produit\n5" disk\n"a\nb"\n"open\nlast',
    }
    folder = write_files(tmp_path / "source", files)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        tables = run_bronze(folder, lake.bronze, multiline=True)
    landed_rows = collect_sorted_rows(
        tables["clients_raw"], "src_ord", "id_client", "nom", "pays"
    )
    assert [row[1:] for row in landed_rows] == records
    assert collect_sorted_rows(tables["achats_raw"], "produit") == [
        ('5" disk',),
        ("a\nb",),
        ("last",),
    ]
    assert collect_sorted_rows(tables[MALFORMED_TABLE], "line_text") == [('"open',)]
    assert run_bronze(folder, lake.bronze)[MALFORMED_TABLE].count() > 500


def test_lines_are_not_joined_when_quoted_field_exceeds_max_lines(spark):
    texts = ['"stray', "1", "2", 'x"', '"a', 'b"']
    lines_df = create_df(
        spark,
        SOURCE_LINES_SCHEMA,
        [(i, "achats.csv", text) for i, text in enumerate(texts)],
    )
    joined = collect_sorted_rows(
        join_quoted_lines(lines_df, max_lines=3), "line_id", "line_text"
    )
    assert joined == list(enumerate([*texts[:4], '"a\nb"']))


def test_only_lines_near_open_quote_are_shuffled_and_only_once(spark, monkeypatch):
    texts = ['1,"a, b"', "2,c"] * 2500
    long_record = ['3,"first', *['say ""more""', "more"] * 300, 'last"']
    texts[1000 : 1000 + len(long_record)] = long_record
    lines_df = create_df(
        spark,
        SOURCE_LINES_SCHEMA,
        [(i, "achats.csv", text) for i, text in enumerate(texts)],
    )
    join_input_counts = []

    def spy_as_of_join(events_df, *args):
        join_input_counts.append(events_df.count())
        return as_of_join(events_df, *args)

    monkeypatch.setattr(quoted_lines, "as_of_join", spy_as_of_join)
    records_df = join_quoted_lines(lines_df)

    assert max(join_input_counts) <= len(long_record) + 2 * LINES_PER_STRETCH
    assert "hashpartitioning" not in get_physical_plan(records_df)
    expected = list(enumerate(texts))
    expected[1000 : 1000 + len(long_record)] = [(1000, "\n".join(long_record))]
    assert collect_sorted_rows(records_df, "line_id", "line_text") == expected


def test_pruning_single_line_records_does_not_change_result(spark, monkeypatch):
    rng = random.Random(2)
    edge_cases = [
        '"open',
        'shut"',
        '"',
        '",x',
        'a","b',
        '5" disk',
        '""',
        "",
        "x\r",
        'y"\r',
        None,
    ]
    texts = [*edge_cases, *['1,"a,b"'] * 20, *["plain"] * 60]
    line_ids = sorted(rng.sample(range(-500, 5000), 4000))
    rows = [
        (line_id, rng.choice(["a.csv", "b.csv", None]), rng.choice(texts))
        for line_id in line_ids
    ]
    rows += [(6000, "a.csv", '"never shut'), (2**40, "a.csv", "far away")]
    lines_df = create_df(spark, SOURCE_LINES_SCHEMA, rows + rows[::50])
    monkeypatch.setattr(csv_records, "LINES_PER_STRETCH", 4)
    optimized_df = join_quoted_lines(lines_df, max_lines=6)
    assert "LeftAnti" in get_physical_plan(optimized_df)
    assert join_quoted_lines(lines_df.limit(0)).isEmpty()

    monkeypatch.setattr(quoted_lines, "MAX_OPEN_SHARE", 0)
    baseline_df = join_quoted_lines(lines_df, max_lines=6)
    assert "LeftAnti" not in get_physical_plan(baseline_df)
    assert collect_sorted_rows(optimized_df) == collect_sorted_rows(baseline_df)


def test_record_numbering_uses_single_shuffle_without_skew(spark, as_if_large):
    names = ["large.csv"] * 8 + ["small.csv", None]
    line_ids = [line_id for line_id in range(-300, 20_000) if line_id % 7] + [
        4,
        4,
        2**40,
    ]
    rows = [
        (line_id, names[line_id % 10], f"text {line_id}")
        for line_id in sorted(line_ids)
    ]
    landed_df = create_df(spark, "line_id bigint, file_name string, nom string", rows)
    with submitted_plans() as plans:
        numbered_df = with_record_numbers(landed_df)
    assert not any(
        "rangepartitioning" in line and "line_id" in line for line in _plan_lines(plans)
    )
    shuffles = [
        line
        for line in _plan_lines([get_physical_plan(numbered_df)])
        if "Exchange hash" in line
    ]
    assert sum("_place" in line for line in shuffles) == 2

    expected = [
        (name, number, row[2])
        for name in set(names)
        for number, row in enumerate((row for row in rows if row[1] == name), 1)
    ]
    assert_same_rows(numbered_df.collect(), expected)
    partition_counts = (
        numbered_df.groupBy(spark_partition_id()).agg(F.count("record_no")).collect()
    )
    assert max(count for _, count in partition_counts) < len(rows) / 3
    assert with_record_numbers(landed_df.limit(0)).isEmpty()


def _plan_lines(plans):
    return [line for plan in plans for line in plan.splitlines()]
