"""Read a folder of source CSV files as text lines with sequential IDs."""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
    xxhash64,
)

from tillhouse.filesystem import Location, is_hidden
from tillhouse.operators.ordering import with_running_sums
from tillhouse.operators.quoted_lines import join_quoted_lines
from tillhouse.runtime import materialize, create_scratch_dir
from tillhouse.schemas import DATASETS

_CSV_LISTING_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
_SUFFIX_PATTERN = "|".join(
    re.escape(dataset.file_suffix) for dataset in DATASETS.values()
)
# A large export arrives as a folder named like a source file. Each part file has its own header.
_PART_FILE_PATTERN = r"/part-[0-9][^/]*\.csv"
_SOURCE_FILE_PATTERN = f"(?:{_SUFFIX_PATTERN})(?:{_PART_FILE_PATTERN})?$"
# Staging directories where output committers keep uncommitted files.
_STAGING_DIR_PATTERN = re.compile(
    r"(?:^|/)(?:_temporary|__magic[^/]*|\.spark-staging-[^/]*)/"
)
_COPY_PREFIX = "copy-of-"


class MissingSourceError(FileNotFoundError):
    """The source folder is missing, has no files for a dataset, or contains unreadable files."""


def read_lines(spark: SparkSession, folder: str, multiline: bool = False) -> DataFrame:
    """Read all customer and purchase files as ``line_id``, ``file_name`` and ``line_text`` rows.

    Files are listed recursively and read as UTF-8, with names relative to ``folder``. Part files
    get their export's suffix appended, as in ``achats.csv/part-0.csv#achats.csv``.

    :param multiline: allow line breaks in quoted fields. Each row is then a complete CSV record.
    """
    root = _require_source_folder(spark, folder)
    reader = spark.read.options(
        **_CSV_LISTING_OPTIONS, **({"lineSep": "\n"} if multiline else {})
    )
    hidden_paths = list_hidden_source_files(root)
    files_to_copy = [
        name for name in hidden_paths if is_hidden(name.rpartition("/")[2])
    ]
    uris_in_hidden_dirs = [
        (root / name).uri for name in hidden_paths if name not in files_to_copy
    ]
    line_dfs = [
        _with_file_metadata(
            reader.text([folder, *uris_in_hidden_dirs]), _relative_file_path(root)
        )
    ]
    if files_to_copy:
        scratch_dir = Location(spark, create_scratch_dir(spark, "hidden-files"))
        copy_uris = [
            _copy_hidden_file(root, name, scratch_dir) for name in files_to_copy
        ]
        original_name = regexp_replace(
            _relative_file_path(scratch_dir), f"{_COPY_PREFIX}([^/]*)$", "$1"
        )
        line_dfs.append(_with_file_metadata(reader.text(copy_uris), original_name))
    lines_df = assign_line_ids(reduce(DataFrame.union, line_dfs))
    return join_quoted_lines(lines_df) if multiline else lines_df


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the source files, each within one batch. Pass every batch to ``assign_line_ids``."""
    check_no_hidden_source_files(spark, folder)
    reader = spark.readStream.options(**_CSV_LISTING_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(
        reader.text(folder), _relative_file_path(Location(spark, folder))
    )


def list_hidden_source_files(root: Location) -> list[str]:
    """List the source files that Spark skips because the file or a parent folder is hidden."""
    return [
        name
        for name in root.descendants()
        if re.search(_SOURCE_FILE_PATTERN, name)
        and any(map(is_hidden, name.split("/")))
        and not _STAGING_DIR_PATTERN.search(name)
        and (root / name).is_file()
    ]


def check_no_hidden_source_files(spark: SparkSession, folder: str) -> None:
    """Raise on hidden source files, which a stream cannot read and would silently skip."""
    if hidden_paths := list_hidden_source_files(_require_source_folder(spark, folder)):
        raise MissingSourceError(
            f"A stream cannot read names that start with _ or a point: rename {', '.join(hidden_paths)}"
        )


def assign_line_ids(lines_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign sequential IDs to freshly scanned lines, ordered by file name and position in file.

    A large file is split into blocks, and only the task that scans a block sees its lines in
    order. Each line is therefore materialized with its position in that task, and a running sum
    of block sizes converts this to an ID that does not depend on how the files were split.
    """
    block_keys = ["file_name", "block_start"]
    scanned_df = materialize(
        lines_df.withColumn("position", monotonically_increasing_id()), "lines"
    )
    blocks_df = scanned_df.groupBy(*block_keys).agg(
        count("*").alias("size"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    block_hash = xxhash64(*block_keys)
    offset = col("lines_so_far") - col("last") + (first_id - 1)
    offsets_df = with_running_sums(
        blocks_df, {"lines_so_far": col("size")}, block_keys
    ).select(block_hash.alias("block_hash"), "first", "last", offset.alias("shift"))
    # Hashes take far less broadcast memory than file names. The range check rules out collisions.
    join_condition = (block_hash == col("block_hash")) & expr(
        "position BETWEEN first AND last"
    )
    return scanned_df.join(materialize(offsets_df, "blocks"), join_condition).select(
        (col("position") + col("shift")).alias("line_id"), "file_name", "line_text"
    )


def _require_source_folder(spark: SparkSession, folder: str) -> Location:
    root = Location(spark, folder)
    if not root.exists():
        raise MissingSourceError(f"There is no source folder {folder}")
    return root


def _copy_hidden_file(root: Location, name: str, scratch_dir: Location) -> str:
    """Copy a hidden file to a visible name, since Spark skips it even when given its exact path."""
    parent, separator, file_name = name.rpartition("/")
    target = scratch_dir / f"{parent}{separator}{_COPY_PREFIX}{file_name}"
    (root / name).copy_to(target)
    return target.uri


def _relative_file_path(root: Location) -> Column:
    encoded_path = regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(root.absolute_path().rstrip("/")) + 2))


def _with_file_metadata(text_df: DataFrame, file_name: Column) -> DataFrame:
    """Filter to lines from source files and add each line's file name and block start offset."""
    return text_df.filter(
        col("_metadata.file_path").rlike(_SOURCE_FILE_PATTERN)
    ).select(
        regexp_replace(
            file_name, f"({_SUFFIX_PATTERN}){_PART_FILE_PATTERN}$", "$0#$1"
        ).alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )
