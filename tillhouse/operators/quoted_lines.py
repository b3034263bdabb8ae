"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Whether a line starts inside quotes depends on all preceding lines, which is why CSV readers parse
such a file in a single task. Here the file stays partitioned: each line containing a quote is
reduced to a quote-state transition, and running aggregates propagate the state through the file.

This requires shuffles, so it is applied only to the chunks of a file in which a quote may be open.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.csv_text import ends_inside_quotes
from tillhouse.operators.csv_records import line_chunk_id
from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.operators.ordering import with_running_max, with_running_sums
from tillhouse.operators.temporal import as_of_join
from tillhouse.runtime import materialize
from tillhouse.schemas import SOURCE_LINES_SCHEMA

# A quote that stays open for more lines than this is treated as unmatched.
MAX_RECORD_LINES = 100_000
# If a larger fraction of chunks may have an open quote, filtering out the rest is not worth the cost.
MAX_OPEN_SHARE = 0.5


def join_quoted_lines(lines: DataFrame, max_lines: int = MAX_RECORD_LINES) -> DataFrame:
    """Return one row per CSV record, keyed by the ``line_id`` of its first line.

    ``lines`` must have been split on line feeds only. A carriage return is stripped at the end of a
    record and preserved elsewhere. If a quote does not close within ``max_lines``, its lines are
    not merged, so the first is malformed and the others are not lost with it.
    """
    complete, candidates = _split_off_single_line_records(
        lines.select(*SOURCE_LINES_SCHEMA.names)
    )
    with_state = as_of_join(
        candidates,
        _compute_quote_states(candidates),
        "file_name",
        "line_id",
        "from_line",
        "after_line",
    )
    starts_in_quotes = coalesce("inside", lit(False))
    tagged = with_state.select(
        *SOURCE_LINES_SCHEMA.names,
        when(
            starts_in_quotes | _opens_quote(), struct("file_name", "after_line")
        ).alias("record"),
        (starts_in_quotes & ~_quote_stays_open()).alias("closes"),
    )
    tagged = materialize(tagged, "marked-lines")
    fragments = tagged.filter(col("record").isNotNull())
    is_complete = bool_or("closes") & (count("*") <= max_lines)
    closed_records = (
        fragments.groupBy("record")
        .agg(F.min("line_id").alias("first"), is_complete.alias("is_whole"))
        .filter("is_whole")
    )
    sorted_lines = sort_array(collect_list(struct("line_id", "line_text")))["line_text"]
    merged = (
        lookup(fragments, closed_records, "record", spread_by="line_id")
        .groupBy(coalesce("first", "line_id"), "file_name")
        .agg(array_join(sorted_lines, "\n"))
        .toDF(*SOURCE_LINES_SCHEMA.names)
    )
    single_lines = tagged.filter(col("record").isNull()).select(
        *SOURCE_LINES_SCHEMA.names
    )
    records = complete.union(single_lines).union(materialize(merged, "joined-lines"))
    return records.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))


def _split_off_single_line_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into known single-line records and candidates for multiline records.

    All lines are returned as candidates if the split would exclude few of them or need a shuffle.
    """
    observation = Observation()
    may_be_open = col("may_be_open")
    chunks = _summarize_chunks(lines).observe(
        observation, avg(may_be_open.cast("int")).alias("share")
    )
    open_chunks = materialize(
        chunks.filter(may_be_open).select("stretch"), "open-stretches"
    )
    if (observation.get["share"] or 0) > MAX_OPEN_SHARE or not fits_broadcast(
        open_chunks
    ):
        return lines.limit(0), lines
    complete, candidates = (
        lines.join(broadcast(open_chunks), line_chunk_id() == col("stretch"), how)
        for how in ("left_anti", "left_semi")
    )
    return complete, materialize(candidates, "open-lines")


def _summarize_chunks(lines: DataFrame) -> DataFrame:
    """Flag each chunk (``stretch``) as ``may_be_open`` if a quote may be open at a line break in it
    or just before it. No record crosses the boundary of an unflagged chunk."""
    line_id = col("line_id")
    opening = col("opening")
    closing = col("closing")
    closes_quote = col("line_text").contains('"') & ~_quote_stays_open()
    last_quote_lines = lines.groupBy("file_name", line_chunk_id().alias("stretch")).agg(
        F.max(when(_opens_quote(), line_id)).alias("opening"),
        F.max(when(closes_quote, line_id)).alias("closing"),
    )
    chunks = materialize(last_quote_lines, "stretches")
    # A line that closes an open quote and opens none ends outside quotes, whatever its initial state.
    end_states = chunks.filter(opening.isNotNull() | closing.isNotNull()).select(
        "file_name",
        (col("stretch") + 1).alias("from_stretch"),
        opening.eqNullSafe(greatest(opening, closing)).alias("left_open"),
    )
    with_state = as_of_join(
        chunks, end_states, "file_name", "stretch", "from_stretch", "left_open"
    )
    may_be_open = opening.isNotNull() | coalesce("left_open", lit(False))
    return with_state.select("stretch", may_be_open.alias("may_be_open"))


def _compute_quote_states(lines: DataFrame) -> DataFrame:
    """Compute the quote state as of each ``from_line``: whether lines start ``inside`` quotes, and
    ``after_line``, the last line with a quote that ended a record, used as a per-file record key.
    """
    line_id = col("line_id")
    opens = col("opens")
    stays_open = col("stays_open")
    transitions = lines.filter(col("line_text").contains('"')).select(
        "file_name",
        line_id,
        _opens_quote().alias("opens"),
        _quote_stays_open().alias("stays_open"),
    )
    window_args = {"order_by": ["line_id"], "within": ["file_name"]}
    # Each line either preserves the quote state, flips it, or resets it to a fixed value.
    with_flips = with_running_sums(
        transitions, {"flips": (opens & ~stays_open).cast("int")}, **window_args
    )
    reset_state = struct(line_id, (opens.cast("int") + col("flips")).alias("state"))
    with_resets = with_running_max(
        with_flips, "fixed", when(opens == stays_open, reset_state), **window_args
    )
    in_quotes = (zeroifnull(col("fixed.state")) + col("flips")) % 2 == 1
    states = with_running_max(
        with_resets, "after_line", when(~in_quotes, line_id), **window_args
    )
    return states.select(
        "file_name",
        (line_id + 1).alias("from_line"),
        "after_line",
        in_quotes.alias("inside"),
    )


def _opens_quote() -> Column:
    return ends_inside_quotes(col("line_text"))


def _quote_stays_open() -> Column:
    return ends_inside_quotes(concat(lit('"'), "line_text"))
