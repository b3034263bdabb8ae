"""Pack documents into fixed-length token sequences by concatenating and splitting them.

The first pass tokenizes each document and records its offset within its partition. A prefix sum
over the partition totals converts that to an offset in the global token stream, which the second
pass splits into sequences. Only the last sequence can be partial, and computing the offsets does
not shuffle any token ids.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.llm import byte_bpe, ragged
from tillhouse.llm.documents import select_id_and_text
from tillhouse.llm.workers import Columns, distribute, map_partitions
from tillhouse.runtime import materialize

SEQUENCE_LENGTH = 1024

_ID_BYTES = byte_bpe.ID_TYPE.itemsize


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = 0
) -> DataFrame:
    """Return one boundary record per piece, the part of a document that falls in one sequence.

    A piece holds ``length`` of the ``doc_tokens`` tokens of document ``doc_id``, beginning at
    position ``start``, and is placed at ``offset`` in sequence ``sequence_id``. Its ``ids`` are
    little-endian uint32 values. Every document ends with ``end_id``, so null or empty text yields
    only that token. All rows are packed in read order, including those with null or duplicate ids.
    Other columns are ignored, and an empty input returns no pieces.

    :param tokenizer_file: driver-local path to a byte-level BPE file in ``tokenizers`` format.
    """
    if length < 1:
        raise ValueError("A sequence must have room for at least one id")
    tokenizer_json = Path(tokenizer_file).read_bytes()
    byte_bpe.validate_tokenizer(tokenizer_json.decode())
    tokenizer_name = distribute(docs.sparkSession, "tokenizer.json", tokenizer_json)
    encoded = map_partitions(
        select_id_and_text(docs),
        partial(_encode_partition, tokenizer_name=tokenizer_name, end_id=end_id),
        "doc_id bigint, ids binary, doc_tokens bigint, local_start bigint",
    )
    # Materialize so both passes see the same partitions, even if executors are lost in between.
    encoded = materialize(
        encoded.withColumn("partition", spark_partition_id()), "tokens"
    )

    preceding = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        encoded.groupBy("partition")
        .agg(F.sum("doc_tokens").alias("total"))
        .select(
            "partition",
            coalesce(F.sum("total").over(preceding), lit(0)).alias("before"),
        )
    )
    # Small enough to broadcast: one row per first-pass task.
    return _split_at_sequence_boundaries(
        encoded.join(broadcast(partition_offsets), "partition"), length
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, padded ``ids`` and piece ``boundaries`` for each ``sequence_id``.

    A short sequence is padded to ``length``, unless its token count is a power of two.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(length).cast("int")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, byte_bpe.ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, padded_length * _ID_BYTES, padding).alias("ids"),
        transform("pieces", lambda record: record.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_partition(
    batches: Iterator[list[pa.Array]], tokenizer_name: str, end_id: int
) -> Iterator[Columns]:
    batch_start = 0
    for doc_ids, texts in batches:
        ids, offsets = byte_bpe.load(SparkFiles.get(tokenizer_name)).encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield doc_ids, ragged.pack(ids, offsets), np.diff(
            offsets
        ), batch_start + offsets[:-1]
        batch_start += len(ids)


def _split_at_sequence_boundaries(encoded: DataFrame, length: int) -> DataFrame:
    def int_div(dividend: Column, divisor: int) -> Column:
        return call_function("div", dividend, lit(divisor))

    doc_start = col("before") + col("local_start")
    # Taking the length of ids here makes Spark fetch them once per document, not once per piece.
    doc_end = doc_start + int_div(octet_length("ids"), _ID_BYTES)
    sequence_ids = explode(
        sequence(int_div(doc_start, length), int_div(doc_end - 1, length))
    )
    sequence_start = col("sequence_id") * length
    piece_start = greatest(doc_start, sequence_start)
    start = piece_start - doc_start
    size = least(doc_end, sequence_start + length) - piece_start
    ids = substring(
        "ids", (start * _ID_BYTES + 1).cast("int"), (size * _ID_BYTES).cast("int")
    )
    return encoded.withColumn("sequence_id", sequence_ids).select(
        "doc_id",
        start.alias("start"),
        size.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
    )
