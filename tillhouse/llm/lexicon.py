"""BPE encoding and decoding, with a precomputed lexicon of frequent words to speed up encoding.

Spark counts the words in the corpus. The most frequent ones are compiled with their token ids into
a finite-state transducer that each worker memory-maps. Encoding looks up each word and falls back
to BPE merges on a miss, so the lexicon affects performance but never the token ids.
"""

from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tillhouse.llm import ragged
from tillhouse.llm.documents import normalized_text
from tillhouse.llm.transducer import Transducer
from tillhouse.llm.word_bpe import WordBpe
from tillhouse.llm.words import Words
from tillhouse.llm.workers import Columns, distribute, map_batches, with_batch_columns
from tillhouse.operators.quantiles import OrderStatistics
from tillhouse.runtime import materialize, scratch_scope

LEXICON_WORDS = 150_000
MAX_LEXICON_WORD_BYTES = 48


@dataclass(frozen=True)
class Lexicon:
    """The ``SparkFiles`` names that executors use to load the tokenizer and the transducer."""

    tokenizer_name: str
    transducer_name: str


@scratch_scope()
def build_lexicon(
    docs: DataFrame, tokenizer_file: str, size: int = LEXICON_WORDS
) -> Lexicon:
    """Build a lexicon of up to ``size`` of the most frequent words in the corpus.

    Words tied across the cutoff are all excluded. The cutoff count is computed as an order
    statistic, which avoids collecting every partition's candidates in a single task.

    :param tokenizer_file: driver-local path to a ``tokenizers`` BPE model with end-of-word suffixes.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_bytes()
    bpe = WordBpe(tokenizer_json.decode())
    tokenizer_name = distribute(spark, "tokenizer.json", tokenizer_json)

    def count_words(texts: pa.Array) -> Columns:
        pieces, piece_indices = Words.of(texts).dictionary
        words_by_piece = _load_bpe(tokenizer_name).split(pieces)
        words = words_by_piece.values.dictionary_encode()
        occurrences = np.repeat(
            np.bincount(piece_indices), np.diff(words_by_piece.offsets)
        )
        return words.dictionary, np.bincount(words.indices, occurrences).astype(
            np.int64
        )

    word_counts = materialize(
        map_batches(
            docs.select(normalized_text()), count_words, "word string, count bigint"
        )
        .filter(octet_length("word") <= MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        "word-counts",
    )
    order_stats = OrderStatistics(word_counts, "count")
    frequent_words = word_counts
    if order_stats.count > size:
        [cutoff_count] = order_stats.at_ranks([order_stats.count - size - 1]).values()
        frequent_words = word_counts.filter(col("count") > cutoff_count)
    words = (
        frequent_words.select("word")
        .toArrow()["word"]
        .combine_chunks()
        .cast(pa.large_string())
    )
    entries = zip(
        ragged.to_object_array(words.view(pa.large_binary())),
        bpe.merge(words).to_pylist(),
    )
    transducer_bytes = Transducer.compile(entries).to_bytes()
    return Lexicon(tokenizer_name, distribute(spark, "lexicon.fst", transducer_bytes))


def encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add an ``ids`` column with the token ids of each ``text``, without truncation.

    Special tokens are emitted only where they appear literally in the text. Null, empty or blank
    text produces an empty array. Rows are encoded independently, without deduplication. Other
    columns pass through, and an existing ``ids`` column is replaced.
    """
    return with_batch_columns(
        docs,
        lambda texts: [_encode_batch(texts, lexicon)],
        [normalized_text()],
        "ids array<int>",
    )


def decode(encoded: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``decoded`` column with the tokens of ``ids`` joined by spaces.

    End-of-word suffixes and special tokens are kept. Null and unknown ids are skipped, and a null
    array is treated as empty.
    """
    return with_batch_columns(
        encoded,
        lambda ids: [_decode_batch(ids, lexicon)],
        [col("ids")],
        "decoded string",
    )


def round_trip(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids = _encode_batch(texts, lexicon)
        return ids, _decode_batch(ids, lexicon)

    return with_batch_columns(
        docs, encode_and_decode, [normalized_text()], "ids array<int>, decoded string"
    )


def _decode_batch(ids: pa.Array, lexicon: Lexicon) -> pa.LargeStringArray:
    vocab = _load_bpe(lexicon.tokenizer_name).tokens
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    in_vocab = (flat_ids >= 0) & (flat_ids < len(vocab))
    counts = ragged.count_per_list(
        in_vocab, ragged.sizes_to_offsets(ids.value_lengths().fill_null(0))
    )
    token_lists = ragged.to_list_array(
        vocab.take(flat_ids[in_vocab]), ragged.sizes_to_offsets(counts)
    )
    return pc.binary_join(token_lists, pa.scalar(" ", vocab.type))


def _encode_batch(texts: pa.Array, lexicon: Lexicon) -> pa.LargeListArray:
    """Encode a batch, splitting each distinct piece and looking up each distinct word only once."""
    bpe = _load_bpe(lexicon.tokenizer_name)
    pieces = Words.of(texts)
    distinct_pieces, piece_indices = pieces.dictionary
    words_by_piece = bpe.split(distinct_pieces)
    words = words_by_piece.values.dictionary_encode()

    in_lexicon, lexicon_ids = _load_transducer(lexicon.transducer_name).look_up(
        words.dictionary
    )
    word_ids = ragged.interleave(
        in_lexicon, lexicon_ids, bpe.merge(words.dictionary.filter(~in_lexicon))
    )
    piece_ids = ragged.concat_lists(
        word_ids.take(words.indices), words_by_piece.offsets.to_numpy()
    )
    return ragged.concat_lists(piece_ids.take(piece_indices), pieces.offsets)


@lru_cache(maxsize=1)
def _load_bpe(name: str) -> WordBpe:
    return WordBpe(Path(SparkFiles.get(name)).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def _load_transducer(name: str) -> Transducer:
    return Transducer.open(SparkFiles.get(name))
