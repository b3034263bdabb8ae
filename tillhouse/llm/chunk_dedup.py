"""Passage-level deduplication using content-defined chunking.

A rolling gear hash (Xia et al., "Ddelta", 2014) is computed over each text's non-whitespace bytes.
A chunk ends after every word whose hash is the minimum of some sliding window of words. Boundaries
therefore depend only on nearby text, and an insertion does not shift distant ones. Unlike bitmask
chunking, this yields at least one boundary per window, so long passages are always detected.

Each chunk is assigned to the lowest ``doc_id`` with its digest. This is a plain aggregation with a
map-side combine and no join on digests, so a common passage does not become a hot key.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, min_by, when

from tillhouse.llm import ragged
from tillhouse.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    normalized_text,
)
from tillhouse.llm.words import Words, extend, hash_spans
from tillhouse.llm.workers import Columns, map_batches, with_batch_columns
from tillhouse.operators.columns import column, make_unique_name

_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
# Each byte shifts the 32-bit hash by four bits, so only the last eight bytes affect it.
_GEAR_SHIFT = 4
_GEAR_BYTES = 32 // _GEAR_SHIFT


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunking and passage removal.

    With the defaults, a repeated 50-word passage is always removed, except for a few words at
    either end, and a passage under 34 words is kept.

    :param window_words: size of the sliding window used to pick minimum-hash boundaries; also the
        maximum chunk length.
    :param lead_words: number of preceding context words included in a chunk's digest. Without
        them, short chunks would match by chance throughout a large corpus.
    :param min_words: minimum length, including context, of a run of duplicate chunks to remove.
    :param within_documents: also remove passages that occur earlier in the same document.
    """

    window_words: int = 8
    lead_words: int = 6
    min_words: int = 34
    within_documents: bool = False


@dataclass(frozen=True)
class Chunks:
    """The chunks of a batch of texts. ``leads`` and ``ends`` delimit the word range covered by each
    digest, and text ``i`` has the chunks ``offsets[i]:offsets[i + 1]``."""

    words: Words
    leads: np.ndarray
    ends: np.ndarray
    digests: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, chunking: ChunkingConfig) -> "Chunks":
        words = Words.of(texts)
        bounds = np.append(
            0, np.flatnonzero(_find_chunk_boundaries(words, chunking.window_words)) + 1
        )
        starts, ends = bounds[:-1], bounds[1:]
        text_idx = words.owners[starts]
        leads = np.maximum(starts - chunking.lead_words, words.offsets[text_idx])
        digests = hash_spans(words.hashes, leads, ends)
        return cls(
            words,
            leads,
            ends,
            digests,
            text_idx,
            np.searchsorted(starts, words.offsets),
        )

    def first_in_text(self) -> np.ndarray:
        """Return, for each chunk, the index of the first chunk in its text with the same digest."""
        keys = extend(self.digests, self.owners.astype(np.uint64))
        _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
        return first_idx[inverse]


def chunk_digests(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and distinct ``digest``, with its first ``chunk`` index."""
    return map_batches(
        select_id_and_text(docs),
        partial(_distinct_digests, chunking=chunking),
        "doc_id bigint, chunk int, digest bigint",
    )


def remove_repeated_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a lower ``doc_id``.

    Adds ``n_removed_words`` and ``removed_spans`` (end-exclusive code point offsets into the
    original text). A passage is removed with its trailing whitespace, so a full duplicate becomes
    empty. All other text is unchanged, and nulls are preserved. Rows that share an id are
    deduplicated with ``deduplicate_by_id``; rows with a null id are left as is. Other columns pass
    through unless their names collide with the added columns.
    """
    docs = deduplicate_by_id(docs)
    owned_col = make_unique_name("own_chunks", docs.columns, "_")
    own_chunks = (
        chunk_digests(docs.filter(col("doc_id").isNotNull()), chunking)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), min_by("chunk", "doc_id").alias("chunk"))
        # Repartition first: a task has few chunks per document, so a map-side combine is no help.
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("chunk").alias(owned_col))
    )
    joined = docs.join(own_chunks, "doc_id", "left").select(
        *map(column, docs.columns), owned_col
    )
    deduped_col = make_unique_name("shortened", joined.columns, "_")
    result = with_batch_columns(
        joined,
        partial(_remove_passages_batch, chunking=chunking),
        [
            when(col("doc_id").isNotNull(), normalized_text()).otherwise(""),
            coalesce(owned_col, array()),
        ],
        f"{deduped_col} string, n_removed_words bigint,"
        " removed_spans array<struct<start: bigint, end: bigint>>",
    )
    return result.withColumn("text", coalesce(deduped_col, "text")).drop(
        owned_col, deduped_col
    )


def gear_hashes(words: Words) -> np.ndarray:
    """Compute the rolling hash ``h = (h << 4) + gear[byte]`` at each word end, reset per text."""
    data, byte_offsets = ragged.unpack(words.values)
    ends = byte_offsets[1:]
    bytes_seen = ends - byte_offsets[words.offsets[words.owners]]
    hashes = np.zeros(len(words), np.uint32)
    for lag in range(_GEAR_BYTES):
        gears = _GEAR[data.take(ends - 1 - lag, mode="clip")] << np.uint32(
            _GEAR_SHIFT * lag
        )
        hashes += gears * (lag < bytes_seen)
    return hashes


def _find_chunk_boundaries(words: Words, window_size: int) -> np.ndarray:
    """Return a boolean mask that marks the last word of each chunk."""
    hashes = gear_hashes(words)
    is_full_window = words.fits(window_size)
    shifts = [
        slice(offset, offset + len(is_full_window)) for offset in range(window_size)
    ]
    min_hashes = np.minimum.reduce([hashes[shift] for shift in shifts])
    is_boundary = np.zeros(len(words), bool)
    for shift in shifts:
        is_boundary[shift] |= is_full_window & (hashes[shift] == min_hashes)
    is_boundary[words.offsets[1:][words.counts > 0] - 1] = True
    return is_boundary


def _distinct_digests(
    doc_ids: pa.Array, texts: pa.Array, chunking: ChunkingConfig
) -> Columns:
    chunks = Chunks.of(texts, chunking)
    first_idx = np.flatnonzero(chunks.first_in_text() == np.arange(len(chunks.ends)))
    text_idx = chunks.owners[first_idx]
    chunk_idx = first_idx - chunks.offsets[text_idx]
    return doc_ids.take(text_idx), chunk_idx, chunks.digests[first_idx].view(np.int64)


def _find_repeated_spans(
    chunks: Chunks, own_chunks: pa.ListArray, chunking: ChunkingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Merge duplicate chunks into spans and keep those with at least ``min_words`` words.

    Returns the start and exclusive end word index of each span.
    """
    is_owned = np.zeros(len(chunks.ends), bool)
    base_offsets = np.repeat(chunks.offsets[:-1], own_chunks.value_lengths().to_numpy())
    is_owned[base_offsets + own_chunks.flatten().to_numpy()] = True
    is_duplicate = ~(
        is_owned if chunking.within_documents else is_owned[chunks.first_in_text()]
    )

    leads = chunks.leads[is_duplicate]
    ends = chunks.ends[is_duplicate]
    is_span_start = ragged.run_starts(chunks.owners[is_duplicate])
    is_span_start[1:] |= leads[1:] > ends[:-1]
    starts = leads[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    meets_min_length = ends - starts >= chunking.min_words
    return starts[meets_min_length], ends[meets_min_length]


def _remove_passages_batch(
    texts: pa.Array, own_chunks: pa.ListArray, chunking: ChunkingConfig
) -> Columns:
    chunks = Chunks.of(texts, chunking)
    words = chunks.words
    span_starts, span_ends = _find_repeated_spans(chunks, own_chunks, chunking)
    text_idx = words.owners[span_starts]
    data, text_offsets = ragged.unpack(texts)
    word_starts = np.append(words.starts, len(data))
    byte_spans = np.column_stack(
        [
            word_starts[span_starts],
            np.minimum(word_starts[span_ends], text_offsets[text_idx + 1]),
        ]
    )

    deduped = [None] * len(texts)
    spans = [[]] * len(texts)
    group_offsets = ragged.run_offsets(text_idx)
    for first, end in zip(group_offsets, group_offsets[1:]):
        row = text_idx[first]
        bounds = [
            text_offsets[row],
            *byte_spans[first:end].ravel(),
            text_offsets[row + 1],
        ]
        segments = [
            str(data[start:stop], "utf-8") for start, stop in zip(bounds, bounds[1:])
        ]
        offsets = np.cumsum([len(segment) for segment in segments]).tolist()
        deduped[row], spans[row] = "".join(segments[::2]), list(
            zip(offsets[::2], offsets[1::2])
        )
    n_removed_words = np.bincount(text_idx, span_ends - span_starts, len(texts)).astype(
        np.int64
    )
    return deduped, n_removed_words, spans
