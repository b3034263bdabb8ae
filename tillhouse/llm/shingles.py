"""Build word shingle sets and rank the shingles of a corpus by ascending document frequency."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from tillhouse.llm import ragged
from tillhouse.llm.words import Words, hash_spans, hash_windows
from tillhouse.llm.workers import Columns, map_batches, map_partitions
from tillhouse.operators.joins import get_shuffle_partitions

# Target size of a fragment (hash bucket). A task counts one at a time, using roughly 100 MB.
SHINGLES_PER_FRAGMENT = 1 << 21
# A shingle found in this many documents of one batch is marked common and not counted further.
BATCH_FREQUENCY_THRESHOLD = 16

# Rank layout: 7 bits of frequency level, 24 bits of bucket id, and the low 32 bits of the hash.
_LEVEL_SHIFT = 56
_LEVELS_PER_DOUBLING = 4
_COMMON_SHINGLE_LEVEL = 127
_MAX_BUCKETS = 1 << 24
_HALF_WORD_BITS = np.uint64(32)


def compute_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets.

    ASCII letters are lowercased. A text with fewer than ``length`` words yields a single shingle,
    or none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    is_short = (words.counts > 0) & (words.counts < length)
    offsets = ragged.sizes_to_offsets(np.maximum(words.counts - length + 1, is_short))
    is_whole_text = np.repeat(is_short, np.diff(offsets))
    hashes = np.empty(offsets[-1], np.uint64)
    hashes[~is_whole_text] = hash_windows(words.hashes, length)[words.fits(length)]
    hashes[is_whole_text] = hash_spans(
        words.hashes, words.offsets[:-1][is_short], words.offsets[1:][is_short]
    )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = ragged.run_starts(hashes, ragged.parent_indices(offsets))
    return hashes[is_first], ragged.sizes_to_offsets(
        ragged.count_per_list(is_first, offsets)
    )


def summarize_shingle_sets(texts: DataFrame, length: int) -> DataFrame:
    """Map each ``doc_id`` and ``text`` to ``n_shingles`` and a 128-bit shingle set ``digest``."""

    def summarize_batch(doc_ids: pa.Array, batch: pa.Array) -> Columns:
        hashes, offsets = compute_shingle_sets(batch, length)
        digests = map(
            xxhash.xxh3_128_digest, ragged.to_object_array(ragged.pack(hashes, offsets))
        )
        return doc_ids, np.diff(offsets), list(digests)

    return map_batches(
        texts, summarize_batch, "doc_id bigint, n_shingles bigint, digest binary"
    )


def split_shingle_sets(texts: DataFrame, length: int, fragments: int) -> DataFrame:
    """Split each set by hash range into one row of ``shingles`` per ``fragment`` (bucket)."""

    def split_batch(doc_ids: pa.Array, batch: pa.Array) -> Columns:
        hashes, offsets = compute_shingle_sets(batch, length)
        doc_indices = ragged.parent_indices(offsets)
        buckets = _assign_buckets(hashes, fragments)
        segments = ragged.run_offsets(doc_indices, buckets)
        starts = segments[:-1]
        shingles = ragged.to_list_array(hashes.view(np.int64), segments)
        return doc_ids.take(doc_indices[starts]), buckets[starts], shingles

    return map_batches(
        texts, split_batch, "doc_id bigint, fragment int, shingles array<bigint>"
    )


def find_shared_shingles(texts: DataFrame, length: int, total: int) -> DataFrame:
    """Return ``doc_id`` and ``rank`` for each shingle that may also occur in another document.

    A shingle has the same rank in every document, and rarer shingles rank lower. Rank collisions
    can cause false positives but never false negatives. Most shingles occur only once, so they are
    shuffled only to the task that counts their bucket, packed at four bytes each.

    :param total: the sum of all shingle set sizes, which determines the number of buckets.
    """
    n_tasks = get_shuffle_partitions(texts.sparkSession)
    n_buckets = min(
        n_tasks * max(round(total / n_tasks / SHINGLES_PER_FRAGMENT), 1), _MAX_BUCKETS
    )
    blocks = map_batches(
        # Bucketing depends on batch contents, so a retried task must produce identical batches.
        texts.sortWithinPartitions("doc_id"),
        partial(_partition_shingles, length=length, fragments=n_buckets),
        "fragment int, doc_ids binary, counts binary, keys binary, common_keys binary",
    )
    partitioned = blocks.repartitionById(n_tasks, col("fragment") % n_tasks)
    return map_partitions(
        partitioned.sortWithinPartitions("fragment"),
        _rank_buckets,
        "doc_id bigint, rank bigint",
    )


def estimate_document_frequency(rank: Column) -> Column:
    """Estimate the number of documents that contain a shingle from its rank."""
    return F.pow(2.0, shiftright(rank, _LEVEL_SHIFT) / _LEVELS_PER_DOUBLING)


def _assign_buckets(hashes: np.ndarray, fragments: int) -> np.ndarray:
    buckets = (hashes >> _HALF_WORD_BITS) * np.uint64(fragments) >> _HALF_WORD_BITS
    return buckets.astype(np.min_scalar_type(fragments))


def _partition_shingles(
    doc_ids: pa.Array, texts: pa.Array, length: int, fragments: int
) -> Columns:
    """Pack a batch's shingles into one block per bucket.

    A common shingle would be a hot key, so its occurrences go to a bucket salted per batch. Its
    regular hash bucket only receives a marker that the shingle is common."""
    hashes, offsets = compute_shingle_sets(texts, length)
    doc_ids = doc_ids.to_numpy()
    sorted_hashes = np.sort(hashes)
    shifted = sorted_hashes[BATCH_FREQUENCY_THRESHOLD - 1 :]
    common = np.unique(shifted[shifted == sorted_hashes[: len(shifted)]])
    salted_bucket = xxhash.xxh3_64_intdigest(doc_ids.tobytes()) % fragments

    buckets = _assign_buckets(hashes, fragments)
    buckets[np.asarray(pc.is_in(hashes, pa.array(common)))] = salted_bucket
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    doc_indices = ragged.parent_indices(offsets)[order]
    runs = ragged.run_offsets(buckets, doc_indices)

    marker_buckets = np.append(
        _assign_buckets(common, fragments), np.full(len(common), salted_bucket)
    )
    marker_order = np.argsort(marker_buckets)
    bucket_ids = np.union1d(buckets[runs[:-1]], marker_buckets)

    def pack_blocks(values: np.ndarray, sorted_buckets: np.ndarray) -> pa.Array:
        return ragged.pack(
            values, np.append(np.searchsorted(sorted_buckets, bucket_ids), len(values))
        )

    return (
        bucket_ids,
        pack_blocks(doc_ids[doc_indices[runs[:-1]]], buckets[runs[:-1]]),
        pack_blocks(np.diff(runs).astype(np.int32), buckets[runs[:-1]]),
        pack_blocks(hashes[order].astype(np.uint32), buckets),
        pack_blocks(
            np.tile(common, 2)[marker_order].astype(np.uint32),
            marker_buckets[marker_order],
        ),
    )


def _rank_buckets(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
    runs = (
        (bucket_ids[start].as_py(), [column[start:end] for column in columns])
        for bucket_ids, *columns in batches
        for start, end in pairwise(ragged.run_offsets(bucket_ids.to_numpy()))
    )
    for bucket_id, parts in groupby(runs, itemgetter(0)):
        yield _rank_bucket(
            bucket_id, map(pa.concat_arrays, zip(*map(itemgetter(1), parts)))
        )


def _rank_bucket(bucket_id: int, blocks: Iterable[pa.Array]) -> Columns:
    doc_ids, counts, keys, common_keys = (
        ragged.unpack(packed, dtype)[0]
        for packed, dtype in zip(blocks, (np.int64, np.int32, np.uint32, np.uint32))
    )
    # Sorting each key packed with its document index is much faster than an argsort.
    entries = keys.astype(np.uint64) << _HALF_WORD_BITS
    entries |= np.repeat(np.arange(len(counts), dtype=np.uint32), counts)
    entries.sort()
    keys = (entries >> _HALF_WORD_BITS).astype(np.uint32)
    is_first = ragged.run_starts(keys)
    is_common = np.asarray(pc.is_in(keys, pa.array(common_keys)))
    is_shared = is_common | ~(is_first & np.roll(is_first, -1))

    keys = keys[is_shared]
    is_common = is_common[is_shared]
    frequencies = np.diff(ragged.run_offsets(keys))
    levels = np.repeat(np.log2(frequencies) * _LEVELS_PER_DOUBLING, frequencies).astype(
        np.int64
    )
    rank_prefixes = levels << _LEVEL_SHIFT | bucket_id << 32
    ranks = (
        np.where(is_common, _COMMON_SHINGLE_LEVEL << _LEVEL_SHIFT, rank_prefixes) | keys
    )
    return doc_ids[entries[is_shared].astype(np.uint32)], ranks
