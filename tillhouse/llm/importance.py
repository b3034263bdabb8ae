"""Select documents similar to a target set using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
Generative models over hashed unigrams and bigrams are fitted on the target and raw corpora. A
document's weight is its likelihood ratio under the two, and the Gumbel top-k trick performs
weighted sampling without replacement. Texts are scanned three times and never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.llm import ragged
from tillhouse.llm.crowds import Crowds
from tillhouse.llm.documents import normalized_text
from tillhouse.llm.words import PUNCTUATION_BYTE_CLASSES, Words, hash_windows
from tillhouse.llm.workers import Columns, map_partitions, with_batch_columns
from tillhouse.operators.quantiles import OrderStatistics
from tillhouse.runtime import materialize

NUM_BUCKETS = 1 << 16
MAX_TARGET_DOCUMENTS = 50_000
# Pseudo-counts per bucket, which shrink the ratio towards 1 for buckets with little data.
SMOOTHING = 100.0
# Weight every document as if it had this many n-grams, to avoid length bias.
EXAMPLE_NGRAMS = 512
# Minimum mean log ratio for a document to count as similar to the target.
MIN_LOG_RATIO = -0.25

_REPEATED_WORD = np.uint64(1)


def sample_target_ids(
    labels: DataFrame, max_documents: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Sample by hash the ``doc_id`` of at most ``max_documents`` rows with ``quality`` 1."""
    positives = labels.filter((col("quality") == 1) & col("doc_id").isNotNull())
    # Downsample first so that the final limit task does not receive a full top-k per partition.
    draw = _deterministic_uniform("target")
    fraction = (2 * max_documents + 100) / max(positives.count(), 1)
    sampled = (
        positives.select("doc_id")
        .filter(draw < fraction)
        .orderBy(draw)
        .limit(max_documents)
    )
    return broadcast(sampled.distinct())


def fit_log_ratios(
    docs: DataFrame,
    target_ids: DataFrame,
    buckets: int = NUM_BUCKETS,
    smoothing: float = SMOOTHING,
) -> np.ndarray:
    """Compute the log ratio of target probability to raw probability for each hash bucket.

    The raw corpus is all of ``docs``. The target is the subset whose ``doc_id`` is in
    ``target_ids``, which must be unique. If there is no target text, every log ratio is 0. Both
    models count a duplicate cluster as about one text, so that duplication does not bias scores.
    """
    labeled_docs = docs.select("doc_id", "text").join(
        target_ids.select("doc_id", lit(True).alias("in_target")), "doc_id", "left"
    )
    partial_counts = map_partitions(
        labeled_docs.select(normalized_text(), col("in_target").isNotNull()),
        partial(
            _count_ngrams,
            buckets=buckets,
            crowds=Crowds.of(docs, PUNCTUATION_BYTE_CLASSES),
        ),
        "bucket int, raw double, target double",
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toArrow()
    )
    seen_buckets, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )
    log_ratios = np.zeros(buckets)
    if target_counts.any():
        scaled_target = target_counts * (raw_counts.sum() / target_counts.sum())
        log_ratios[seen_buckets] = np.log(
            (scaled_target + smoothing) / (raw_counts + smoothing)
        )
    return log_ratios


def with_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``n_ngrams``, their mean ``log_ratio`` over the whole text, and the ``log_weight``.

    Texts that are null or have no words get 0 n-grams and a null ``log_ratio`` and ``log_weight``.
    Other columns pass through unless their names collide with the added columns.
    """
    scored_docs = with_batch_columns(
        docs,
        partial(_mean_log_ratios, log_ratios=log_ratios),
        [normalized_text()],
        "n_ngrams bigint, log_ratio double",
    )
    return scored_docs.withColumn("log_weight", col("log_ratio") * EXAMPLE_NGRAMS)


def resample(
    weighted_docs: DataFrame, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Add ``sample_key`` (log weight plus Gumbel noise) and flag the top ``size`` rows as ``kept``.

    ``size`` defaults to the number of documents that reach ``MIN_LOG_RATIO``, so a clean corpus is
    kept in full. The noise is a hash of ``seed`` and ``doc_id`` (even if null), so it is
    deterministic across retries. Rows tied at the cutoff, such as duplicates, are all kept. Rows
    with a null weight are never sampled. The cutoff is exact and requires no sort.
    """
    sample_key = col("log_weight") - log(-log(_deterministic_uniform(seed)))
    keyed_docs = materialize(
        weighted_docs.withColumn("sample_key", sample_key), "weighed"
    )
    if size is None:
        size = keyed_docs.filter(col("log_ratio") >= MIN_LOG_RATIO).count()
    key_stats = OrderStatistics(keyed_docs, "sample_key")
    if min(size, key_stats.count) <= 0:
        return keyed_docs.withColumn("kept", lit(False))
    [cutoff] = key_stats.at_ranks([max(key_stats.count - size, 0)]).values()
    return keyed_docs.withColumn(
        "kept", coalesce(col("sample_key") >= cutoff, lit(False))
    )


def _deterministic_uniform(seed: int | str) -> Column:
    """Return a uniform value strictly between 0 and 1, determined by ``seed`` and ``doc_id``."""
    return (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52


def _hashed_ngrams(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram.

    Any word that repeats the previous word maps to one sentinel token. Otherwise, consecutive
    repetition would be spread over too many buckets to detect.
    """
    unigrams = np.where(
        ragged.run_starts(words.hashes, words.owners), words.hashes, _REPEATED_WORD
    )
    bigram_mask = words.fits(2)
    hashes = np.concatenate([unigrams, hash_windows(unigrams, 2)[bigram_mask]])
    text_idx = np.concatenate([words.owners, words.owners[1:][bigram_mask]])
    return (hashes % np.uint64(buckets)).astype(np.int64), text_idx


def _count_ngrams(
    batches: Iterator[list[pa.Array]], buckets: int, crowds: Crowds
) -> Iterator[Columns]:
    raw_counts, target_counts = np.zeros((2, buckets))
    for texts, in_target in batches:
        words = Words.of(texts, PUNCTUATION_BYTE_CLASSES)
        weights = crowds.weights(words)
        ngrams, text_idx = _hashed_ngrams(words, buckets)
        raw_counts += np.bincount(ngrams, weights[text_idx], buckets)
        target_counts += np.bincount(
            ngrams, (weights * np.asarray(in_target))[text_idx], buckets
        )
    seen_buckets = np.flatnonzero(raw_counts)
    yield seen_buckets, raw_counts[seen_buckets], target_counts[seen_buckets]


def _mean_log_ratios(texts: pa.Array, log_ratios: np.ndarray) -> Columns:
    ngrams, text_idx = _hashed_ngrams(
        Words.of(texts, PUNCTUATION_BYTE_CLASSES), len(log_ratios)
    )
    counts = np.bincount(text_idx, minlength=len(texts))
    sums = np.bincount(text_idx, log_ratios[ngrams], len(texts))
    return counts, pa.array(sums / np.maximum(counts, 1), mask=counts == 0)
