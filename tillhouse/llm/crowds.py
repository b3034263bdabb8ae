"""Downweight duplicates so that each cluster counts as about one text in corpus statistics.

If one text makes up a third of the rows, it dominates any model fitted on the corpus. Each text
therefore gets a few MinHash keys over its word shingles, most of which exact and near duplicates
share (Broder, "On the Resemblance and Containment of Documents", 1997). Spark counts the keys over
all texts, and each text is weighted by the inverse of its median key count. No text is dropped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm import ragged
from tillhouse.llm.documents import normalized_text
from tillhouse.llm.words import WHITESPACE_BYTE_CLASSES, Words, extend, hash_windows
from tillhouse.llm.workers import Columns, map_batches

KEYS_PER_TEXT = 8
WINDOW_WORDS = 5
# Clusters below this fraction of the rows do not skew a model. At most KEYS_PER_TEXT / MIN_SHARE
# keys can reach it, so the driver and tasks hold at most 80,000 keys regardless of corpus size.
MIN_SHARE = 1e-4


@dataclass(frozen=True)
class Crowds:
    """Frequent MinHash ``keys`` and the ``sizes`` of their duplicate clusters."""

    keys: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, docs: DataFrame, byte_classes: bytes = WHITESPACE_BYTE_CLASSES
    ) -> "Crowds":
        """Find large duplicate clusters in ``docs``, splitting words by ``byte_classes``."""

        def compute_keys(texts: pa.Array) -> Columns:
            _, keys = _compute_sketches(Words.of(texts, byte_classes))
            return [keys.ravel()]

        counts = (
            map_batches(docs.select(normalized_text()), compute_keys, "key bigint")
            .groupBy("key")
            .count()
        )
        frequent_keys = counts.filter(col("count") > max(MIN_SHARE * docs.count(), 1))
        return cls(*(column.to_numpy() for column in frequent_keys.toArrow().columns))

    def weights(self, words: Words) -> np.ndarray:
        """Return the weight of each text in a batch. Texts shorter than one shingle get 1."""
        text_idx, keys = _compute_sketches(words)
        key_idx = pc.index_in(keys.ravel(), pa.array(self.keys)).fill_null(
            len(self.keys)
        )
        sizes = np.append(self.sizes, 1)[key_idx.to_numpy()].reshape(keys.shape)
        weights = np.ones(len(words.counts))
        weights[text_idx] = 1 / np.sort(sizes, axis=0)[KEYS_PER_TEXT // 2]
        return weights


def _compute_sketches(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of texts that have a shingle, and a column of MinHash keys for each."""
    is_full_window = words.fits(WINDOW_WORDS)
    shingle_hashes = hash_windows(words.hashes, WINDOW_WORDS)[is_full_window]
    text_idx = words.owners[: len(is_full_window)][is_full_window]
    text_starts = ragged.run_offsets(text_idx)[:-1]
    keys = np.empty((KEYS_PER_TEXT, len(text_starts)), np.uint64)
    for i in range(KEYS_PER_TEXT):
        shingle_hashes = extend(shingle_hashes, np.uint64(i))
        keys[i] = np.minimum.reduceat(shingle_hashes, text_starts)
    return text_idx[text_starts], keys.view(np.int64)
