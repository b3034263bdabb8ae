"""Word splitting and n-gram hashing for batches of texts, using flat arrays."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm import ragged

# A word is a run of bytes of the same class. GAP bytes are separators and belong to no word;
# each LONE byte is a word by itself.
GAP, LETTER, MARK, LONE = range(4)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_classes(marks: str = "", lone: str = "") -> bytes:
    """Build a byte-to-class lookup table. ASCII whitespace is GAP; unlisted bytes are LETTER."""
    byte_classes = bytearray([LETTER] * 256)
    for characters, byte_class in (
        (string.whitespace, GAP),
        (marks, MARK),
        (lone, LONE),
    ):
        for byte in characters.encode("ascii"):
            byte_classes[byte] = byte_class
    return bytes(byte_classes)


WHITESPACE_BYTE_CLASSES = build_byte_classes()
PUNCTUATION_BYTE_CLASSES = build_byte_classes(marks=string.punctuation)


@dataclass(frozen=True)
class Words:
    """All words in a batch, in order. ``starts`` and ``ends`` are byte offsets into the whole
    batch, and text ``i`` contains the words ``offsets[i]:offsets[i + 1]``."""

    values: pa.LargeStringArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_classes: bytes = WHITESPACE_BYTE_CLASSES
    ) -> "Words":
        data, text_offsets = ragged.unpack(texts)
        classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
        is_boundary = np.append(ragged.run_starts(classes) | (classes == LONE), True)
        is_boundary[text_offsets] = True
        in_word = classes != GAP
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        values = ragged.pack(data[in_word], ragged.sizes_to_offsets(ends - starts))
        return cls(
            values.view(pa.large_string()),
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return ragged.parent_indices(self.offsets)

    @cached_property
    def dictionary(self) -> tuple[pa.LargeStringArray, np.ndarray]:
        """The dictionary encoding: the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        distinct_words, indices = self.dictionary
        encoded = ragged.to_object_array(distinct_words.view(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )[indices]

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the sliding windows of ``length`` words that lie within one text."""
        end_text_indices = self.owners[length - 1 :]
        return self.owners[: len(end_text_indices)] == end_text_indices


def extend(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with the hash of its next element."""
    return (hashes ^ (hashes >> np.uint64(29))) * _ODD_MULTIPLIER + next_hashes


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` elements."""
    num_windows = max(len(hashes) - length + 1, 0)
    window_hashes = hashes[:num_windows]
    for step in range(1, length):
        window_hashes = extend(window_hashes, hashes[step : step + num_windows])
    return window_hashes


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of elements. Spans must be non-empty and should be short."""
    span_hashes = hashes[starts]
    for step in range(1, (ends - starts).max(initial=0)):
        active = np.flatnonzero(starts + step < ends)
        span_hashes[active] = extend(span_hashes[active], hashes[starts[active] + step])
    return span_hashes
