"""Vectorized pre-tokenization and merging for a lowercasing BPE with an end-of-word suffix."""

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm import ragged
from tillhouse.llm.words import Words, build_byte_classes

# The normalizers and pre-tokenizer pattern that a supported tokenizer must use.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# ASCII, plus the Latin and Cyrillic letters that compose and lowercase identically in every Unicode
# version. Text with only these characters and no apostrophes can be split by byte class alone.
_SIMPLE_TEXT_PATTERN = "^[!-&(-~À-ÖØ-öø-įı-žЀ-џ]*$"
_SIMPLE_BYTE_CLASSES = build_byte_classes(marks=string.punctuation, lone=string.digits)
# Vectorized merging takes one step per byte of the longest word, so longer words are merged
# individually.
_MAX_MERGED_TOGETHER = 48
_NO_MERGE = np.iinfo(np.int32).max


class WordBpe:
    """A BPE encoder that produces the same ids as ``tokenizers`` for a given ``definition``."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _check_supported(config)
        self._tokenizer = Tokenizer.from_str(definition)
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = "|".join(map(re.escape, self._special_ids)) or "(?!)"
        self._around_special = re.compile(f"({special_pattern})")

        model = config["model"]
        vocab = model["vocab"] | self._special_ids
        self.tokens = pa.array(sorted(vocab, key=vocab.get), pa.large_string())
        self._alphabet = _byte_alphabet()
        self._byte_ids = np.array(
            [
                [vocab[c + end] for c in self._alphabet]
                for end in ("", model["end_of_word_suffix"])
            ]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        )
        self._merged_pairs = pa.array(self._pair(merges[:, 0], merges[:, 1]))
        self._merge_results = merges[:, 2]

    def split(self, chunks: pa.LargeStringArray) -> pa.LargeListArray:
        """Split whitespace-delimited chunks of text into normalized words.

        Special tokens are kept verbatim as single words; no other word can collide with one.
        """
        is_simple = np.asarray(pc.match_substring_regex(chunks, _SIMPLE_TEXT_PATTERN))
        for token in self._special_ids:
            is_simple = is_simple & ~np.asarray(pc.match_substring(chunks, token))
        words = Words.of(pc.utf8_lower(chunks.filter(is_simple)), _SIMPLE_BYTE_CLASSES)
        fallback = [
            self._split_one(chunk)
            for chunk in ragged.to_object_array(chunks.filter(~is_simple))
        ]
        simple_words = ragged.to_list_array(words.values, words.offsets)
        return ragged.interleave(
            is_simple, simple_words, pa.array(fallback, simple_words.type)
        )

    def merge(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Apply the BPE merges and return the token ids of each word."""
        is_special = pc.is_in(
            words, pa.array(list(self._special_ids), pa.large_string())
        )
        is_short = pc.binary_length(words).to_numpy() <= _MAX_MERGED_TOGETHER
        can_batch = is_short & ~np.asarray(is_special)
        merged = self._merge_together(words.filter(can_batch))
        fallback = [
            self._merge_one(word)
            for word in ragged.to_object_array(words.filter(~can_batch))
        ]
        return ragged.interleave(can_batch, merged, pa.array(fallback, merged.type))

    def _split_one(self, chunk: str) -> list[str]:
        words = []
        for index, part in enumerate(self._around_special.split(chunk)):
            if index % 2:
                words.append(part)
                continue
            normalized = self._tokenizer.normalizer.normalize_str(part)
            spans = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            words += [normalized[start:end] for _, (start, end) in spans]
        return words

    def _merge_one(self, word: str) -> list[int]:
        if word in self._special_ids:
            return [self._special_ids[word]]
        byte_encoded = word.encode().decode("latin-1").translate(self._alphabet)
        return [token.id for token in self._tokenizer.model.tokenize(byte_encoded)]

    def _merge_together(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode a batch, merging each unfinished word's leftmost lowest-rank pair per step."""
        data, offsets = ragged.unpack(words)
        is_word_end = np.zeros(len(data), bool)
        is_word_end[offsets[1:] - 1] = True
        symbols = self._byte_ids[is_word_end.view(np.uint8), data]
        is_removed = np.zeros(len(data), bool)

        def get_pair_ranks(active: np.ndarray, left: np.ndarray) -> np.ndarray:
            pairs = self._pair(
                symbols[active[left]], symbols[active.take(left + 1, mode="wrap")]
            )
            ranks = (
                pc.index_in(pairs, self._merged_pairs).fill_null(_NO_MERGE).to_numpy()
            )
            return np.where(is_word_end[active[left]], _NO_MERGE, ranks).astype(
                np.int64
            )

        active, lengths = np.arange(len(data)), np.diff(offsets)
        ranks = get_pair_ranks(active, active)
        while len(active):
            starts = ragged.sizes_to_offsets(lengths)[:-1]
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(active)), starts)
            can_merge = best >> 32 != _NO_MERGE
            left = best[can_merge] & 0xFFFF_FFFF
            merge_positions = active[left]
            symbols[merge_positions] = self._merge_results[ranks[left]]
            is_removed[active[left + 1]] = True

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[left + 1] = False
            active, ranks, lengths = (
                active[keep_mask],
                ranks[keep_mask],
                lengths[can_merge] - 1,
            )
            left = left - starts[can_merge] + ragged.sizes_to_offsets(lengths)[:-1]
            changed = np.concatenate([left - 1, left])
            ranks[changed] = get_pair_ranks(active, changed)
        counts = ragged.count_per_list(~is_removed, offsets)
        return ragged.to_list_array(
            symbols[~is_removed].astype(np.int32), ragged.sizes_to_offsets(counts)
        )

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * len(self.tokens) + right


def _byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    unused_code_points = iter(range(256, 512))
    visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return "".join(
        chr(byte if visible[byte] else next(unused_code_points)) for byte in range(256)
    )


def _check_supported(config: dict) -> None:
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or pre_tokenizers[0].get("pattern") != {"Regex": _WORD_PATTERN}
        or not config["model"].get("end_of_word_suffix")
        or config["decoder"]
    ):
        raise ValueError(
            "The tokenizer must be a lower-casing byte-level BPE with word ends"
        )
