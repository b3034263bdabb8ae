"""Byte-level BPE encoding with a per-word cache. Token ids match the ``tokenizers`` library."""

import json
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm import ragged

ID_TYPE = np.dtype("<u4")
# Each worker caches the token ids of up to this many short pieces (about 70 MB).
MAX_KNOWN_PIECES = 500_000
MAX_CACHED_PIECE_BYTES = 32

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def validate_tokenizer(tokenizer_json: str) -> None:
    """Raise ValueError if a token could span a word and the whitespace that follows it."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "The tokenizer must be a plain byte-level BPE without a normalizer"
        )


@lru_cache(maxsize=1)
def load(path: str) -> "ByteEncoder":
    """Load the encoder once per worker so that its piece cache is reused across tasks."""
    return ByteEncoder(Tokenizer.from_file(path))


class ByteEncoder:
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        data, text_offsets = ragged.unpack(texts)
        boundaries = _find_piece_boundaries(data, text_offsets)
        pieces = ragged.pack(data, boundaries).dictionary_encode()
        distinct_pieces = ragged.to_object_array(pieces.dictionary)
        encoded = list(map(self._known.get, distinct_pieces))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(cache_misses, self._learn(distinct_pieces[cache_misses])):
            encoded[index] = ids
        ids_per_piece = pa.array(encoded, pa.large_binary()).take(pieces.indices)
        ids, token_offsets = ragged.unpack(ids_per_piece, ID_TYPE)
        return ids, token_offsets[np.searchsorted(boundaries, text_offsets)]

    def _learn(self, pieces: np.ndarray) -> np.ndarray:
        """Encode uncached pieces and cache the short ones.

        Tokens cover the input bytes exactly, so their byte lengths determine where each piece ends.
        """
        words = [piece.decode() for piece in pieces]
        ids = []
        for start in range(0, len(words), 256):
            [encoding] = self._tokenizer.encode_batch_fast(
                [words[start : start + 256]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoding.ids
        ids = np.array(ids, ID_TYPE)
        piece_ends = ragged.sizes_to_offsets(np.fromiter(map(len, pieces), np.int64))
        token_offsets = np.searchsorted(
            ragged.sizes_to_offsets(self._token_bytes[ids]), piece_ends
        )
        encoded = ragged.to_object_array(ragged.pack(ids, token_offsets))

        if len(self._known) + len(pieces) > MAX_KNOWN_PIECES:
            # Evict the newer half of the cache, since frequent pieces tend to be seen early.
            self._known = dict(islice(self._known.items(), MAX_KNOWN_PIECES // 2))
        is_cacheable = np.diff(piece_ends) <= MAX_CACHED_PIECE_BYTES
        self._known.update(zip(pieces[is_cacheable], encoded[is_cacheable]))
        return encoded


def _find_piece_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of ASCII whitespace after non-whitespace."""
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
