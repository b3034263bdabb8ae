"""Decoders for encodings that can obscure a secret. Each maps decoded spans back to the source.

Bytes that are not valid UTF-8 are represented as Latin-1 text, one character per byte.
"""

import binascii
import bz2
import lzma
import re
import sys
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from html.entities import html5

import numpy as np
import zstandard

Span = tuple[int, int]

# HTML named entities for single ASCII characters, such as "quot;" and "equals;".
_NAMED_ENTITIES = {
    name: value
    for name, value in html5.items()
    if name.endswith(";") and len(value) == 1 and value.isascii()
}
_PERCENT_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")
_UNICODE_ESCAPE = re.compile(
    r"\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})"
    r"|%u([0-9A-Fa-f]{4})|&#[xX]([0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});"
    f"|&(?P<named>{'|'.join(_NAMED_ENTITIES)})"
    r"""|\\(?P<quoted>["'/\\])"""
    "|(?P<wide>[\uff01-\uff5e\u3000\U0001d400-\U0001d7ff])"
    "|(?P<invisible>[\u200b-\u200d\u2060\ufeff])"
)
# Matches the rest of a word and up to two more on the same line. A secret spans at most three
# words, including its key name and separator.
_ESCAPE_CONTEXT = re.compile(r"([^ \n]*)(?: +[^ \n]+){0,2}")
# ASCII encoded as UTF-16 in either byte order, as produced by Windows tools.
_UTF16 = re.compile(r"\x00(?:[\t-~]\x00){14,}")
# The shortest secret encodes to 20 characters. Full lines may wrap, as in MIME and PEM files.
_BASE64 = re.compile(r"[\w+/-]{20,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII)
# Unlike a long word, Base64 has non-lowercase characters after the first position.
_BASE64_HINT = re.compile(
    r"[\w+/-][A-Z0-9+/][\w+/-]{9}|[\w+/-]{10}[A-Z0-9+/]", re.ASCII
)
_STANDARD_ALPHABET = str.maketrans("-_", "+/", "=")
_LINE_BREAK = re.compile(r"\r?\n")
# Magic bytes of each compression format.
_COMPRESSED = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<zstd>\x28\xb5\x2f\xfd)"
    r"|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ\x00)"
)
_PRINTABLE_RUN = re.compile(r"[\x20-\x7e]{16}")
_INPUT_CHUNK_BYTES = 1024
# The Zstandard decompressor accepts no output limit, but a chunk this size expands to at most 2 MB.
_ZSTD_INPUT_CHUNK_BYTES = 64

# Text that matches none of these has nothing to decode. They behave the same in RE2 and Python.
ENCODING_PATTERNS = [
    pattern.pattern
    for pattern in (_PERCENT_ESCAPE, _UNICODE_ESCAPE, _BASE64_HINT, _COMPRESSED, _UTF16)
]


@dataclass(frozen=True)
class DecodedLayer:
    """Decoded text. ``locate`` maps a decoded span to the corresponding span of the source text."""

    encoding: str
    text: str
    locate: Callable[[int, int], Span]


def decode_layers(text: str, max_bytes: int) -> Iterator[DecodedLayer]:
    """Yield the layers from one decoding pass, decompressing at most ``max_bytes`` per stream."""
    yield from _decode_escaped_regions(
        text, "url", _PERCENT_ESCAPE, lambda found: chr(int(found[0][1:], 16))
    )
    yield from _decode_escaped_regions(
        text, "unicode", _UNICODE_ESCAPE, _decode_character
    )
    yield from _decode_base64_runs(text)
    yield from _decode_compressed_streams(text, max_bytes)
    yield from _decode_utf8(text)
    yield from _decode_utf16_runs(text)


def _decode_escaped_regions(
    text: str, encoding: str, pattern: re.Pattern, unescape: Callable[[re.Match], str]
) -> Iterator[DecodedLayer]:
    """Decode the words that contain escapes, along with their neighbouring words.

    The context is needed because a secret's key name may be plain text while its value is escaped.
    The rest of the line is excluded to avoid copying a long line into every layer.
    """
    regions, cursor = [], 0
    while found := pattern.search(text, cursor):
        start = (
            found.start()
            - _ESCAPE_CONTEXT.match(text[cursor : found.start()][::-1]).end()
        )
        if regions and start <= regions[-1][1]:
            start, _ = regions.pop()
        right_context = _ESCAPE_CONTEXT.match(text, found.end())
        regions.append((start, right_context.end()))
        cursor = right_context.end(1)
    return (
        _replace_escapes(encoding, text, *region, pattern, unescape)
        for region in regions
    )


def _replace_escapes(
    encoding: str,
    text: str,
    start: int,
    end: int,
    pattern: re.Pattern,
    unescape: Callable[[re.Match], str],
) -> DecodedLayer:
    """Decode ``text[start:end]``, replacing each escape with at most one character."""
    pieces, decoded_starts, source_spans, decoded_length = [], [], [], 0

    def append_piece(piece: str, source_span: Span) -> None:
        nonlocal decoded_length
        if piece:
            pieces.append(piece)
            decoded_starts.append(decoded_length)
            source_spans.append(source_span)
            decoded_length += len(piece)

    def to_source_span(offset: int) -> Span:
        index = bisect_right(decoded_starts, offset) - 1
        source_start, source_end = source_spans[index]
        source_start += offset - decoded_starts[index]
        return source_start, source_end if len(pieces[index]) == 1 else source_start + 1

    for found in pattern.finditer(text, start, end):
        append_piece(text[start : found.start()], (start, found.start()))
        append_piece(unescape(found), found.span())
        start = found.end()
    append_piece(text[start:end], (start, end))
    return DecodedLayer(
        encoding,
        "".join(pieces),
        lambda a, b: (to_source_span(a)[0], to_source_span(b - 1)[1]),
    )


def _decode_character(found: re.Match) -> str:
    value = found[found.lastindex]
    match found.lastgroup:
        case "quoted":
            return value
        case "named":
            return _NAMED_ENTITIES[value]
        case "wide":
            return unicodedata.normalize("NFKC", value)
        case "invisible":
            return ""
    code_point = int(value, 10 if found.lastgroup == "decimal" else 16)
    return chr(code_point) if code_point <= sys.maxunicode else "\ufffd"


def _decode_base64_runs(text: str) -> Iterator[DecodedLayer]:
    """Decode each Base64 run at all four alignments, since it may be prefixed by a path or name."""
    for run in _BASE64.finditer(text):
        if not _BASE64_HINT.search(run[0]):
            continue
        unwrapped = _replace_escapes(
            "base64", text, *run.span(), _LINE_BREAK, lambda _: ""
        )
        digits = unwrapped.text.translate(_STANDARD_ALPHABET)
        for skipped in range(4):
            end = len(digits) - ((len(digits) - skipped) % 4 == 1)
            decoded = binascii.a2b_base64(digits[skipped:end] + "==").decode("latin-1")
            content_matches = (
                pattern.search(decoded)
                for pattern in (_PRINTABLE_RUN, _COMPRESSED, _UTF16)
            )
            if any(content_matches) or any(_decode_utf8(decoded)):
                yield DecodedLayer(
                    "base64", decoded, partial(_base64_span, unwrapped, skipped)
                )


def _base64_span(digits: DecodedLayer, skipped: int, start: int, end: int) -> Span:
    return digits.locate(skipped + start * 4 // 3, skipped + (end * 4 + 2) // 3)


def _decode_compressed_streams(text: str, max_bytes: int) -> Iterator[DecodedLayer]:
    """Decompress embedded streams. Every decoded span maps to the whole compressed stream."""
    data = None
    for header in _COMPRESSED.finditer(text):
        data = data or memoryview(text.encode("latin-1", "replace"))
        content, consumed = _decompress(
            header.lastgroup, data[header.start() :], max_bytes
        )
        if content:
            stream_span = (header.start(), header.start() + consumed)
            yield DecodedLayer(
                header.lastgroup,
                content.decode("latin-1"),
                lambda *_, span=stream_span: span,
            )


def _decompress(codec: str, data: memoryview, max_bytes: int) -> tuple[bytearray, int]:
    """Return the content decompressed before any error, and the number of input bytes consumed."""
    content, consumed = bytearray(), 0
    with suppress(zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
        if codec == "zstd":
            decompressor = zstandard.ZstdDecompressor().decompressobj()
            while (
                consumed < len(data)
                and len(content) < max_bytes
                and not decompressor.eof
            ):
                chunk = data[consumed : consumed + _ZSTD_INPUT_CHUNK_BYTES]
                content += decompressor.decompress(chunk)[: max_bytes - len(content)]
                consumed += len(chunk) - len(decompressor.unused_data)
            return content, consumed
        zlib_or_gzip_factory = partial(zlib.decompressobj, zlib.MAX_WBITS | 32)
        factories = {"bzip2": bz2.BZ2Decompressor, "xz": lzma.LZMADecompressor}
        decompressor = factories.get(codec, zlib_or_gzip_factory)()
        while (
            consumed < len(data) and len(content) < max_bytes and not decompressor.eof
        ):
            chunk = data[consumed : consumed + _INPUT_CHUNK_BYTES]
            content += decompressor.decompress(chunk, max_bytes - len(content))
            consumed += len(chunk) - len(decompressor.unused_data)
    return content, consumed


def _decode_utf16_runs(text: str) -> Iterator[DecodedLayer]:
    """Decode UTF-16 runs. They are detected by null bytes and may extend one character each way."""
    for run in _UTF16.finditer(text):
        first = run.start() - 1 if run.start() else 1
        yield DecodedLayer(
            "utf-16", text[first : run.end() + 1 : 2], partial(_utf16_span, first)
        )


def _utf16_span(first: int, start: int, end: int) -> Span:
    return first + 2 * start, first + 2 * end - 1


def _decode_utf8(text: str) -> Iterator[DecodedLayer]:
    if text.isascii():
        return
    try:
        data = text.encode("latin-1")
        decoded = data.decode()
    except UnicodeError:
        return
    offsets = np.append(
        np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data)
    )
    yield DecodedLayer(
        "utf-8", decoded, lambda start, end: (int(offsets[start]), int(offsets[end]))
    )
