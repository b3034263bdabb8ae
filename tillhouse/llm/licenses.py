"""License notice detection using conditional compression.

A candidate block is the text around license keywords. It is compressed once without a dictionary,
and once with each template as a raw Zstandard dictionary: the more of a template it contains, the
more bytes are saved. The top-ranked templates are then diffed against the block word by word to
confirm a match and report changes in wording. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from functools import lru_cache, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from tillhouse.llm.documents import normalized_text
from tillhouse.llm.license_texts import TEMPLATES, Template
from tillhouse.llm.workers import Columns, with_batch_columns

# Every template must contain one of these keywords. The pattern behaves the same in RE2 and Python.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|permission|redistribut|unencumbered|reserved|commons"
    r"|\b(?:apache|bsd|bsl|cc0?\b|epl|gfdl|[al]?gpl|mpl)"
)
# Templates are tried in rank order until this many are confirmed, then the best match is chosen.
MAX_CANDIDATES = 4
# Minimum fraction of matching words, in both the template and the matched span.
MIN_MATCH_RATIO = 0.8

_LICENSE_KEYWORDS = re.compile(LICENSE_KEYWORD_PATTERN, re.ASCII)
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
# Words that do not help identify a license, and spelling variants to normalize.
_STOP_WORDS = frozenset("a an of terms the v version".split())
_CANONICAL_SPELLINGS = {
    "agplv": "agpl",
    "gplv": "gpl",
    "https": "http",
    "lgplv": "lgpl",
    "licence": "license",
    "licenced": "licensed",
}
_CHARACTERS_PER_WORD = 12
# Skip matches too short to be words, and keep the hash tables small enough to use on every block.
_COMPRESSION = {"strategy": zstandard.STRATEGY_LAZY2, "min_match": 6, "hash_log": 12}
_CODE_BYTES = 8


class Notice(NamedTuple):
    """A confirmed license notice spanning ``[start, end)``, in code points.

    ``saved_bytes`` is the compression saving from using its template as a dictionary. ``missing``
    lists the phrases found only in the template, and ``added`` those found only in the text.
    ``similarity`` is 1 when both are empty.
    """

    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]


class _Word(NamedTuple):
    text: str
    start: int
    end: int


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add a ``notices`` column with every ``Notice`` in ``text``, in order and without overlaps.

    Matching ignores case, punctuation, line breaks and comment markers. Null or empty text has no
    notices. Ties between templates are broken by compression saving, then by template order. Rows
    are scanned independently, without deduplication. Other columns pass through, and an existing
    ``notices`` column is replaced.
    """
    without_keywords = [
        template.text
        for template in templates
        if not _LICENSE_KEYWORDS.search(template.text)
    ]
    if without_keywords:
        raise ValueError(
            f"No block would be a candidate for the template {without_keywords[0]!r}"
        )
    return with_batch_columns(
        docs,
        partial(_scan_batch, templates=tuple(templates)),
        [normalized_text()],
        "notices array<struct<license: string, start: bigint, end: bigint, saved_bytes: int,"
        " similarity: double, missing: array<string>, added: array<string>>>",
    )


class LicenseScanner:
    """Scans text for license notices, using a prebuilt compression dictionary per template."""

    def __init__(self, templates: Sequence[Template] = TEMPLATES):
        self._plain = _build_compressor(b"")
        self._references = [_Reference(template, self._plain) for template in templates]
        max_template_words = max(
            (len(reference.words) for reference in self._references), default=1
        )
        self._reach = round(max_template_words / MIN_MATCH_RATIO)

    def scan(self, text: str) -> list[Notice]:
        notices = []
        for words in self._candidate_regions(text):
            # Blocks overlap by the maximum match length, so a notice that starts in the first half
            # of a block is fully contained in that block.
            cursor = 0
            while cursor < len(words):
                block = words[cursor : cursor + 2 * self._reach]
                cursor += (
                    self._reach if cursor + len(block) < len(words) else len(block)
                )
                next_block_start = (
                    words[cursor].start if cursor < len(words) else len(text)
                )
                notices += [
                    notice
                    for notice in self._notices_in(block)
                    if notice.start < next_block_start
                ]
                while (
                    notices
                    and cursor < len(words)
                    and words[cursor].start < notices[-1].end
                ):
                    cursor += 1
        return notices

    def rank(self, words: Sequence[str]) -> list[tuple[int, "_Reference"]]:
        """Return ``(saved_bytes, reference)`` for each template that saves bytes, best first.

        Each saving is weighted by its ratio to the template's saving on its own text, so a full
        match of a short template outranks a few phrases from a long one.
        """
        block = _encode_words(words)
        baseline_size = len(self._plain.compress(block))
        savings = [
            (baseline_size - len(r.compressor.compress(block)), r)
            for r in self._references
        ]
        candidates = [
            (saved_bytes, reference)
            for saved_bytes, reference in savings
            if saved_bytes > 0
        ]
        return sorted(
            candidates, key=lambda entry: -(entry[0] ** 2) / entry[1].own_saving
        )

    def _candidate_regions(self, text: str) -> Iterator[list[_Word]]:
        margin = self._reach * _CHARACTERS_PER_WORD // 2
        regions = []
        for keyword_match in _LICENSE_KEYWORDS.finditer(text):
            start = max(keyword_match.start() - margin, 0)
            if regions and start <= regions[-1][1]:
                start = regions.pop()[0]
            regions.append((start, keyword_match.end() + margin))
        return (_tokenize(text, start, end) for start, end in regions)

    def _notices_in(self, block: Sequence[_Word]) -> list[Notice]:
        """Find the best confirmed notice in a block, then recurse on the words to either side."""
        words = [word.text for word in block]
        if not _LICENSE_KEYWORDS.search(" ".join(words)):
            return []
        ranking = self.rank(words)
        block_text = _join_words(words)
        matches = (
            r.confirm(block, saved_bytes)
            for saved_bytes, r in ranking
            if r.has_decisive_words(block_text)
        )
        confirmed = list(islice(filter(None, matches), MAX_CANDIDATES))
        if not confirmed:
            return []
        _, best = max(confirmed, key=lambda match: match[0])
        left = [word for word in block if word.end <= best.start]
        right = [word for word in block if word.start >= best.end]
        return [*self._notices_in(left), best, *self._notices_in(right)]


class _Reference:
    def __init__(self, template: Template, baseline: zstandard.ZstdCompressor):
        self.license = template.license
        self.words = _normalized_words(template.text)
        self.decisive = [
            _join_words(_normalized_words(text))
            for text in template.decisive or [template.text]
        ]
        block = _encode_words(self.words)
        self.compressor = _build_compressor(_encode_words(self.words, filler=b"\1"))
        self.own_saving = max(
            len(baseline.compress(block)) - len(self.compressor.compress(block)), 1
        )

    def has_decisive_words(self, text: str) -> bool:
        return all(phrase in text for phrase in self.decisive)

    def confirm(
        self, block: Sequence[_Word], saved_bytes: int
    ) -> tuple[int, Notice] | None:
        """Return ``(score, notice)`` if the block matches this template, otherwise ``None``.

        The score is the number of matching words minus the number of differing words.
        """
        words = [word.text for word in block]
        runs = self._agreeing_runs(words)
        matched_count = sum(run.size for run in runs)
        start, end = runs[0].b, runs[-1].b + runs[-1].size
        if matched_count < MIN_MATCH_RATIO * max(len(self.words), end - start):
            return None
        if not self.has_decisive_words(_join_words(words[start:end])):
            return None

        missing = []
        added = []
        template_cursor = 0
        block_cursor = start
        for template_index, block_index, size in [*runs, (len(self.words), end, 0)]:
            missing.append(" ".join(self.words[template_cursor:template_index]))
            added.append(" ".join(words[block_cursor:block_index]))
            template_cursor = template_index + size
            block_cursor = block_index + size
        total_count = len(self.words) + end - start
        span = block[start].start, block[end - 1].end
        changes = (list(filter(None, differences)) for differences in (missing, added))
        notice = Notice(
            self.license, *span, saved_bytes, 2 * matched_count / total_count, *changes
        )
        return matched_count - (total_count - 2 * matched_count), notice

    def _agreeing_runs(self, words: Sequence[str]) -> list[Match]:
        """Return runs of matching words, trimming short, distant chance matches from both ends."""

        def is_spurious(run: Match, neighbour: Match) -> bool:
            return abs(run.b - neighbour.b) - abs(run.a - neighbour.a) > 3 * run.size

        runs = SequenceMatcher(
            None, self.words, words, autojunk=False
        ).get_matching_blocks()[:-1]
        while len(runs) > 1 and is_spurious(runs[0], runs[1]):
            del runs[0]
        while len(runs) > 1 and is_spurious(runs[-1], runs[-2]):
            del runs[-1]
        return runs


def _tokenize(text: str, start: int, end: int) -> list[_Word]:
    words = []
    for match in _WORD.finditer(text, start, end):
        word = match[0].lower().removesuffix(".0")
        if word not in _STOP_WORDS:
            words.append(_Word(_CANONICAL_SPELLINGS.get(word, word), *match.span()))
    return words


def _normalized_words(text: str) -> list[str]:
    return [word.text for word in _tokenize(text, 0, len(text))]


def _join_words(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _encode_words(words: Sequence[str], filler: bytes = b"\0") -> bytes:
    """Encode words as fixed-width, incompressible hashes.

    In plain text, a one-line notice saves so few bytes that entropy coding can mask the saving.
    The output is padded with ``filler`` because Zstandard starts no match in the last eight bytes.
    """
    return (
        b"".join(xxhash.xxh3_64_digest(word.encode()) for word in words)
        + filler * _CODE_BYTES
    )


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


_get_scanner = lru_cache(maxsize=1)(LicenseScanner)


def _scan_batch(texts: pa.Array, templates: tuple[Template, ...]) -> Columns:
    notices = [[]] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, LICENSE_KEYWORD_PATTERN)):
        notices[row] = _get_scanner(templates).scan(texts[row].as_py())
    return [notices]
