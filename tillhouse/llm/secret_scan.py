"""Detect and redact credentials in text, including those inside nested encodings.

The search is breadth-first from the original text. Each queue entry is scanned and then decoded by
one layer (URL, Unicode, base64 or compression), until decoding yields nothing new. Every finding
is mapped back through its layers to a span of the original text. No shuffle is required.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillhouse.llm.documents import normalized_text
from tillhouse.llm.layers import ENCODING_PATTERNS, DecodedLayer, Span, decode_layers
from tillhouse.llm.workers import Columns, with_batch_columns

REDACTION_MARKER = "[SECRET]"
# Decoded output is capped at MAX_EXPANSION * len(text) + EXTRA_DECODE_BUDGET characters. Only
# input such as a decompression bomb hits the cap, and it is reported as not fully decoded.
MAX_EXPANSION = 32
EXTRA_DECODE_BUDGET = 1 << 24


class Rule(NamedTuple):
    """A ``before`` regex followed by a ``secret`` regex matching ``min_length`` or more characters."""

    kind: str
    before: str
    secret: str
    min_length: int


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        12,
    ),
    Rule("access", "", r"AKIA[A-Z0-9]{14,}", 18),
    Rule("hex", "", r"[0-9a-f]{16,}", 16),
)


class Finding(NamedTuple):
    """A detected secret. ``start`` and ``end`` (exclusive) are code point offsets into the original
    text. ``layers`` lists the encodings around the secret, outermost first."""

    kind: str
    start: int
    end: int
    layers: list[str]


_PATTERNS = [re.compile(f"{rule.before}({rule.secret})", re.ASCII) for rule in RULES]
_PREFILTER_PATTERN = "|".join(
    [*(pattern.pattern for pattern in _PATTERNS), *ENCODING_PATTERNS]
)
_KIND_ORDER = {rule.kind: index for index, rule in enumerate(RULES)}


def find_secrets(
    docs: DataFrame, marker: str = REDACTION_MARKER, whole_match: bool = False
) -> DataFrame:
    """Add ``secrets`` (a list of ``Finding``), ``fully_decoded`` and ``redacted_text`` columns.

    Findings are sorted by start offset, then in ``RULES`` order. Plaintext findings of the same
    kind never overlap, but others may; overlapping findings are replaced by a single ``marker``.
    Null or empty text has no findings and is left unchanged. Rows are scanned independently,
    including duplicates. Other columns pass through unless they share a name with an added column.

    :param whole_match: if true, an assignment's finding starts at its key, such as ``password``.
        Otherwise it covers only the value, so the key is preserved in the redacted text.
    """
    scanned = with_batch_columns(
        docs,
        partial(_scan_batch, marker=marker, whole_match=whole_match),
        [normalized_text()],
        "secrets array<struct<kind: string, start: bigint, end: bigint, layers: array<string>>>,"
        " fully_decoded boolean, redacted_text string",
    )
    return scanned.withColumn("redacted_text", coalesce("redacted_text", "text"))


def scan(text: str, whole_match: bool = False) -> tuple[list[Finding], bool]:
    """Return the findings in a text and its decoded layers, and whether it was fully decoded."""
    matches: dict[tuple[str, int, int], Sequence[DecodedLayer]] = {}
    budget = MAX_EXPANSION * len(text) + EXTRA_DECODE_BUDGET
    seen_contents, seen_occurrences = {text}, set()

    def mark_if_new(path: Sequence[DecodedLayer]) -> bool:
        """Record a layer as seen and return whether it is new.

        The same content at the same span means a cycle, or two decodings applied in either order.
        Resolving the span costs one step per layer, so it is only done for repeated content.
        """
        content = path[-1].text
        if content not in seen_contents:
            seen_contents.add(content)
            return True
        n_seen = len(seen_occurrences)
        seen_occurrences.add((content, _to_original_span(path, (0, len(content)))))
        return len(seen_occurrences) > n_seen

    queue = deque([(text, ())])
    while queue:
        content, layers = queue.popleft()
        for kind, span in _find_matches(content, whole_match):
            matches.setdefault((kind, *_to_original_span(layers, span)), layers)
        for layer in decode_layers(content, budget + 1) if budget >= 0 else ():
            if layer.text and mark_if_new(path := (*layers, layer)):
                queue.append((layer.text, path))
            budget -= len(layer.text)
            if budget < 0:
                break
    findings = [
        Finding(*key, [layer.encoding for layer in path])
        for key, path in matches.items()
    ]
    findings.sort(
        key=lambda finding: (finding.start, _KIND_ORDER[finding.kind], finding.end)
    )
    return findings, budget >= 0


def redact(
    text: str, findings: Sequence[Finding], marker: str = REDACTION_MARKER
) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], marker]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def _find_matches(text: str, whole_match: bool) -> Iterator[tuple[str, Span]]:
    for rule, pattern in zip(RULES, _PATTERNS):
        for match in pattern.finditer(text):
            if len(match[1]) >= rule.min_length:
                yield rule.kind, match.span(0 if whole_match else 1)


def _to_original_span(layers: Sequence[DecodedLayer], span: Span) -> Span:
    for layer in reversed(layers):
        span = layer.locate(*span)
    return span


def _scan_batch(texts: pa.Array, marker: str, whole_match: bool) -> Columns:
    """Scan and redact a batch, using one regex prefilter to skip texts with no match or encoding."""
    secrets = [[]] * len(texts)
    fully_decoded = [True] * len(texts)
    redacted = [None] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        text = texts[row].as_py()
        secrets[row], fully_decoded[row] = scan(text, whole_match)
        if secrets[row]:
            redacted[row] = redact(text, secrets[row], marker)
    return secrets, fully_decoded, redacted
