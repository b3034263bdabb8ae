"""Quality filters that compare a document's character and word distributions to a language's.

Two reference histograms per language are fitted on the corpus: one over character classes, and one
over the most common words plus a bin for all others. Each document is compared to its nearest
language by Jensen-Shannon distance, so it is not penalized for a wrong or missing language tag.
Texts are scanned three times and never shuffled.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct, when

from tillhouse.llm import ragged
from tillhouse.llm.crowds import Crowds
from tillhouse.llm.documents import normalized_text
from tillhouse.llm.words import Words, extend, hash_windows
from tillhouse.llm.workers import Columns, map_partitions, with_batch_columns
from tillhouse.operators.ordering import top_per_group
from tillhouse.runtime import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
COMMON_WORDS = 24
MAX_LANGUAGES = 256
# Languages with fewer words than this in the corpus have too little data to fit a reference.
MIN_REFERENCE_WORDS = 1000

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "stop",
    "mark",
    "symbol",
    "other",
)
SYMBOLS = "#*$%&|<>"
STOPS = ".,;:!?"

_WORD_STRIP_CHARS = STOPS + "\"'()[]«»“”‘’¿¡"
_CATEGORY_TO_CLASS = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "Z": "space",
    "P": "mark",
}


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over ``CHARACTER_CLASSES`` and over its common ``words``.

    The last entry of ``word_shares`` covers all other words.
    """

    lang: str | None
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum allowed distance between a histogram of ``n`` items and its reference.

    The check is skipped below ``min_length`` items. Otherwise, sampling noise adds about a constant
    over ``n`` to the squared distance, so the threshold is ``sqrt(distance ** 2 + noise / n)``.
    """

    distance: float
    noise: float
    min_length: int

    def at(self, lengths: np.ndarray) -> np.ndarray:
        return np.sqrt(self.distance**2 + self.noise / np.maximum(lengths, 1))


CHARACTER_THRESHOLD = DistanceThreshold(distance=0.24, noise=12, min_length=100)
WORD_THRESHOLD = DistanceThreshold(distance=0.28, noise=5.5, min_length=30)


def fit_references(
    docs: DataFrame,
    common_words: int = COMMON_WORDS,
    max_languages: int = MAX_LANGUAGES,
) -> list[LanguageReference]:
    """Fit references for the top ``lang`` values by word count, treating null as a language.

    Uses all documents that pass the base rules of ``evaluate_quality``. Each duplicate cluster
    counts as about one text, so that bulk spam cannot dominate a language's reference.
    """
    partial_counts = map_partitions(
        docs.select(col("lang").cast("string"), normalized_text()),
        partial(_count_by_language, crowds=Crowds.of(docs)),
        "lang string, kind string, item string, count double",
    )
    counts = partial_counts.groupBy("lang", "kind", "item").agg(
        F.sum("count").alias("count")
    )
    top_n = max(common_words, len(CHARACTER_CLASSES))
    top_items = top_per_group(
        counts, ["lang", "kind"], [desc("count"), "item"], top_n, "place"
    )
    languages = (
        materialize(top_items, "references")
        .groupBy("lang")
        .agg(
            F.sum(when(col("kind") == "total", col("count"))).alias("total"),
            sort_array(collect_list(struct("kind", "place", "item", "count"))).alias(
                "items"
            ),
        )
        .filter(col("total") >= MIN_REFERENCE_WORDS)
        .orderBy(desc("total"), "lang")
    )
    references = []
    for lang, total, items in languages.take(max_languages):
        class_counts = {
            item: count for kind, _, item, count in items if kind == "class"
        }
        words = {
            item: n
            for kind, rank, item, n in items
            if kind == "word" and rank <= common_words
        }
        class_shares = _normalize_counts(
            np.array([class_counts[name] for name in CHARACTER_CLASSES])
        )
        word_shares = _normalize_counts(
            np.array([*words.values(), total - sum(words.values())])
        )
        references.append(
            LanguageReference(lang, class_shares, list(words), word_shares)
        )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    character_limit: DistanceThreshold = CHARACTER_THRESHOLD,
    word_limit: DistanceThreshold = WORD_THRESHOLD,
) -> DataFrame:
    """Add whole-text counts, distances to the nearest ``reference_lang``, and a ``kept`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in an 8-gram that occurs more than once
    in the text). ``base_failed`` flags texts with under 20 words or over 30% repeated words, which
    includes null and empty texts. Other texts are kept if both distances are within their limits.
    A distance is null, and passes the check, if the text is too short or there is no reference.
    Ties go to the earlier reference. Rows are evaluated independently, including duplicates. Other
    columns pass through unless their names collide with the added columns.
    """
    return with_batch_columns(
        docs,
        partial(
            _evaluate_batch, references=references, limits=(character_limit, word_limit)
        ),
        [normalized_text()],
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean, reference_lang string,"
        " character_distance double, word_distance double",
    )


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the distance, from 0 to 1, between each normalized histogram and the reference."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    mixture_entropy = entropy((histograms + reference) / 2)
    return np.sqrt(
        np.clip(mixture_entropy - (entropy(histograms) + entropy(reference)) / 2, 0, 1)
    )


class _TextProfile:
    """Statistics for a batch of texts, used for both reference fitting and quality evaluation."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = words = Words.of(texts)
        data, text_offsets = ragged.unpack(texts)
        self.n_chars = pc.utf8_length(texts).to_numpy()
        word_bytes = np.diff(ragged.unpack(words.values)[1][words.offsets])
        self.word_chars = self.n_chars - (np.diff(text_offsets) - word_bytes)

        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        self.classes = _histograms(
            self.n_chars, _class_table().take(code_points), len(CHARACTER_CLASSES)
        )
        distinct_words, word_idx = words.dictionary
        encoded = pc.utf8_lower(
            pc.utf8_trim(distinct_words, _WORD_STRIP_CHARS)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.word_places = encoded.indices.to_numpy()[word_idx]

        self.repeat_words = self._count_repeat_words()
        self.base_failed = (words.counts < MIN_WORDS) | (
            100 * self.repeat_words > MAX_REPEAT_PERCENT * words.counts
        )

    def count_duplicate_lines(self) -> list[int]:
        texts = ragged.to_object_array(self.texts.cast(pa.large_binary()))
        non_blank_lines = (
            list(filter(bytes.strip, text.split(b"\n"))) for text in texts
        )
        return [len(lines) - len(set(lines)) for lines in non_blank_lines]

    def distances_from(self, reference: LanguageReference) -> np.ndarray:
        oov_bin = len(reference.words)
        bins = pc.index_in(
            self.vocabulary, pa.array(reference.words, pa.large_string())
        )
        bins = bins.fill_null(oov_bin).to_numpy()[self.word_places]
        word_counts = _histograms(self.words.counts, bins, oov_bin + 1)
        return np.array(
            [
                jensen_shannon_distance(
                    _normalize_counts(self.classes), reference.class_shares
                ),
                jensen_shannon_distance(
                    _normalize_counts(word_counts), reference.word_shares
                ),
            ]
        )

    def _count_repeat_words(self) -> np.ndarray:
        words = self.words
        starts = np.flatnonzero(words.fits(REPEAT_WINDOW))
        ngram_hashes = hash_windows(words.hashes, REPEAT_WINDOW)[starts]
        ngram_hashes = extend(ngram_hashes, words.owners[starts].astype(np.uint64))
        sorted_hashes = np.sort(ngram_hashes)
        duplicate_hashes = pa.array(sorted_hashes[~ragged.run_starts(sorted_hashes)])
        starts = starts[np.asarray(pc.is_in(ngram_hashes, duplicate_hashes))]
        is_repeated = np.zeros(len(words), bool)
        for offset in range(REPEAT_WINDOW):
            is_repeated[starts + offset] = True
        return ragged.count_per_list(is_repeated, words.offsets)


def _count_by_language(
    batches: Iterator[list[pa.Array]], crowds: Crowds
) -> Iterator[Columns]:
    for langs, texts in batches:
        profile = _TextProfile(texts)
        encoded = langs.dictionary_encode(null_encoding="encode")
        langs = encoded.dictionary
        lang_idx = encoded.indices.to_numpy().astype(np.int64)
        weights = crowds.weights(profile.words) * ~profile.base_failed
        in_valid_text = ~profile.base_failed[profile.words.owners]
        text_idx = profile.words.owners[in_valid_text]
        word_idx = profile.word_places[in_valid_text]

        vocab_size = max(len(profile.vocabulary), 1)
        encoded_pairs = pa.array(
            lang_idx[text_idx] * vocab_size + word_idx
        ).dictionary_encode()
        pairs = encoded_pairs.dictionary.to_numpy()
        counts = np.bincount(
            encoded_pairs.indices.to_numpy(), weights[text_idx], len(pairs)
        )
        words = profile.vocabulary.take(pairs % vocab_size)
        yield langs.take(pairs // vocab_size), pa.repeat(
            "word", len(pairs)
        ), words, counts

        class_counts = {
            ("class", name): n for name, n in zip(CHARACTER_CLASSES, profile.classes.T)
        }
        for (kind, item), values in (
            class_counts | {("total", ""): profile.words.counts}
        ).items():
            sums = np.bincount(lang_idx, values * weights, len(langs))
            yield langs, [kind] * len(langs), [item] * len(langs), sums


def _evaluate_batch(
    texts: pa.Array,
    references: Sequence[LanguageReference],
    limits: tuple[DistanceThreshold, DistanceThreshold],
) -> Columns:
    profile = _TextProfile(texts)
    lengths = (profile.n_chars, profile.words.counts)
    best_lang = np.full(len(texts), None)
    best_distances = np.full((2, len(texts)), np.inf)
    for reference in references:
        distances = profile.distances_from(reference)
        is_closer = distances.sum(axis=0) < best_distances.sum(axis=0)
        best_lang[is_closer], best_distances[:, is_closer] = (
            reference.lang,
            distances[:, is_closer],
        )

    keep_mask = ~profile.base_failed
    distance_columns = []
    for limit, distances, length in zip(limits, best_distances, lengths):
        skip_check = np.isinf(distances) | (length < limit.min_length)
        keep_mask &= skip_check | (distances <= limit.at(length))
        distance_columns.append(pa.array(distances, mask=skip_check))
    return (
        profile.words.counts,
        profile.word_chars,
        profile.classes[:, CHARACTER_CLASSES.index("symbol")],
        profile.count_duplicate_lines(),
        profile.repeat_words,
        profile.base_failed,
        keep_mask,
        np.where(profile.words.counts > 0, best_lang, None),
        *distance_columns,
    )


def _histograms(lengths: np.ndarray, bins: np.ndarray, n_bins: int) -> np.ndarray:
    """Return a matrix of item counts with one row per text and one column per bin."""
    flat_idx = np.repeat(np.arange(len(lengths)) * n_bins, lengths)
    flat_idx += bins
    return np.bincount(flat_idx, minlength=len(lengths) * n_bins).reshape(-1, n_bins)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


@cache
def _class_table() -> np.ndarray:
    """Build a lookup table from code point to index in ``CHARACTER_CLASSES``."""

    @cache
    def get_class_index(category: str) -> int:
        name = (
            "capital"
            if category == "Lu"
            else _CATEGORY_TO_CLASS.get(category[0], "other")
        )
        return CHARACTER_CLASSES.index(name)

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(map(get_class_index, categories), np.uint8)
    for name, characters in (
        ("space", "\t\n\v\f\r"),
        ("stop", STOPS),
        ("symbol", SYMBOLS),
    ):
        table[list(map(ord, characters))] = CHARACTER_CLASSES.index(name)
    return table
