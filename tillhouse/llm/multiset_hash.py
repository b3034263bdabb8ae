"""Homomorphic multiset hash of a text's paragraphs, built from native Spark expressions.

Based on Bellare and Micciancio, "A New Paradigm for Collision-free Hashing" (1997). Each paragraph
is hashed to a wide vector, and the vectors are summed lane-wise modulo 2 ** 32. The fingerprint
therefore depends on paragraph counts but not their order, and paragraphs can be added or removed
incrementally without rehashing the rest of the text.

Each paragraph contributes 1 or -1 to the low 16 bits of each lane. These bits form a random
projection of the paragraph counts (Alon, Matias and Szegedy, 1996), from which
``tanimoto_similarity`` is estimated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.documents import normalized_text

LANES = 64

_LANE_MASK = (1 << 32) - 1
# Keeps the hash bits in the lane's high half, plus one bit worth 0 or 2 that is offset to -1 or 1.
_CONTRIBUTION_MASK = 0xFFFF_0002
_HALF_MASK = 0xFFFF
_HALF_SIGN = 0x8000


def with_fingerprints(docs: DataFrame, num_lanes: int = LANES) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed over the full ``text``.

    Null, empty and newline-only texts hash to all zeros. Rows are hashed independently, without
    deduplication.
    """
    return docs.withColumn("fingerprint", fingerprint(normalized_text(), num_lanes))


def fingerprint(text: Column, num_lanes: int = LANES) -> Column:
    """Return the sum of the hash vectors of a text's paragraphs (its non-empty lines)."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def sum_lane(hashes: Column, lane: Column) -> Column:
        def add_digest(acc: Column, digest: Column) -> Column:
            return acc + xxhash64(lane, digest).bitwiseAND(_CONTRIBUTION_MASK)

        return aggregate(hashes, -size(hashes).cast("bigint"), add_digest).bitwiseAND(
            _LANE_MASK
        )

    lane_ids = sequence(lit(1), lit(num_lanes))
    return _evaluate_once(
        digests, lambda hashes: transform(lane_ids, lambda lane: sum_lane(hashes, lane))
    )


def add_fingerprints(base: Column, added: Column) -> Column:
    """Return the fingerprint ``base`` after adding the paragraphs with fingerprint ``added``."""
    return zip_with(base, added, lambda a, b: (a + b).bitwiseAND(_LANE_MASK))


def delete(base: Column, removed: Column) -> Column:
    """Return the fingerprint ``base`` after removing the paragraphs with fingerprint ``removed``."""
    return zip_with(base, removed, lambda a, b: (a - b).bitwiseAND(_LANE_MASK))


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs two texts share, from 0 to 1 (equal fingerprints).

    This is the Tanimoto coefficient of the projections. Its standard error is at most about
    ``0.6 / sqrt(num_lanes)``, provided no paragraph is repeated tens of thousands of times.
    """

    def to_int16(lane: Column) -> Column:
        return (lane + _HALF_SIGN).bitwiseAND(_HALF_MASK) - _HALF_SIGN

    def sum_over_lanes(term: Callable[[Column, Column], Column]) -> Column:
        return aggregate(zip_with(left, right, term), lit(0.0), lambda acc, x: acc + x)

    dot_product = sum_over_lanes(lambda a, b: to_int16(a) * to_int16(b))
    squared_distance = sum_over_lanes(lambda a, b: F.pow(to_int16(a - b), 2))
    estimate = _evaluate_once(
        dot_product, lambda p: when(p > 0, p / (p + squared_distance)).otherwise(0.0)
    )
    return when(left == right, 1.0).otherwise(estimate)


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a lowercase hex string, with eight digits per lane."""
    return lower(
        array_join(transform(lanes, lambda lane: lpad(F.hex(lane), 8, "0")), "")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]
