"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = "ba ko mi ne su ra te lo vi da pe fu go sha wen".split()
STOP_WORDS = "the of and to a in is that".split()
# Null, blank, control-character, Unicode and special-token inputs. The last entry is very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "\x00 nul\x00 \x1c\x85 ",
    "Ünï   ΣΑΣ İstanbul é ẞ 漢字　かな 😀😀 ١٢٣ it's WE'LL 'd",
    "a <|endoftext|>b<|startoftext|> <|ENDOFTEXT|>  \n\n  c  d   \n e  ",
    "x" * 5000,
    " ".join(f"w{i * i % 7919}" for i in range(200_000)),
]


def generate_text(
    seed: int, n_words: int, stop_words: Sequence[str] = STOP_WORDS
) -> str:
    """Generate text that resembles natural language and is distinct for each seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        punctuation = rng.choices(["", ",", "."], [20, 1, 1])[0]
        return (
            rng.choice(stop_words) if rng.random() < 0.35 else pseudoword
        ) + punctuation

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with "red" or "green"."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = rng.choice(["red", "green"])
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return create_text_df(spark, enumerate(texts))


def create_text_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's own columns, plus one with a dotted name."""
    return df.withColumns({name: lit("mine") for name in (*names, "computed", "a.b")})
