"""Small synthetic test corpora, with words generated from syllables."""

import random
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "_key",
    "Score",
    "threshold",
    "_lang",
    "fingerprint",
    "count",
    "size",
    "host",
    "paths",
    "a.b",
]

_SYLLABLES = [
    "ba",
    "ko",
    "ri",
    "men",
    "tu",
    "sal",
    "né",
    "vo",
    "lin",
    "da",
    "ße",
    "pra",
]
_VOCABULARY = [
    *["a", "of", "the", "in", "to"],
    *[a + b for a in _SYLLABLES for b in _SYLLABLES],
    *[a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES],
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(3, len(_VOCABULARY) + 3))
)


def words(seed: int, num_words: int) -> list[str]:
    return random.Random(seed).choices(
        _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
    )


def generate_text(seed: int, num_words: int = 80) -> str:
    sampled_words = words(seed, num_words)
    return " ".join(
        " ".join(sampled_words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )


LONG_TEXT = generate_text(-1, 60_000)
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (-4, "One"),
    (-5, "Ünïcödé İ é 𝒳😀 漢字 \x00 end"),
    (-6, LONG_TEXT),
    (2**62, generate_text(-7)),
    (2**62, generate_text(-7)),
    (None, generate_text(-8)),
    (None, generate_text(-9)),
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text[, lang])`` rows, plus a column per conflicting name."""
    docs_df = create_df(
        spark,
        [(*row, None)[:3] for row in rows],
        "doc_id bigint, text string, lang string",
    )
    return docs_df.withColumns(
        {name: F.lit("given") for name in CONFLICTING_COLUMN_NAMES}
    ).coalesce(3)
