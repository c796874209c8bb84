"""Detect and redact secrets.

Three patterns identify secrets by format alone. Many other contexts only suggest a credential and usually contain
placeholders or source code, so values found there are reported only if they would be hard to guess.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from jobloom.llm.batches import readable
from jobloom.llm.guess_cost import COMMON_WORDS, GuessCostEstimator
from jobloom.names import ColumnOrName, unique_column_name

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "credential")
MIN_GUESS_BITS = 36.0
PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT_KEYWORDS = "password|passwd|secret|token|api_?key"
_CREDENTIAL_KEYWORDS = rf"{_ASSIGNMENT_KEYWORDS}|pwd|passphrase|passcode|credentials?|[_-](?:key|pass|auth)"
_ASSIGNMENT = r"""["']? *(?:=>|:=|[:=]) *"""
_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII
# Maps each kind to (regex that captures the secret, minimum secret length).
_PATTERNS = {
    "assign": (
        re.compile(
            rf"""(?:{_ASSIGNMENT_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            _IGNORE_CASE_FLAGS,
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]{16,})"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
# Contexts that suggest a credential: a quoted or unquoted assignment, a sentence, an HTTP header, or a URL.
# Outside quotes, a bracket indicates source code or a template. In a sentence, plain words are ignored as prose.
_UNQUOTED_VALUE = r"""[^\s"'`,;<>()\[\]{}]++"""
_WHOLE_VALUE = rf"(?:({_UNQUOTED_VALUE})(?![(\[{{])|{_UNQUOTED_VALUE})"
_CONTEXT_PATTERNS = [
    re.compile(pattern, _IGNORE_CASE_FLAGS)
    for pattern in (
        rf"""(?:{_CREDENTIAL_KEYWORDS}){_ASSIGNMENT}(?:["']([^"'\n<\[{{]++)["']|{_WHOLE_VALUE})""",
        rf"""(?:(?:password|passphrase|passcode) is:?|bearer) +["']?(?=[a-z_.-]*+[0-9@#$%^&*+]){_WHOLE_VALUE}""",
        r"://[^\s/:@]*+:([^\s/@<\[{]++)@",
    )
]
# Matches any text that the patterns above can match. Arrow evaluates it in linear time, and it rules out most texts.
_PREFILTER_PATTERN = (
    rf"""(?i:(?:{_CREDENTIAL_KEYWORDS})["']? *[:=]|(?:password|passphrase|passcode) is|bearer )"""
    r"|AKIA|[0-9a-f]{24}|://[^/:@]*:"
)
_SPANS_SCHEMA = (
    "array<struct<kind:string,start:long,end:long,guess_bits:double,match_start:long>>"
)


class Span(NamedTuple):
    """A secret at code point offsets ``[start, end)``. ``guess_bits`` is null for access keys and hex strings.

    For ``assign`` spans, ``match_start`` is the offset of the keyword before the secret. Otherwise it equals ``start``.
    """

    kind: str
    start: int
    end: int
    guess_bits: float | None
    match_start: int


def secret_spans(
    text: ColumnOrName,
    min_bits: float = MIN_GUESS_BITS,
    words: Sequence[str] = COMMON_WORDS,
) -> Column:
    """Return an array of ``Span`` structs, sorted by start and then ``KINDS`` order. Null text gives an empty array.

    Spans of different kinds may overlap. A ``credential`` is reported only if it is not fully covered by other matches
    and its guess cost is at least ``min_bits`` for an attacker who tries ``words`` first.
    """
    estimator = GuessCostEstimator(words)
    spark_type = DataType.fromDDL(_SPANS_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def scan(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            find_secrets(text, estimator, min_bits) if text else []
            for text in _prefilter_texts(texts)
        ]
        return pa.array(spans_per_text, arrow_type)

    return F.arrow_udf(scan, spark_type)(readable(text))


def redact_secrets(
    docs: DataFrame,
    min_bits: float = MIN_GUESS_BITS,
    words: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Replace the secrets found by ``secret_spans`` with ``PLACEHOLDER``, merging overlapping spans.

    All rows are returned, and nulls and texts without secrets are unchanged. If there is an integer ``n_chars`` column,
    it is updated to the new length of each redacted text.
    """
    estimator = GuessCostEstimator(words)

    def redact(texts: pa.Array) -> pa.Array:
        results = (
            (text, find_secrets(text, estimator, min_bits) if text else [])
            for text in _prefilter_texts(texts)
        )
        return pa.array(
            [_redact_spans(text, spans) if spans else None for text, spans in results],
            pa.string(),
        )

    temp_col = unique_column_name("redacted", docs)
    updates = {"text": F.coalesce(temp_col, "text")}
    if (length_type := dict(docs.dtypes).get("n_chars")) in ("int", "bigint"):
        updates["n_chars"] = F.coalesce(F.length(temp_col).cast(length_type), "n_chars")
    return (
        docs.withColumn(temp_col, F.arrow_udf(redact, "string")(readable("text")))
        .withColumns(updates)
        .drop(temp_col)
    )


def find_secrets(
    text: str, estimator: GuessCostEstimator, min_bits: float = MIN_GUESS_BITS
) -> list[Span]:
    """Return the secret spans in a single text. See ``secret_spans``."""
    spans = [
        Span(
            kind,
            *match.span(1),
            estimator.bits(match[1]) if kind == "assign" else None,
            match.start(),
        )
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    covered = np.zeros(len(text), bool)
    for span in spans:
        covered[span.start : span.end] = True
    for match in (
        match
        for pattern in _CONTEXT_PATTERNS
        for match in pattern.finditer(text)
        if match.lastindex
    ):
        value = match[match.lastindex].rstrip(".")
        start = match.start(match.lastindex)
        end = start + len(value)
        if not covered[start:end].all() and (bits := estimator.bits(value)) >= min_bits:
            covered[start:end] = True
            spans.append(Span("credential", start, end, bits, start))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text that may contain a secret, and ``None`` in place of the others."""
    for index, is_candidate in enumerate(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    ):
        yield texts[index].as_py() if is_candidate else None


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], PLACEHOLDER]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
