import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from jobloom.llm.words import ngram_hashes, split_words
from tests.llm.corpus import LONG_TEXT

WORD_PATTERN = regex.compile(r"[漢字]|[[\p{L}\p{M}\p{N}]--[漢字]]+", regex.V1)


def assert_split_matches_regex(text: str) -> None:
    words = split_words(text)
    assert list(zip(words.starts, words.ends)) == [
        match.span() for match in WORD_PATTERN.finditer(text)
    ]
    lowercase_words = [word.lower() for word in WORD_PATTERN.findall(text)]
    assert (
        len(set(zip(lowercase_words, words.hashes)))
        == len(set(lowercase_words))
        == len(set(words.hashes))
    )


@given(st.text("aAbéÉ7 ,\n—́漢字", max_size=40))
def test_hashes_match_iff_words_match_ignoring_case(text):
    assert_split_matches_regex(text)


@pytest.mark.parametrize(
    "text",
    [LONG_TEXT, "漢字" * 20_000, " " * 30_000 + "a"],
    ids=["prose", "no spaces", "blank"],
)
def test_words_are_not_split_at_chunk_boundaries(text):
    assert_split_matches_regex(text)


def test_prefixes_and_ngrams():
    words = split_words("walker walked x walker walked", [4])
    assert words.prefixes[0, 0] == words.prefixes[0, 1] == split_words("walk").hashes[0]
    _, bigrams, trigrams = ngram_hashes(words.hashes, 3)
    assert (len(bigrams), len(set(bigrams)), len(set(trigrams))) == (4, 3, 3)
