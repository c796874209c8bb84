"""Estimate password guessing cost by minimum-cost segmentation into patterns, based on zxcvbn (Wheeler, 2016).

Costs are in bits (log2 of the number of guesses), so segment costs are additive. Words and dates have bounded length.
Repeats, keyboard walks and brute force have an opening cost plus a per-character extension cost, so tracking one state
per pattern finds the exact minimum in linear time.
"""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Common passwords, placeholder words and source code terms, in roughly descending order of likelihood.
COMMON_WORDS = """
    password 123456 secret admin test example changeme your token key api none null true false default user pass
    letmein welcome login master root guest dummy sample demo fake placeholder redacted hidden removed todo here insert
    enter replace change this with the my new old value string name required optional undefined empty unknown invalid
    incorrect wrong expired missing env environ getenv process config settings self get set input access private public
    auth client credential phrase word database server dragon monkey football baseball iloveyou trustno1 sunshine
    princess shadow superman hello freedom whatever hunter love summer winter spring autumn computer internet
""".split()
# US keyboard rows as (offset of the first key from the left edge, unshifted keys, shifted keys).
KEYBOARD_LAYOUT = (
    (0.0, "`1234567890-=", "~!@#$%^&*()_+"),
    (1.5, "qwertyuiop[]\\", "QWERTYUIOP{}|"),
    (1.75, "asdfghjkl;'", 'ASDFGHJKL:"'),
    (2.25, "zxcvbnm,./", "ZXCVBNM<>?"),
)
# Maps leetspeak characters to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
SEPARATORS = "_-. "
# Fixed cost per segment, since the attacker must also guess its pattern type.
SEGMENT_BITS = 1.0
MAX_REPEAT_PERIOD = 16
# Costs are capped here because anything higher is effectively unguessable.
MAX_BITS = 256.0

_KEY_POSITIONS = {
    key: (row, indent + column)
    for row, (indent, *layers) in enumerate(KEYBOARD_LAYOUT)
    for layer in layers
    for column, key in enumerate(layer)
}
_ALPHABET_SIZES = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 33}
_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_YEAR_PATTERN = re.compile(_YEAR)
_DATE_PATTERN = re.compile(
    rf"{_YEAR}([-./]?){_MONTH}\1{_DAY}|(?:{_DAY}([-./]?){_MONTH}\2|{_MONTH}([-./]?){_DAY}\3)(?:{_YEAR}|[0-9]{{2}})"
)
_REPEAT_BITS = 0.1
_YEAR_BITS = math.log2(200)
_DATE_BITS = _YEAR_BITS + math.log2(366)


class Segment(NamedTuple):
    """A character span ``[start, end)`` with its pattern type (``kind``) and guessing cost (``bits``)."""

    kind: str
    start: int
    end: int
    bits: float


class RunCost(NamedTuple):
    """A character's cost to start (``opening``) or extend (``further``, infinite if it cannot) a variable-length pattern."""

    kind: str
    opening: float
    further: float


class GuessCostEstimator:
    """Models an attacker who tries ``words`` in rank order, plus dates, repeats, keyboard walks and brute force."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        self._ranks = {
            word: rank
            for rank, word in enumerate(
                dict.fromkeys([*SEPARATORS, *map(str.lower, words)]), 1
            )
        }
        self._beginnings = {
            word[:length] for word in self._ranks for length in range(1, len(word) + 1)
        }
        self._least_per_character = min(
            _REPEAT_BITS, SEGMENT_BITS / max(map(len, self._ranks))
        )

    def bits(self, value: str) -> float:
        """Return the minimum segmentation cost, from 0 for an empty string up to ``MAX_BITS``."""
        if len(value) * self._least_per_character >= MAX_BITS:
            return MAX_BITS
        return min(
            sum((SEGMENT_BITS + segment.bits for segment in self.segments(value)), 0.0),
            MAX_BITS,
        )

    def segments(self, value: str) -> list[Segment]:
        """Find the minimum-cost segmentation by dynamic programming over the prefixes of ``value``."""
        costs = [0.0] + [math.inf] * len(value)
        backpointers: list[tuple[str, int]] = [("", 0)] * len(costs)
        active_runs: dict[object, tuple[float, int]] = {}

        def update_min_cost(kind: str, start: int, end: int, cost: float) -> None:
            if cost < costs[end]:
                costs[end], backpointers[end] = cost, (kind, start)

        for index, runs in enumerate(iter_runs_by_position(value)):
            base_cost = costs[index] + SEGMENT_BITS
            for match in self.matches(value, index):
                update_min_cost(match.kind, index, match.end, base_cost + match.bits)
            previous_runs, active_runs = active_runs, {}
            for run_key, run in runs.items():
                cost, start = previous_runs.get(run_key, (math.inf, index))
                active_runs[run_key] = cost, start = min(
                    (cost + run.further, start), (base_cost + run.opening, index)
                )
                update_min_cost(run.kind, start, index + 1, cost)

        segments, end = [], len(value)
        while end:
            kind, start = backpointers[end]
            segments.append(
                Segment(kind, start, end, costs[end] - costs[start] - SEGMENT_BITS)
            )
            end = start
        return segments[::-1]

    def matches(self, value: str, start: int) -> Iterator[Segment]:
        """Yield dictionary and date matches at ``start``. Each leet substitution or irregular capital adds one bit."""
        for substitutions in ({}, LEET_SUBSTITUTIONS):
            word = ""
            for end in range(start + 1, len(value) + 1):
                word += substitutions.get(value[end - 1], value[end - 1].lower())
                if word not in self._beginnings:
                    break
                if word in self._ranks:
                    token = value[start:end]
                    case_bits = (
                        1
                        if token.isupper() or token.istitle()
                        else sum(map(str.isupper, token))
                    )
                    leet_bits = sum(character in substitutions for character in token)
                    yield Segment(
                        "word",
                        start,
                        end,
                        math.log2(self._ranks[word]) + case_bits + leet_bits,
                    )
        if value[start : start + 2].isdigit():
            if _YEAR_PATTERN.match(value, start):
                yield Segment("date", start, start + 4, _YEAR_BITS)
            for end in range(start + 6, min(start + 10, len(value)) + 1, 2):
                if _DATE_PATTERN.fullmatch(value, start, end):
                    yield Segment("date", start, end, _DATE_BITS)


def iter_runs_by_position(value: str) -> Iterator[dict[object, RunCost]]:
    """Yield the candidate runs for each character, using keys that are stable across positions."""
    brute_force_bits = math.log2(
        sum(
            size
            for alphabet, size in _ALPHABET_SIZES.items()
            if re.search(alphabet, value)
        )
        or 1
    )
    previous_direction = None
    for index, character in enumerate(value):
        direction = _get_key_direction(value[index - 1], character) if index else None
        walk_bits = (
            math.inf
            if direction is None
            else 0.5 if direction == previous_direction else 3.0
        )
        previous_direction = direction
        is_sequential = index and abs(ord(character) - ord(value[index - 1])) == 1
        runs: dict[object, RunCost] = {
            "brute force": RunCost("brute force", brute_force_bits, brute_force_bits),
            "walk": RunCost("walk", math.log2(len(_KEY_POSITIONS)), walk_bits),
            "sequence": RunCost(
                "sequence", brute_force_bits + 1, 0.5 if is_sequential else math.inf
            ),
        }
        for period, previous_character in enumerate(
            reversed(value[max(index - MAX_REPEAT_PERIOD, 0) : index]), 1
        ):
            if previous_character == character:
                runs[period] = RunCost(
                    "repeat", 2 + math.log2(MAX_REPEAT_PERIOD), _REPEAT_BITS
                )
        yield runs


def _get_key_direction(from_key: str, to_key: str) -> tuple[int, bool] | None:
    """Return the direction from one keyboard key to another, or None if they are not adjacent."""
    if from_key not in _KEY_POSITIONS or to_key not in _KEY_POSITIONS:
        return None
    row_delta, column_delta = (
        end - start
        for start, end in zip(_KEY_POSITIONS[from_key], _KEY_POSITIONS[to_key])
    )
    return (
        (row_delta, column_delta > 0)
        if abs(row_delta) <= 1 and 0 < abs(column_delta) <= 1
        else None
    )
