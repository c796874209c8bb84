"""Tests for secret detection and redaction. All passwords, keys and tokens here are fake."""

import math
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobloom.llm.guess_cost import (
    MAX_BITS,
    SEGMENT_BITS,
    GuessCostEstimator,
    iter_runs_by_position,
)
from jobloom.llm.secret_scan import find_secrets, redact_secrets, secret_spans
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df

GUESSER = GuessCostEstimator()
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
EXPECTED_MATCHES = {
    f'Api_Key" = "{HEX}"': [("assign", HEX), ("hex", HEX)],
    f"é😀 x{ACCESS}y {ACCESS[:19]} {HEX[:23]}": [("access", ACCESS)],
    "password=short and PASSWD: changeme": [("assign", "changeme")],
    "token=token:abcdefg": [],
    "ſecret=abcdefgh": [],
    "db_pass: k#9Lq!v2Zr&x": [("credential", "k#9Lq!v2Zr&x")],
    "password=abcdef$7Kq!zP9w": [
        ("assign", "abcdef"),
        ("credential", "abcdef$7Kq!zP9w"),
    ],
    "passphrase = 'vex jolt quiz bramble'": [("credential", "vex jolt quiz bramble")],
    "My password is x7Qp2mZr9w.": [("credential", "x7Qp2mZr9w")],
    "Authorization: Bearer mF9.B5f-4.1JqMzK": [("credential", "mF9.B5f-4.1JqMzK")],
    "db://me:Zq8rT2vLm4@host.example/x": [("credential", "Zq8rT2vLm4")],
    "pwd=YOUR_PASSWORD_HERE pwd=xxxxxxxxxxxxxxxx pwd=qwertyuiop1990 pwd=${A1b2C3d4E5f6} pwd=read_from_vault(x)": [],
    "The password is unquestionably strong, said the bearer thereof.": [],
}


def brute_force_min_cost(value: str) -> float:
    runs = list(iter_runs_by_position(value))

    def get_segment_costs(start: int, end: int) -> list[float]:
        spanning_runs = [
            name
            for name in runs[start]
            if all(name in active_runs for active_runs in runs[start:end])
        ]
        run_costs = [
            runs[start][n].opening
            + sum(active_runs[n].further for active_runs in runs[start + 1 : end])
            for n in spanning_runs
        ]
        return run_costs + [
            match.bits for match in GUESSER.matches(value, start) if match.end == end
        ]

    @cache
    def get_min_suffix_cost(start: int) -> float:
        ends = range(start + 1, len(value) + 1)
        return min(
            (
                SEGMENT_BITS
                + min(get_segment_costs(start, end))
                + get_min_suffix_cost(end)
                for end in ends
            ),
            default=0,
        )

    return get_min_suffix_cost(0)


@given(
    st.lists(
        st.sampled_from(
            ["pass", "W0rd", "1999", "0412", "asdf", "ab", "x", "Z", "_", "é"]
        ),
        max_size=6,
    )
)
def test_segmentation_minimizes_guess_cost(parts):
    value = "".join(parts)
    assert (
        "".join(
            value[segment.start : segment.end] for segment in GUESSER.segments(value)
        )
        == value
    )
    assert GUESSER.bits(value) == pytest.approx(brute_force_min_cost(value))


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("dragon24.12.1987", ["word", "date"]),
        ("zxcvbnm,./", ["walk"]),
        ("mnopqrstuv", ["sequence"]),
        ("k7Qk7Qk7Qk7Q", ["brute force", "repeat"]),
        ("k7Qp2xRm9", ["brute force"]),
    ],
)
def test_detects_password_patterns(value, kinds):
    assert [segment.kind for segment in GUESSER.segments(value)] == kinds


def test_guess_costs_match_hand_computed_values():
    assert GUESSER.bits("k7Qp2xRm9") == pytest.approx(1 + 9 * math.log2(62))
    assert GuessCostEstimator(["zebra", "crossing"]).bits("Crossing") == pytest.approx(
        1 + math.log2(6) + 1
    )


@pytest.mark.parametrize(
    ("part", "spans"), [("token=a", 1), ("pwd=", 0), ("://a:", 0), ("bearer a", 0)]
)
def test_scans_adversarial_input_in_linear_time(part, spans):
    detected_spans = find_secrets(part * 100_000 + "(", GUESSER)
    assert [span.guess_bits for span in detected_spans] == [MAX_BITS] * spans


def test_detects_secret_spans(spark):
    rows = (
        create_documents_df(spark, list(enumerate(EXPECTED_MATCHES)))
        .select("text", secret_spans("text"))
        .collect()
    )
    assert {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in rows
    } == EXPECTED_MATCHES


def test_redacts_all_secrets_and_preserves_other_content(spark):
    expected_redactions = {
        f'token = "{HEX}" and {ACCESS}': 'token = "[REDACTED]" and [REDACTED]',
        f"{LONG_TEXT} secret={'aB3/' * 5000}": f"{LONG_TEXT} secret=[REDACTED]",
    }
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, text) for text in [*expected_redactions, *EXPECTED_MATCHES]],
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    actual = redacted_df.select("text", "n_chars", secret_spans("text")).collect()
    expected = [(text, -1) for _, text in EDGE_CASE_ROWS] + [
        (text, len(text)) for text in expected_redactions.values()
    ]
    assert [row[:2] for row in actual[: len(expected)]] == expected
    assert [row[2] for row in actual] == [[]] * len(rows)


def test_handles_empty_input(spark):
    assert (
        redact_secrets(create_documents_df(spark, []))
        .select(secret_spans("text"))
        .collect()
        == []
    )
