"""Test the built-in jobs against the stored test tables."""

import hashlib
import html
import re
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from jobloom.llm import jobs
from jobloom.llm.main_text import ScoredPage
from jobloom.llm.quality import compute_text_metrics
from tests.llm.test_near_duplicates import reference_simhash
from tests.support import get_data_folder, create_df, get_executed_plan, read_table_rows

SECRET_PATTERNS = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return dict(read_table_rows(folder, "documents", "doc_id", "text"))


def test_packing_plan(spark, folder, texts):
    chunks = jobs.build_packing_plan(spark, folder).collect()
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in chunks
    )
    total_tokens = sum(row.length for row in chunks)
    assert (
        total_tokens
        == sum(map(len, token_ids.values()))
        > 0.98 * 4096 * len({row.sequence_id for row in chunks})
    )


def test_near_duplicate_components(spark, folder, texts):
    rows = jobs.find_near_duplicate_components(spark, folder).collect()
    assert all(
        row.fingerprint == f"{reference_simhash(texts[row.doc_id]):016x}"
        for row in rows[::10]
    )
    assert len({(texts[row.doc_id], row.component_id) for row in rows}) == len(
        set(texts.values())
    )


def test_shard_plan(spark, folder, texts):
    rows = jobs.build_shard_plan(spark, folder).collect()
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    shard_counts = Counter(row.shard for row in rows)
    assert (
        set(shard_counts) == set(range(24))
        and max(shard_counts.values()) - min(shard_counts.values()) <= 1
    )


def test_toxicity_scores(spark, folder):
    labels = dict(read_table_rows(folder, "labels", "doc_id", "toxic"))
    rows = jobs.compute_toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.95


def test_benchmark_contamination(spark, folder, texts):
    benchmark_texts = [
        " ".join(text.split()) for _, text in read_table_rows(folder, "benchmark")
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(" ".join(text.split()).__contains__, benchmark_texts))
    }
    assert (
        {
            row.doc_id
            for row in jobs.detect_benchmark_contamination(spark, folder).collect()
            if row.contaminated
        }
        == contaminated_ids
        != set()
    )


def test_quality_scores(spark, folder):
    predictions = {
        row.doc_id: row.keep
        for row in jobs.compute_quality_scores(spark, folder).collect()
    }
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in read_table_rows(
                    folder, "labels", "doc_id", "quality"
                )
            ]
        )
        > 0.99
    )


def test_word_piece_counts(spark, folder, texts):
    counts_df = jobs.compute_word_piece_counts(spark, folder)
    assert get_executed_plan(counts_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(counts_df)
    assert all(
        len(texts[row.doc_id].split()) == row.words <= row.tokens
        for row in counts_df.collect()
    )


def test_secrets_report(spark, folder, texts):
    rows = jobs.build_secrets_report(spark, folder).collect()
    for row in rows:
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, min_length)) in enumerate(
                SECRET_PATTERNS.items()
            )
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[1]) >= min_length
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest()
        )
        assert list(row[1:4]) == [
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        ]
    assert any(row.spans for row in rows)


def test_secrets_report_assignment_span_starts_at_key_name(spark, tmp_path):
    # All passwords, keys and tokens here are fake test values.
    expected = {
        None: (0, 0, 0, ""),
        "token=token:abcdefg": (0, 0, 0, ""),
        "password=short PASSWD: abcdef": (1, 0, 0, "assign:15:29"),
        f'é😀 "Api_Key" = "{"0a" * 12}"': (1, 0, 1, "assign:4:40,hex:16:40"),
        f"secret=AKIA{'MADEUP00' * 2}": (1, 1, 0, "assign:0:27,access:7:27"),
        f"AKIA{'MADEUP00' * 2}TOKEN=abcdef": (1, 1, 0, "access:0:25,assign:20:32"),
        "pwd=token=abcdef$7Kq!zP9w": (1, 0, 0, "assign:4:16,credential:4:25"),
    }
    docs_df = create_df(spark, list(enumerate(expected)), "doc_id bigint, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    report_df = jobs.build_secrets_report(spark, str(tmp_path))
    assert get_executed_plan(report_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(report_df)
    rows = sorted(report_df.collect())
    assert [(row.n_assign, row.n_access, row.n_hex, row.spans) for row in rows] == list(
        expected.values()
    )
    base_spans = [
        spans.removesuffix(",credential:4:25") for *_, spans in expected.values()
    ]
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans
    ]


def test_page_texts(spark, folder):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page_id: extract_article_text(page)
        for page_id, _, page in read_table_rows(folder, "pages")
    }
    assert {
        row.page_id: row.text
        for row in jobs.extract_page_texts(spark, folder).collect()
    } == expected


def test_pickled_task_runs_without_package_installed():
    pickled_task = cloudpickle.dumps(
        lambda: (compute_text_metrics("a b").words, ScoredPage("<main>x").best().tag)
    )
    script = "import pickle, sys; sys.modules['jobloom'] = None; print(*pickle.load(sys.stdin.buffer)())"
    assert subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_task
    ).split() == [b"2", b"main"]
