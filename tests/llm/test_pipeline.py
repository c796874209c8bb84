import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from jobloom.llm import jobs
from jobloom.storage import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.llm.test_toxicity import LABELS_SCHEMA, generate_document_text
from tests.support import create_arrow_table, assert_same_rows, list_shuffle_files

BENCHMARK_TEXT = generate_text(4000, 30)
CLEAN_ROWS = [
    (doc_id, generate_document_text(doc_id)) for doc_id in range(200) if doc_id % 5
]
TOXIC_ROWS = [
    (doc_id, generate_document_text(doc_id)) for doc_id in [*range(0, 200, 5), 1000]
]
DUPLICATE_ROWS = [
    (2000, generate_document_text(1)),
    (2001, generate_document_text(1).replace(" ", "\n")),
    EDGE_CASE_ROWS[0],
    EDGE_CASE_ROWS[1],
    EDGE_CASE_ROWS[6],
]
CONTAMINATED_ROW = (3000, f"{generate_text(3000)} {BENCHMARK_TEXT}")
# Fake password used only for testing.
SECRET, REDACTED = [
    (5000, f"{generate_text(5000)} password={value}")
    for value in ("k7Qp2xRm9", "[REDACTED]")
]
RETAINED_ROWS = [*CLEAN_ROWS, *EDGE_CASE_ROWS[2:6], *EDGE_CASE_ROWS[7:]]


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    create_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    pq.write_table(
        create_arrow_table([(n, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        create_arrow_table([(1, BENCHMARK_TEXT)], "item_id long, text string"),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_produces_expected_rows_after_shuffle_file_loss(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        [*RETAINED_ROWS, *TOXIC_ROWS, *DUPLICATE_ROWS, CONTAMINATED_ROW, SECRET],
    )
    docs_df = input_df = jobs.read_corpus_table(spark, data_dir)
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    extra_rows_by_stage = (
        [*DUPLICATE_ROWS, CONTAMINATED_ROW, SECRET],
        [CONTAMINATED_ROW, SECRET],
        [SECRET],
        [REDACTED],
    )
    for (name, stage), extra_rows in zip(
        filter_stages, extra_rows_by_stage, strict=True
    ):
        result_df = stage(spark, docs_df, data_dir)
        for file in list_shuffle_files(spark):
            file.unlink(missing_ok=True)
        docs_df = materialize(result_df, name)
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id", "text"), [*RETAINED_ROWS, *extra_rows]
        )

    chunks = pack_stage(spark, docs_df, data_dir).collect()
    assert sum(chunk.start == 0 for chunk in chunks) == len(RETAINED_ROWS) + 1
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER))
    (ids,) = [
        np.frombuffer(chunk.ids, "<u4").tolist()
        for chunk in chunks
        if chunk.doc_id == SECRET[0]
    ]
    assert ids == [
        *tokenizer.encode(REDACTED[1], add_special_tokens=False).ids,
        jobs.EOS_TOKEN_ID,
    ]


@pytest.mark.parametrize(
    ("rows", "packed"),
    [([], []), ([(None, None)] * 2, [(None, 1)])],
    ids=["empty", "all null"],
)
def test_pipeline_handles_empty_and_all_null_input(spark, tmp_path, rows, packed):
    assert_same_rows(
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)).select(
            "doc_id", "length"
        ),
        packed,
    )
