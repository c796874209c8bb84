"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. ``sf_dir`` is the directory containing the tables described in
``jobloom.llm.jobs``. Null and empty texts, null and duplicate ids, and extra columns are handled as documented in
``jobloom.llm``. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from jobloom.llm.decontamination import drop_contaminated
from jobloom.llm.jobs import (
    EOS_TOKEN_ID,
    PACKING_TOKENIZER,
    read_corpus_table,
    get_tokenizer_path,
    train_toxicity_model,
)
from jobloom.llm.near_duplicates import drop_near_duplicates
from jobloom.llm.packing import pack_documents
from jobloom.llm.secret_scan import redact_secrets
from jobloom.storage import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold (0.5 if the threshold is null)."""
    return train_toxicity_model(spark, sf_dir).drop_rejected(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or edited copy of a benchmark item. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped, and null texts stay null."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents into 4096-token sequences. A null or empty text yields only the EOS token."""
    return pack_documents(
        docs,
        get_tokenizer_path(PACKING_TOKENIZER),
        end_id=EOS_TOKEN_ID,
        word_by_word=True,
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_copies),
    ("secrets", with_secrets_redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
