"""Predefined jobs that each apply one operator to the Parquet tables in ``tables_dir``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.jobs.common import get_table_path
from jobloom.llm.decontamination import build_contamination_report
from jobloom.llm.main_text import extract_main_text
from jobloom.llm.near_duplicates import find_near_duplicate_groups
from jobloom.llm.packing import pack_documents
from jobloom.llm.quality import QualityModel
from jobloom.llm.secret_scan import KINDS, PATTERN_KINDS, secret_spans
from jobloom.llm.sharding import hilbert_shards
from jobloom.llm.token_counts import Vocabulary, token_counts
from jobloom.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel

PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"
NUM_SHARDS = 24
ID_BYTES = 8
NUM_FOLDS = 5


def read_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    return spark.read.parquet(get_table_path(tables_dir, table_name))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file on the driver."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return a predicate for rows held out for classifier evaluation. Rows with a null id are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )


def train_toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier and its thresholds, excluding held-out labels."""
    train_labels_df = read_corpus_table(spark, tables_dir, "labels").where(
        ~is_held_out()
    )
    return ToxicityModel.fit(read_corpus_table(spark, tables_dir), train_labels_df)


def build_packing_plan(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and a checksum of its token ids."""
    docs_df = read_corpus_table(spark, tables_dir)
    packed_df = pack_documents(
        docs_df,
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        end_id=EOS_TOKEN_ID,
        word_by_word=True,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def find_near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its connected component of near duplicates."""
    groups_df = find_near_duplicate_groups(read_corpus_table(spark, tables_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents to slots in 24 shards of equal row count, clustered by language, source and size."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text).cast("long") + ID_BYTES).alias("size")
    docs_df = read_corpus_table(spark, tables_dir).select(
        "doc_id", "lang", "source", size, F.crc32(text).alias("text_crc32")
    )
    # grown_shard is null: only a purely key-based strategy can predict a row's assignment after adding a shard.
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_df = hilbert_shards(docs_df, ["lang", "source", "size"], NUM_SHARDS)
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "lang",
        "source",
    )


def compute_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both the default (0.5) and per-language thresholds."""
    scored_df = train_toxicity_model(spark, tables_dir).judge(
        read_corpus_table(spark, tables_dir)
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "lang",
        "threshold",
        "rejected",
    )


def detect_benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether and where each document overlaps with a benchmark item."""
    return build_contamination_report(
        read_corpus_table(spark, tables_dir),
        read_corpus_table(spark, tables_dir, "benchmark"),
    )


def compute_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, using a model trained on heuristics without labelled data."""
    docs_df = read_corpus_table(spark, tables_dir)
    return QualityModel.fit(docs_df).judge(docs_df)


def compute_word_piece_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words, greedily matched word pieces and unknown words per document, using a 32,000-piece vocabulary."""
    counts = token_counts(
        "text",
        Vocabulary.from_sentencepiece(
            get_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
        ),
    )
    return (
        read_corpus_table(spark, tables_dir)
        .select("doc_id", counts.alias("counts"))
        .select("doc_id", "counts.*")
    )


def build_secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's secret counts by pattern, a digest of those matches, and all spans as ``kind:start:end``.

    A pattern's span covers the full match, including the variable name in an assignment. Spans are sorted by start
    offset, then by kind in ``KINDS`` order.
    """

    def to_full_match_span(span: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), span.kind).alias("rank")
        return F.struct(
            span.match_start.alias("start"),
            rank,
            span.end.alias("end"),
            span.kind.alias("kind"),
        )

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    scanned_df = read_corpus_table(spark, tables_dir).select(
        "doc_id", secret_spans("text").alias("spans")
    )
    matches_df = scanned_df.withColumn(
        "spans", F.sort_array(F.transform("spans", to_full_match_span))
    )
    return matches_df.select(
        "doc_id",
        *[
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_spans_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main text and the selector path of its container."""
    extracted_df = extract_main_text(read_corpus_table(spark, tables_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "path", "by_consensus"
    )
