"""Queries that run each corpus operator on a dataset folder with production settings.

A dataset folder contains ``documents.parquet`` and, where needed, ``labels.parquet``
(doc_id, quality) and ``benchmark.parquet`` (item_id, text).
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    sort_array,
    transform,
)

from touchledger.llm.columns import text_or_empty, word_count
from touchledger.llm.decontamination import find_leaks
from touchledger.llm.jaccard_join import jaccard_join
from touchledger.llm.licenses import find_licenses
from touchledger.llm.line_dedup import dedup_lines
from touchledger.llm.mixing import cycling_weights, mix_sources
from touchledger.llm.packing import pack_tokens
from touchledger.llm.quality_classifier import score_quality, train_quality_model
from touchledger.llm.quality_rules import apply_rules, learn_rules
from touchledger.llm.secret_scan import (
    LEARNED,
    PATTERNS,
    find_secrets,
    train_secret_model,
)
from touchledger.llm.sharding import ShardTable, assign_shards
from touchledger.llm.tokenizing import Vocabulary
from touchledger.runtime import checkpoint, repartition_small_scan

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 64
QUALITY_SCORE_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a dataset folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning if there are fewer files than cores."""
    return repartition_small_scan(read_table(spark, folder, "documents"), "doc_id")


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level vocabulary from ``folder`` (default: ``TOKENIZER_DIR``)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.load(os.path.join(folder, VOCABULARY_FILE))


def reference_sql(name: str) -> str:
    """Load the DuckDB reference query that tests use to check the fixed part of a result."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and matching benchmark items."""
    leaks = find_leaks(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return leaks.select("doc_id", "contaminated", "leaks")


def packed_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 2,048 token ids."""
    return pack_tokens(read_documents(spark, folder), default_vocabulary(tokenizer_dir))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected license names and notice details."""
    names = array_join(sort_array(array_distinct("licenses.license")), ",")
    findings = find_licenses(read_documents(spark, folder))
    return findings.select("doc_id", names.alias("license_names"), "licenses")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its link count."""
    return jaccard_join(read_documents(spark, folder)).classes()


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = checkpoint(
        read_documents(spark, folder).select("doc_id", "source", size)
    )
    plan = mix_sources(
        doc_sizes, cycling_weights(doc_sizes, SOURCE_WEIGHTS), size=col("size")
    ).plan()
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality model trained with 20% of the labels held out."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, folder)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Report secrets per document using a model trained on ``findings``, omitting their values.

    Spans matched by the fixed patterns are counted by kind and hashed so runs can be compared.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(docs, train_secret_model(findings)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        F.size(filter_spans(LEARNED)).cast("long").alias("n_learned"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus."""
    return dedup_lines(read_documents(spark, folder).select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main text counts and the result of the fixed and learned rules."""
    docs = read_documents(spark, folder)
    evaluated = apply_rules(
        docs, learn_rules(docs, read_table(spark, folder, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot and one of 64 shards."""
    return assign_shards(
        read_table(spark, folder, "documents"), ShardTable.numbered(SHARDS)
    )
