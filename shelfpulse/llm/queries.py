"""Queries that run the operators on a data directory and return one summary row per document.

Models are trained on a subset of the documents. The rest, selected by a checksum of their id, are
flagged ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from shelfpulse.llm.bpe_codec import encode
from shelfpulse.llm.byte_bpe import load_vocabulary
from shelfpulse.llm.decontamination import flag_contamination
from shelfpulse.llm.jaccard_join import similarity_classes
from shelfpulse.llm.language_id import identify_language, learn_profiles
from shelfpulse.llm.language_model import score_texts
from shelfpulse.llm.quality_classifier import fit_classifier, score_quality
from shelfpulse.llm.quality_rules import (
    METRIC_COLS,
    apply_host_rules,
    with_quality_metrics,
)
from shelfpulse.llm.substring_dedup import remove_repeated_substrings
from shelfpulse.llm.token_counts import count_tokens
from shelfpulse.llm.words import WHITESPACE_PATTERN
from shelfpulse.sources.tables import table_path
from shelfpulse.workspace import stage

CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context."""
    token_counts = count_tokens(_read_documents(spark, data_dir), load_vocabulary())
    return token_counts.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 80% of the corpus."""
    held_out = _in_fold(1, 5)
    scores = score_texts(_read_documents(spark, data_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the corpus."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = _in_fold(2, 4)
    predictions = identify_language(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows, and hash the remaining text."""
    normalised_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), f"{WHITESPACE_PATTERN}+", " ")
    )
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with counts of leaked items and words."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        size("leaked_items").alias("n_items"),
        "n_leaked_words",
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encode(
        _read_documents(spark, data_dir), load_vocabulary(), and_decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using ``source`` as the host."""
    metrics_df = with_quality_metrics(_read_documents(spark, data_dir, "source")).drop(
        "text"
    )
    return apply_host_rules(stage(metrics_df, "measures")).select(
        "doc_id", *METRIC_COLS, "base_failed", "kept", "host_fail_rate", "host_blocked"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = fit_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return similarity_classes(_read_documents(spark, data_dir)).drop("text")
