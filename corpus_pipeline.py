"""Pipeline that turns raw documents into token IDs for training.

Each stage consumes the output of the previous one. All stages but the last preserve the input
columns. Any column may be null, rows may be duplicated and the input may be empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from shelfpulse.llm.batches import (
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from shelfpulse.llm.bpe_codec import encode
from shelfpulse.llm.byte_bpe import load_vocabulary
from shelfpulse.llm.decontamination import flag_contamination
from shelfpulse.llm.jaccard_join import drop_near_duplicates
from shelfpulse.llm.language_id import identify_language, learn_profiles
from shelfpulse.llm.queries import read_table
from shelfpulse.llm.substring_dedup import remove_repeated_substrings
from shelfpulse.workspace import stage

# Texts scoring below this threshold share almost no n-grams with any language in the corpus.
MIN_LANGUAGE_SCORE = 0.05


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages in ``lang``.

    If no document has a language label, there are no profiles to match and all rows are kept.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs
    scored_df = identify_language(alias_passthrough_columns(docs), profiles)
    return restore_passthrough_columns(
        scored_df.filter(col("lang_score") >= MIN_LANGUAGE_SCORE), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of 35 or more words, and drop documents that become empty.

    ``n_chars`` is recomputed for modified texts. Texts without such substrings, including null
    and empty ones, are unchanged.
    """
    deduped_df = remove_repeated_substrings(alias_passthrough_columns(docs)).filter(
        "n_removed = 0 or n_removed < n_words"
    )
    updates = {"text": col("kept_text")}
    if "n_chars" in docs.columns:
        n_chars_field = deduped_df.schema[docs.columns.index("n_chars")]
        new_length = when(
            col("n_removed") > 0, length("kept_text").cast(n_chars_field.dataType)
        )
        updates[n_chars_field.name] = coalesce(new_length, n_chars_field.name)
    return restore_passthrough_columns(deduped_df.withColumns(updates), docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table; null texts are kept."""
    flagged_df = flag_contamination(
        alias_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return restore_passthrough_columns(flagged_df.filter("not contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids``, ``n_tokens`` and ``round_trips``; a null text has no tokens."""
    encoded_df = encode(
        alias_passthrough_columns(docs), load_vocabulary(), and_decode=True
    )
    round_trips = col("decoded") == coalesce("text", lit(""))
    n_tokens = size("token_ids").cast("long")
    result_df = encoded_df.withColumns(
        {"n_tokens": n_tokens, "round_trips": round_trips}
    )
    return restore_passthrough_columns(
        result_df, docs, "token_ids", "n_tokens", "round_trips"
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_transform) = PIPELINE_STAGES
    for name, transform in filter_stages:
        docs = stage(transform(spark, docs, sf_dir), name)
    return final_transform(spark, docs, sf_dir)
