"""Rule-based document quality checks and host-level filtering.

Failure rates are noisy for hosts with few documents, so each host's rate is shrunk towards a
beta prior fitted across all hosts (empirical Bayes).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from shelfpulse.llm.arrays import (
    combine,
    range_coverage_mask,
    duplicate_mask,
    mix64,
    segment_sums,
    to_utf8_buffer,
)
from shelfpulse.llm.batches import Columns, with_computed_columns
from shelfpulse.llm.joins import lookup_join
from shelfpulse.llm.words import ngram_fingerprints, split_words
from shelfpulse.workspace import stage

# Characters that indicate tables, menus and markup rather than prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

METRIC_COLS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Bounds on the prior weight, in documents. It would be infinite if all hosts had the same rate.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 2.0, 1_000.0


class QualityThresholds(NamedTuple):
    """Thresholds for the document quality rules. The first two define the base rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.05
    max_mean_word_chars: float = 15.0

    def base_failed(self) -> Column:
        """Return whether a document is too short or repetitive to keep, regardless of host."""
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        """Return whether a document fails any rule, counting towards its host's failure rate."""
        n_words = col("n_words")
        return (
            self.base_failed()
            | (col("n_symbols") > self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > self.max_dup_lines_per_word * n_words)
            | (col("word_chars") > self.max_mean_word_chars * n_words)
        )


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metric columns used by the quality rules, computed over each full text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in 8-word windows that occur more than once in the text). All are 0 for a null or empty text.
    Rows are processed independently, regardless of id, with no shuffle. Empty input returns no
    rows.
    """
    return with_computed_columns(
        docs, _compute_metrics, ", ".join(f"{name} long" for name in METRIC_COLS)
    )


def _compute_metrics(texts: pa.Array) -> Columns:
    data, text_offsets = to_utf8_buffer(texts)
    words = split_words(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), text_offsets))

    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = combine(
        ngram_fingerprints(words.fingerprints(), REPEAT_WINDOW), mix64(words.rows())
    )
    repeat_starts = starts[duplicate_mask(window_hashes[starts])]
    return [
        words.counts(),
        segment_sums(words.ends - words.starts, words.bounds)
        - count_bytes(data & 0xC0 == 0x80),
        count_bytes(np.isin(np.arange(256), list(SYMBOLS))[data]),
        [
            _count_dup_lines(text or b"")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        segment_sums(
            range_coverage_mask(
                repeat_starts, repeat_starts + REPEAT_WINDOW, len(window_hashes)
            ),
            words.bounds,
        ),
    ]


def _count_dup_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's (alpha, beta) from per-host ``n_failed`` and ``n_docs``.

    Uses Kleinman's method-of-moments estimator, which corrects for binomial sampling variance.
    """
    size = col("n_docs").cast("double")
    failed = col("n_failed").cast("double")
    sums = map(F.sum, (size, failed, size * size, failed * failed / size))
    n_hosts, n_docs, n_failed, squared_sizes, squared_rates = host_counts.agg(
        count("*"), *sums
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean = n_failed / n_docs
    bernoulli_var = mean * (1 - mean)
    excess_var = squared_rates - n_docs * mean**2 - bernoulli_var * (n_hosts - 1)
    max_excess_var = bernoulli_var * (n_docs - squared_sizes / n_docs - (n_hosts - 1))
    weight = (
        max_excess_var / excess_var - 1
        if min(excess_var, max_excess_var) > 0
        else MAX_PRIOR_WEIGHT
    )
    weight = min(max(weight, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT)
    return weight * mean, weight * (1 - mean)


def compute_host_fail_rates(
    metrics_df: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``n_docs``, ``n_failed`` and the smoothed ``host_fail_rate`` per non-null host."""
    agg_exprs = (
        count("*").alias("n_docs"),
        count_if(thresholds.any_failed()).alias("n_failed"),
    )
    host_counts = stage(
        metrics_df.filter(col(host_col).isNotNull()).groupBy(host_col).agg(*agg_exprs),
        "hosts",
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
    return host_counts.withColumn("host_fail_rate", rate)


def apply_host_rules(
    metrics_df: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
    max_fail_rate: float = 0.5,
) -> DataFrame:
    """Add ``base_failed``, ``host_fail_rate``, ``host_blocked`` and ``kept`` to ``metrics_df``.

    A host is blocked if its smoothed failure rate exceeds ``max_fail_rate``. A row is kept unless
    it fails a base rule or its host is blocked. A null host has no rate and is never blocked.
    Rows are not deduplicated, and empty input returns no rows. The input is scanned twice, so
    materialise it first.
    """
    host_rates = compute_host_fail_rates(metrics_df, host_col, thresholds).select(
        host_col, "host_fail_rate", "n_docs"
    )
    joined = lookup_join(
        metrics_df.drop("host_fail_rate"), host_rates, host_col, "n_docs", "left"
    )
    blocked = coalesce(col("host_fail_rate") > max_fail_rate, lit(False))
    failed = thresholds.base_failed()
    return joined.withColumns(
        {"base_failed": failed, "host_blocked": blocked, "kept": ~failed & ~blocked}
    )
