"""Test the quality rules, host-level blocking and the quality classifier."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count, count_if

from shelfpulse.llm import queries
from shelfpulse.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_classifier,
    score_quality,
)
from shelfpulse.llm.quality_rules import (
    METRIC_COLS,
    apply_host_rules,
    fit_beta_prior,
    with_quality_metrics,
)
from tests.comparison import assert_same_rows
from tests.llm import brute_force, corpora

LABELS_SCHEMA = "doc_id long, quality int"


def test_metrics_match_brute_force_on_edge_cases(spark):
    rows = [
        *corpora.make_edge_case_rows(),
        (1, "a#b <c> | é$\n" * 3),
        (2, "a b c d e f g h " * 2 + "x"),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "n_words", "kept"
    )
    result = apply_host_rules(with_quality_metrics(docs)).collect()
    corpora.assert_conflicting_columns_preserved(result)
    assert len(result) == len(rows)
    for row in result:
        assert tuple(row[name] for name in METRIC_COLS) == brute_force.measures(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept != row.base_failed


def test_blocks_large_host_but_not_small_host_with_same_failure_rate(either_session):
    host_counts = {f"good{n}": (30, n % 4) for n in range(30)}
    host_counts |= {"farm": (90, 60), "small": (3, 2), None: (10, 9)}
    good_text = " ".join(corpora.generate_words("good", 40))
    doc_specs = [
        (host, n < n_failed)
        for host, (n_docs, n_failed) in host_counts.items()
        for n in range(n_docs)
    ]
    rows = [
        (n, "junk" if is_bad else good_text, None, host)
        for n, (host, is_bad) in enumerate(doc_specs)
    ]

    verdicts = apply_host_rules(
        with_quality_metrics(corpora.documents(either_session, rows))
    )
    actual = verdicts.groupBy("source").agg(count("*"), count_if("kept"))
    expected = [
        (host, n, 0 if host == "farm" else n - n_failed)
        for host, (n, n_failed) in host_counts.items()
    ]
    assert_same_rows(actual, expected)


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(9)
    doc_counts = rng.integers(1, 60, 5_000)
    rows = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    hosts = spark.createDataFrame(list(rows), "n_docs long, n_failed long")
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)
    assert fit_beta_prior(hosts.filter("n_failed = 0"))[0] == 0


def test_rule_query_on_sample_corpus(spark, medium_dir):
    rows = corpora.read_table_rows(medium_dir, "documents", "doc_id", "text")
    result = queries.quality_rule_verdicts(spark, medium_dir).select(
        "doc_id", *METRIC_COLS
    )
    assert_same_rows(
        result, [(doc_id, *brute_force.measures(text)) for doc_id, text in rows]
    )


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(10)
    features = rng.normal(size=(80, 2))
    labels = np.sign(features @ [1.0, -0.5] + rng.normal(0, 0.5, 80))

    def objective(weights: np.ndarray) -> np.ndarray:
        losses = np.maximum(0, 1 - labels * (weights @ features.T)).sum(axis=-1)
        return (weights**2).sum(axis=-1) / 2 + 0.5 * losses

    grid = np.mgrid[-4:4:0.04, -4:4:0.04].reshape(2, -1).T
    fitted_weights = dual_coordinate_descent(
        [(np.arange(2), x) for x in features], labels, 2, 0.5
    )
    assert objective(fitted_weights) <= 1.011 * objective(grid).min()


def test_classifier_learns_from_bounded_sample_with_edge_cases(spark):
    def make_text(n: int) -> str:
        words = corpora.generate_words(n, random.Random(n).randint(20, 80))
        return " | ".join(words) if n % 3 == 0 else " ".join(words)

    rows = [*((n, make_text(n)) for n in range(120)), *corpora.make_edge_case_rows()]
    labels = [(n, int(n % 3 > 0)) for n in range(90)]
    labels += [
        (1, 1),
        (3, 1),
        (None, 0),
        (91, None),
        (92, 7),
        (10_000, 0),
        (-8, 1),
        (777, 0),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "quality", "quality_score"
    )
    models = [
        fit_classifier(
            df, spark.createDataFrame(labels, LABELS_SCHEMA), max_svm_rows=40
        )
        for df in (docs, docs.repartition(5))
    ]
    assert np.array_equal(models[0].weights, models[1].weights)

    result = score_quality(docs, models[0]).collect()
    corpora.assert_conflicting_columns_preserved(result)
    assert len(result) == len(rows) and all(
        0 <= row.quality_score <= 1 for row in result
    )
    held_out = [row for row in result if row.doc_id in range(90, 120)]
    assert all((row.quality_score >= 0.5) == (row.doc_id % 3 > 0) for row in held_out)


def test_empty_tables(spark):
    docs = corpora.documents(spark, [(1, "some words")])
    model = fit_classifier(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_quality(docs, model).first().quality_score == 0.5
    assert not score_quality(docs.limit(0), model).collect()
    assert not apply_host_rules(with_quality_metrics(docs.limit(0))).collect()


def test_held_out_recall_for_both_classes(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels")
    held_out = (
        queries.quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    is_correct = (col("predicted") == col("quality")).cast("int")
    recalls = dict(held_out.groupBy("quality").agg(avg(is_correct)).collect())
    assert min(recalls[0], recalls[1]) > 0.9
