"""Test the Pitman-Yor language model: sampling, probabilities and fit to held-out text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfpulse.llm import queries, seating
from shelfpulse.llm.arrays import mix64
from shelfpulse.llm.language_model import PitmanYorPrior, score_texts
from shelfpulse.llm.shards import ShuffleTable, deal, collect_shard_inboxes
from tests.comparison import assert_same_rows
from tests.llm import brute_force, corpora

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
KEYS = mix64(np.arange(20_000))


def run_reference_gibbs_sampler(
    texts: list[str], prior: PitmanYorPrior, n_sweeps: int
) -> dict[tuple, float]:
    """Return mean predictive probabilities from the standard Chinese restaurant Gibbs sampler.

    The sampler reseats one customer at a time.
    """
    rng = random.Random(7)
    tokens = [t for text in texts for t in brute_force.tokenize_for_model(text)]
    bigrams = list(zip([" ", *tokens], tokens))
    base_prob = 1 / (len(set(tokens)) + 1)
    table_sizes = defaultdict(list)
    n_customers = Counter()
    n_tables = Counter()

    def compute_seating_weights(
        context: str | None, word: str
    ) -> tuple[list[float], float]:
        d, theta = prior[:2] if context else prior[2:4]
        backoff_prob = predict(None, word) if context else base_prob
        table_weights = [size - d for size in table_sizes[context, word]]
        return [
            *table_weights,
            (theta + d * n_tables[context]) * backoff_prob,
        ], theta + n_customers[context]

    def predict(context: str | None, word: str) -> float:
        weights, total = compute_seating_weights(context, word)
        return sum(weights) / total

    def update_seating(context: str | None, word: str, delta: int) -> None:
        sizes = table_sizes[context, word]
        weights = (
            compute_seating_weights(context, word)[0] if delta > 0 else [*sizes, 0]
        )
        table_idx = rng.choices(range(len(weights)), weights)[0]
        n_tables_before = len(sizes)
        sizes.append(0)
        sizes[table_idx] += delta
        sizes[:] = filter(None, sizes)
        n_customers[context] += delta
        n_tables[context] += len(sizes) - n_tables_before
        if context and len(sizes) != n_tables_before:
            update_seating(None, word, delta)

    mean_probs = Counter()
    for sweep in range(-10, n_sweeps):
        for bigram in bigrams:
            for delta in (1,) if sweep == -10 else (-1, 1):
                update_seating(*bigram, delta)
        if sweep >= 0:
            mean_probs.update(
                {bigram: predict(*bigram) / n_sweeps for bigram in set(bigrams)}
            )
    return mean_probs


@pytest.mark.parametrize("shape", [0.05, 0.7, 3.0, 1e6])
def test_gamma_samples_have_expected_moments(shape):
    samples = seating.sample_gamma(np.full(len(KEYS), shape), KEYS)
    assert samples.mean() == pytest.approx(shape, abs=4 * math.sqrt(shape / len(KEYS)))
    assert samples.var() == pytest.approx(shape, rel=0.25)


@pytest.mark.parametrize("weight", [0.01, 3.0, 400.0])
@pytest.mark.parametrize("customers", [2, 3, 40, 256, 900])
def test_table_counts_follow_expected_distribution(customers, weight):
    table_counts = np.arange(customers + 1)
    log_weights = seating.log_stirling(customers, 0.8)[
        customers
    ] + table_counts * math.log(weight)
    unnormalized_pmf = np.exp(log_weights - log_weights.max())
    mean = np.average(table_counts, weights=unnormalized_pmf)
    std = math.sqrt(np.average((table_counts - mean) ** 2, weights=unnormalized_pmf))
    # A low-variance distribution needs more samples for its rare values to appear.
    keys = mix64(np.arange(5_000 + round(500 / std**2)))
    sampler_args = np.full(len(keys), customers), np.full(len(keys), weight)
    samples = seating.sample_table_counts(*sampler_args, 0.8, keys)
    assert samples.mean() == pytest.approx(mean, abs=0.1 * std)
    assert samples.std() == pytest.approx(std, rel=0.15)


def test_stirling_numbers_for_three_customers():
    assert np.exp(seating.log_stirling(3, 0.5)[3]) == pytest.approx([0, 0.75, 1.5, 1])


@pytest.mark.parametrize("fan_out", [2, 100])
def test_shuffle_routes_rows_to_target_shard_for_any_fan_out(spark, fan_out):
    values = np.arange(60, dtype=np.uint64).reshape(3, 1, 20)
    tables = spark.sparkContext.parallelize(values, 3).map(
        lambda columns: ShuffleTable("n", columns[0] % 5, columns)
    )
    inboxes = collect_shard_inboxes("n", deal(tables, 5, fan_out))
    shard_values = inboxes.map(
        lambda inbox: (inbox.shard, sorted(inbox.take("n")[0].tolist()))
    )
    assert shard_values.collect() == [
        (shard, list(range(shard, 60, 5))) for shard in range(5)
    ]


def test_scores_match_reference_gibbs_sampler(spark):
    rng = random.Random(8)
    prior = PitmanYorPrior(0.6, 2.0, 0.5, 3.0)
    words = [f"w{n}" for n in range(30)]
    zipf_weights = [1 / n for n in range(1, 31)]
    texts = [
        " ".join(rng.choices(words, zipf_weights, k=60) + words[20:]) for _ in range(20)
    ]
    mean_probs = run_reference_gibbs_sampler(texts, prior, 40)
    tokens = [token for text in texts for token in brute_force.tokenize_for_model(text)]
    expected = sum(
        math.log10(mean_probs[bigram]) for bigram in zip([" ", *tokens], tokens)
    )

    docs = corpora.documents(spark, list(enumerate(texts)))
    scores = score_texts(docs, lit(True), prior, burn_in=6, n_samples=8)
    assert scores.agg(F.sum("score")).first()[0] == pytest.approx(expected, rel=0.01)


def test_scores_of_edge_cases_and_skewed_bigrams_are_independent_of_partitioning(spark):
    rows = [
        *((n, " ".join(corpora.generate_words(n % 9, 50))) for n in range(30)),
        *corpora.make_edge_case_rows(),
    ]
    rows += [(n, "hot pair " * 1_500) for n in range(100, 108)]
    train_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 4 != 0
    ]
    expected = defaultdict(lambda: np.zeros(4))
    for (doc_id, _), stats in zip(
        rows, brute_force.compute_unigram_scores([r[1] for r in rows], train_texts)
    ):
        expected[doc_id] = expected[doc_id] * (1, 1, 0, 1) + stats

    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows), "score")
    few_shards_df, many_shards_df = (
        score_texts(
            df, col("doc_id") % 4 != 0, PitmanYorPrior(), 0, 2, shard_tokens
        ).checkpoint()
        for df, shard_tokens in ((docs.coalesce(1), 10**6), (docs, 8_000))
    )
    assert_same_rows(many_shards_df, few_shards_df)
    assert_same_rows(
        many_shards_df.select(BASE_COLUMNS),
        [(n, *map(int, stats[:3]), stats[3]) for n, stats in expected.items()],
    )


def test_empty_training_set_and_empty_input(spark):
    docs = corpora.documents(spark, [(1, "some words")])
    untrained_scores = score_texts(docs, lit(False), burn_in=0, n_samples=1)
    assert_same_rows(untrained_scores, [(1, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert not score_texts(docs.limit(0), lit(True), burn_in=0, n_samples=1).collect()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    result = queries.document_perplexities(spark, medium_dir).checkpoint()
    held_out = {row.doc_id: row for row in result.filter("held_out").collect()}
    assert sum(row.score - row.base_score for row in held_out.values()) > 0

    ids, texts = zip(
        *corpora.read_table_rows(medium_dir, "documents", "doc_id", "text")
    )
    train_texts = [text for doc_id, text in zip(ids, texts) if doc_id not in held_out]
    expected = [
        (n, *stats)
        for n, stats in zip(ids, brute_force.compute_unigram_scores(texts, train_texts))
    ]
    assert_same_rows(result.select(BASE_COLUMNS), expected)
