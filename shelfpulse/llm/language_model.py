"""Score texts with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In Chinese restaurant process terms, each context word is a restaurant whose customers are the
tokens that follow it. Each table adds one customer to a shared parent restaurant, whose base
distribution is uniform over the training vocabulary plus one unknown word. Nothing is pruned.

The Gibbs sampler draws two auxiliary variables per word: its probability under the parent, and a
gamma variable for its restaurant's table count. Conditioned on these, the table counts of all
bigrams are independent, so shards resample them in parallel. Between sweeps, customer and table
counts are aggregated by word. Only four totals are collected to the driver.
"""

from collections.abc import Hashable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

from shelfpulse.llm.arrays import combine, mix64, number
from shelfpulse.llm.bigrams import (
    TOKENS,
    ShardLayout,
    Shard,
    shuffle_bigrams,
    assign_owner_shards,
    plan_shard_layout,
    count_shard_bigrams,
)
from shelfpulse.llm.seating import sample_table_counts, sample_gamma
from shelfpulse.llm.shards import ShardInbox, ShuffleTable, deal, collect_shard_inboxes

# Log probabilities are summed in fixed point so that the result is independent of summation order.
# MODEL_UNIT is far smaller than the sampling noise.
BASE_UNIT, MODEL_UNIT = 2.0**-36, 2.0**-16

# Sentinel for a null doc_id during shuffles.
NULL_DOC_ID = -(2**63)

SUMS_SCHEMA = "doc_id long, n_tokens long, n_unknown long, base long, model long"

# Record kinds: shard-local state, partial aggregates sent to the shards that own each word or
# document, and the aggregated results.
WORDS, REPEATED = "words", "repeated bigrams"
START = "starting figures"
ADDED = "added tables"
SHARES = "shares of scores"
TOTALS, PARENT = "totals", "parts of the parent"


class PitmanYorPrior(NamedTuple):
    """Discount (strictly between 0 and 1) and strength (positive) per level, and a random seed."""

    discount: float = 0.8
    strength: float = 100.0
    parent_discount: float = 0.7
    parent_strength: float = 100.0
    seed: int = 0


class ParentState(NamedTuple):
    """Training token count, vocabulary size, and parent customer and table counts after a sweep."""

    n_tokens: int
    n_words: int
    customers: int
    tables: int


class WordTotals(NamedTuple):
    """Per-word frequency, context table count, and parent customer and table counts after a sweep.

    The end-of-text token also serves as the start token, so a word's frequency equals the number
    of customers in its restaurant.
    """

    counts: np.ndarray
    tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray


def score_texts(
    docs: DataFrame,
    is_training: Column,
    prior: PitmanYorPrior = PitmanYorPrior(),
    burn_in: int = 2,
    n_samples: int = 3,
    shard_tokens: int = 1_500_000,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (log10 under an add-half unigram model), ``score`` and ``perplexity``. The score
    sums the log10 of each token's probability, averaged over the ``n_samples`` sweeps after
    ``burn_in``. ``shard_tokens`` sets the approximate tokens per task and does not affect results.

    A null or empty text consists of just the end token. The output has one row per id: rows sharing
    an id, including null, are processed separately and their counts and scores summed. Without
    training rows, every token has probability 1. Empty input returns no rows. Other input columns
    are dropped.
    """
    if docs.isEmpty():
        return _sums_to_scores(docs.sparkSession.createDataFrame([], SUMS_SCHEMA), 0)
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_DOC_ID))
    layout = plan_shard_layout(docs, shard_tokens)
    bigrams = shuffle_bigrams(
        docs.select(doc_id, "text", is_training.eqNullSafe(True)), layout
    )
    totals, parent_states = _run_gibbs_sampler(
        bigrams, layout, prior, burn_in + n_samples
    )

    sweeps = [
        GibbsSweep(prior, sweep, parent)
        for sweep, parent in enumerate(parent_states, 1)
    ][burn_in:]
    partial_sums = collect_shard_inboxes(TOKENS, bigrams, *totals[burn_in:]).map(
        partial(_score_shard, layout, sweeps)
    )
    sums = collect_shard_inboxes(SHARES, deal(partial_sums, layout.n_shards)).flatMap(
        _sum_by_doc
    )
    return _sums_to_scores(
        docs.sparkSession.createDataFrame(sums, SUMS_SCHEMA), parent_states[-1].n_tokens
    )


def _sums_to_scores(sums: DataFrame, train_tokens: int) -> DataFrame:
    return sums.select(
        nullif("doc_id", lit(NULL_DOC_ID)).alias("doc_id"),
        "n_tokens",
        (col("n_tokens") - col("n_unknown")).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (-col("base") * BASE_UNIT).alias("base_score"),
        (-col("model") * MODEL_UNIT).alias("score"),
        F.pow(10.0, col("model") * MODEL_UNIT / col("n_tokens")).alias("perplexity"),
    )


class GibbsSweep(NamedTuple):
    """One Gibbs sweep, conditioned on the previous parent state. Sweep 0 is the initialization."""

    prior: PitmanYorPrior
    number: int
    parent: ParentState | None

    def seat_contexts(self, shard: Shard, totals: WordTotals) -> np.ndarray:
        """Sample the table count for each bigram."""
        prior, parent = self.prior, self.parent

        def sample_word_gammas(
            word_indices: np.ndarray, shapes: np.ndarray, stream_id: int
        ) -> np.ndarray:
            inverse, unique_indices = number(word_indices)
            return sample_gamma(
                shapes[unique_indices],
                self._keys(shard.words[unique_indices], stream_id),
            )[inverse]

        word_gammas = sample_word_gammas(
            shard.dishes, _parent_weights(prior, parent, totals), 0
        )
        context_gammas = sample_word_gammas(
            shard.contexts, prior.strength / prior.discount + totals.tables, 1
        )
        weights = (
            prior.discount
            * context_gammas
            * word_gammas
            / (prior.parent_strength + parent.customers)
        )
        rng_keys = self._keys(
            combine(shard.words[shard.contexts], shard.words[shard.dishes]), 2
        )
        return sample_table_counts(shard.counts, weights, prior.discount, rng_keys)

    def seat_parent(self, words: np.ndarray, customers: np.ndarray) -> np.ndarray:
        """Sample the parent's table count for each word."""
        if self.parent is None:
            return np.minimum(customers, 1)
        discount = self.prior.parent_discount
        shape = np.array([self.prior.parent_strength / discount + self.parent.tables])
        parent_gamma = sample_gamma(shape, self._keys(np.zeros(1, np.uint64), 3))
        weights = np.repeat(
            discount * parent_gamma / (self.parent.n_words + 1), len(words)
        )
        return sample_table_counts(customers, weights, discount, self._keys(words, 4))

    def _keys(self, fingerprints: np.ndarray, stream_id: int) -> np.ndarray:
        return combine(
            fingerprints,
            mix64(np.array([self.prior.seed << 32 | self.number << 8 | stream_id])),
        )


def _parent_weights(
    prior: PitmanYorPrior, parent: ParentState, totals: WordTotals
) -> np.ndarray:
    """Return each word's parent predictive probability, scaled by (strength + customer count)."""
    backoff_mass = prior.parent_strength + prior.parent_discount * parent.tables
    discounted_counts = (
        totals.parent_customers - prior.parent_discount * totals.parent_tables
    )
    return discounted_counts + backoff_mass / (parent.n_words + 1)


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.uint64)
    np.add.at(sums, indices, values.astype(np.uint64))
    return sums


def _run_gibbs_sampler(
    bigrams: RDD, layout: ShardLayout, prior: PitmanYorPrior, n_sweeps: int
) -> tuple[list[RDD], list[ParentState]]:
    """Return the per-shard :class:`WordTotals` and the parent state, initially and after each sweep.

    Every bigram starts with one table. Only bigrams seen at least twice can have more, so the
    sweeps resample only those and emit the additional table counts.
    """
    initial_state = deal(
        collect_shard_inboxes(TOKENS, bigrams).flatMap(partial(_init_shard, layout)),
        layout.n_shards,
    )
    totals, parent_states = [], []
    for sweep_number in range(1 + n_sweeps):
        sweep = GibbsSweep(
            prior, sweep_number, parent_states[-1] if parent_states else None
        )
        extra_tables = []
        if totals:
            resampled = collect_shard_inboxes(WORDS, initial_state, totals[-1]).map(
                partial(_resample_table_counts, layout, sweep)
            )
            extra_tables = [deal(resampled, layout.n_shards)]
        aggregated = collect_shard_inboxes(START, initial_state, *extra_tables).flatMap(
            partial(_aggregate_word_totals, sweep)
        )
        totals.append(deal(aggregated, layout.n_shards))
        sums = collect_shard_inboxes(PARENT, totals[-1]).flatMap(
            lambda inbox: inbox.take(PARENT).sum(axis=1)
        )
        parent_states.append(
            ParentState(*bigrams.context.runJob(sums, partial(map, int), [0]))
        )
    return totals, parent_states


def _sum_by_word(
    shard: Shard, *metrics: tuple[np.ndarray, np.ndarray]
) -> list[np.ndarray]:
    return [
        _sum_by_index(indices, values * ~shard.is_copy, len(shard.words))
        for indices, values in metrics
    ]


def _prepend_addresses(inbox: ShardInbox, *columns: np.ndarray) -> np.ndarray:
    """Prepend an address column that packs the shard id with each word's index in that shard."""
    return np.array(
        [np.arange(len(columns[0]), dtype=np.uint64) | inbox.shard << 32, *columns]
    )


def _take_sorted_by_address(inbox: ShardInbox, kind: Hashable) -> np.ndarray:
    columns = inbox.take(kind)
    return columns.take(np.argsort(columns[0], kind="stable"), axis=1)


def _read_sweep_totals(inbox: ShardInbox, sweep_number: int) -> WordTotals:
    return WordTotals(
        *_take_sorted_by_address(inbox, (TOTALS, sweep_number))[1:].astype(float)
    )


def _init_shard(layout: ShardLayout, inbox: ShardInbox) -> Iterator[ShuffleTable]:
    """Emit initial word counts to their owner shards, plus the local state needed by the sweeps."""
    shard = count_shard_bigrams(inbox, layout)[0]
    in_training = shard.counts > 0
    metrics = (
        (shard.contexts, in_training),
        (shard.dishes, in_training),
        (shard.dishes, shard.counts),
    )
    initial_counts = _prepend_addresses(
        inbox, *_sum_by_word(shard, *metrics), shard.words
    )
    yield ShuffleTable(
        START, assign_owner_shards(shard.words, layout.n_shards), initial_counts
    )
    repeated = np.array(shard.take(shard.counts > 1)[1:], np.uint64)
    for kind, columns in (
        (WORDS, _prepend_addresses(inbox, shard.words)),
        (REPEATED, repeated),
    ):
        yield ShuffleTable(kind, np.full(columns.shape[1], inbox.shard), columns)


def _resample_table_counts(
    layout: ShardLayout, sweep: GibbsSweep, inbox: ShardInbox
) -> ShuffleTable:
    """Resample a shard's repeated bigrams and sum their tables beyond the first by word."""
    repeated = inbox.take(REPEATED) if REPEATED in inbox.blocks else np.zeros((4, 0))
    *bigrams, is_copy = repeated.astype(np.int64)
    shard = Shard(_take_sorted_by_address(inbox, WORDS)[1], *bigrams, is_copy > 0)
    extra_tables = (
        sweep.seat_contexts(shard, _read_sweep_totals(inbox, sweep.number - 1)) - 1
    )
    word_sums = _sum_by_word(
        shard, (shard.contexts, extra_tables), (shard.dishes, extra_tables)
    )
    return ShuffleTable(
        ADDED,
        assign_owner_shards(shard.words, layout.n_shards),
        _prepend_addresses(inbox, *word_sums),
    )


def _aggregate_word_totals(
    sweep: GibbsSweep, inbox: ShardInbox
) -> Iterator[ShuffleTable]:
    """Emit totals for this shard's owned words to their source shards, plus partial parent counts."""
    columns = _take_sorted_by_address(inbox, START)
    if sweep.number:
        columns[1:3] += _take_sorted_by_address(inbox, ADDED)[1:]
    addresses, *metrics, fingerprints = columns
    word_indices, words = number(fingerprints)
    tables, customers, counts = (
        _sum_by_index(word_indices, values, len(words)).view(np.int64)
        for values in metrics
    )
    parent_tables = sweep.seat_parent(words, customers)
    totals = np.array([counts, tables, customers, parent_tables], np.uint64)
    yield ShuffleTable(
        (TOTALS, sweep.number),
        addresses >> 32,
        np.vstack([addresses, totals[:, word_indices]]),
    )
    parent_sums = np.sum(
        [counts, counts > 0, customers, parent_tables], axis=1, keepdims=True
    )
    yield ShuffleTable(PARENT, np.zeros(1, np.uint64), parent_sums.astype(np.uint64))


def _score_shard(
    layout: ShardLayout, sweeps: Sequence[GibbsSweep], inbox: ShardInbox
) -> ShuffleTable:
    """Compute a shard's partial sums per document. Table counts are redrawn rather than stored."""
    shard, token_bigrams, token_docs = count_shard_bigrams(inbox, layout)
    is_repeated = shard.counts > 1
    tables = np.minimum(shard.counts, 1)
    probabilities = np.zeros(len(tables))
    totals = _read_sweep_totals(inbox, sweeps[0].number - 1)
    for sweep, (prior, _, parent) in pairwise(sweeps):
        tables[is_repeated] = sweep.seat_contexts(shard.take(is_repeated), totals)
        totals = _read_sweep_totals(inbox, sweep.number)
        parent_probs = _parent_weights(prior, parent, totals) / (
            prior.parent_strength + parent.customers
        )
        backoff_mass = prior.strength + prior.discount * totals.tables
        weights = shard.counts - prior.discount * tables
        weights += backoff_mass[shard.contexts] * parent_probs[shard.dishes]
        probabilities += weights / (prior.strength + totals.counts)[shard.contexts]

    token_words = shard.dishes[token_bigrams]
    unigram_probs = (totals.counts + 0.5) / (
        parent.n_tokens + 0.5 * (parent.n_words + 1)
    )
    metrics = (
        (np.ones(len(unigram_probs)), token_words),
        (totals.counts == 0, token_words),
        (np.rint(-np.log10(unigram_probs) / BASE_UNIT), token_words),
        (
            np.rint(-np.log10(probabilities / (len(sweeps) - 1)) / MODEL_UNIT),
            token_bigrams,
        ),
    )
    doc_indices, doc_ids = number(token_docs)
    sums = np.array(
        [
            doc_ids,
            *(
                _sum_by_index(doc_indices, values[indices], len(doc_ids))
                for values, indices in metrics
            ),
        ]
    )
    sums = sums[:, np.argsort(doc_ids)]
    return ShuffleTable(SHARES, assign_owner_shards(sums[0], layout.n_shards), sums)


def _sum_by_doc(inbox: ShardInbox) -> list[list[int]]:
    ids, *metrics = inbox.take(SHARES)
    doc_indices, doc_ids = number(ids)
    sums = np.array(
        [
            doc_ids,
            *(_sum_by_index(doc_indices, values, len(doc_ids)) for values in metrics),
        ]
    )
    return sums.view(np.int64).T.tolist()
