"""Skew-aware partitioning of a corpus's bigrams into balanced shards.

Each bigram is partitioned by its rarer word, so most words appear in only a few shards
(degree-based hashing; Xie et al., 2014). Bigrams of two very frequent words are partitioned by
both words, and the occurrences of hot bigrams are salted.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, inline

from shelfpulse.limits import get_shuffle_partitions
from shelfpulse.llm.arrays import sizes_to_offsets, combine, mix64, number, segment_ids
from shelfpulse.llm.batches import CHUNK_SIZE
from shelfpulse.llm.shards import ShardInbox, ShuffleTable, deal
from shelfpulse.llm.words import split_words
from shelfpulse.workspace import stage

# End-of-document token, also used as the context of a document's first word.
BOUNDARY_TOKEN = 0

TOKENS = "tokens"

# Size limits for the layout, which is sent to every task. They affect load balance, not results.
N_COMMON_WORDS = 1 << 18
N_HOT_BIGRAMS = 1 << 12
MAX_SALTS = 256

# Row bit flags: the rarer word is the context; the row should be scored; the row replicates a hot
# bigram's count to an additional salt. The bits above FLAG_BITS store the row's training count.
IS_REVERSED = 1
IS_SCORED = 2
IS_COPY = 4
FLAG_BITS = 3


class ShardLayout(NamedTuple):
    """Partitioning plan: common words by descending count, and hot bigrams with their salt counts.

    The first ``n_spread`` common words are too frequent to be assigned to a single shard.
    """

    n_shards: int
    common_words: np.ndarray
    n_spread: int
    hot_bigrams: np.ndarray
    n_salts: np.ndarray


class Shard(NamedTuple):
    """A shard's distinct words, sorted by owner shard, and its distinct bigrams.

    ``contexts`` and ``dishes`` hold the indices in ``words`` of each bigram's first and second word.
    """

    words: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    counts: np.ndarray
    is_copy: np.ndarray

    def take(self, selection: np.ndarray) -> "Shard":
        """Return a shard with all words but only the selected bigrams."""
        return Shard(self.words, *(column[selection] for column in self[1:]))


def tokenize(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts and the token count of each text.

    Words are ASCII-lowercased before hashing, and each text ends with ``BOUNDARY_TOKEN``.
    """
    words = split_words(pc.ascii_lower(pa.array(texts, pa.large_string())))
    # Set the top bit to distinguish hashes from the frequency ranks that encode common words.
    hashes = words.fingerprints() | np.uint64(1 << 63)
    return np.insert(hashes, words.bounds[1:], BOUNDARY_TOKEN), words.counts() + 1


def _iter_row_chunks(rows: Iterable[Row]) -> Iterator[list[Row]]:
    chunk, n_chars = [], 0
    for row in rows:
        chunk.append(row)
        n_chars += len(row.text or "") + 8
        if n_chars >= 2 * CHUNK_SIZE:
            yield chunk
            chunk, n_chars = [], 0
    if chunk:
        yield chunk


def plan_shard_layout(docs: DataFrame, tokens_per_shard: int) -> ShardLayout:
    """Plan the shards from the corpus size and the words and bigrams frequent in its chunks."""

    def count_ngrams(rows: list[Row]) -> Iterator[tuple]:
        tokens, _ = tokenize([row.text for row in rows])
        yield 0, [0], [len(tokens)]
        for order, keys, min_count in (
            (1, tokens, 3),
            (2, combine(np.roll(tokens, 1), tokens), 20),
        ):
            keys, counts = np.unique(keys.view(np.int64), return_counts=True)
            yield order, keys[counts >= min_count].tolist(), counts[
                counts >= min_count
            ].tolist()

    # Use an RDD like the later steps: UDFs start separate Python workers that would then sit idle.
    counts_rdd = (
        docs.select("text").rdd.mapPartitions(_iter_row_chunks).flatMap(count_ngrams)
    )
    schema = "order int, key array<long>, n array<long>"
    chunk_counts = docs.sparkSession.createDataFrame(
        counts_rdd, schema, verifySchema=False
    )
    counts = chunk_counts.select("order", inline(arrays_zip("key", "n")))
    totals = stage(counts.groupBy("order", "key").agg(F.sum("n").alias("n")), "census")

    def collect_top(order: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
        top = totals.where(col("order") == order).orderBy(desc("n"), "key").limit(limit)
        _, keys, counts = (column.to_numpy() for column in top.toArrow().columns)
        return keys.view(np.uint64), counts

    n_tokens = int(collect_top(0, 1)[1].sum())
    n_shards = max(
        get_shuffle_partitions(docs.sparkSession), -(-n_tokens // tokens_per_shard)
    )
    skew_threshold = n_tokens // (4 * n_shards) + 1
    (words, word_counts), (bigrams, counts) = collect_top(
        1, N_COMMON_WORDS
    ), collect_top(2, N_HOT_BIGRAMS)
    words = np.insert(words[words != BOUNDARY_TOKEN], 0, BOUNDARY_TOKEN)
    n_salts = np.minimum(-(-counts // skew_threshold), MAX_SALTS)
    n_spread = 1 + int(np.sum(word_counts > skew_threshold))
    return ShardLayout(
        n_shards, words, n_spread, bigrams[n_salts > 1], n_salts[n_salts > 1]
    )


def shuffle_bigrams(docs: DataFrame, layout: ShardLayout) -> RDD:
    """Tokenize (``doc_id``, ``text``, ``is_training``) rows and shuffle each token to its shard."""
    chunks = docs.rdd.mapPartitions(_iter_row_chunks)
    return deal(chunks.map(partial(_route_tokens, layout)), layout.n_shards)


def _route_tokens(layout: ShardLayout, rows: list[Row]) -> ShuffleTable:
    """Build a (rarer word, other word, flags, doc id) row for each token and assign its shard."""
    doc_ids, texts, is_training = zip(*rows)
    tokens, n_tokens = tokenize(texts)
    token_doc_ids = np.repeat(np.array(doc_ids, np.int64).view(np.uint64), n_tokens)
    weights = np.repeat(np.array(is_training, np.uint64), n_tokens)

    ranks = pd.Index(layout.common_words).get_indexer(tokens)
    codes = np.where(ranks < 0, tokens, ranks.astype(np.uint64))
    rarer = np.maximum(codes, np.roll(codes, 1))
    other = np.minimum(codes, np.roll(codes, 1))
    flags = np.where(rarer != codes, IS_REVERSED, 0).astype(np.uint64)
    bigrams = combine(np.roll(tokens, 1), tokens)
    shard_ids = (
        np.where(rarer < layout.n_spread, bigrams, mix64(rarer)) % layout.n_shards
    )

    # Replicate a hot bigram's count to all its salts, and route each occurrence to just one.
    hot_ids = pd.Index(layout.hot_bigrams).get_indexer(bigrams)
    hot_rows = np.flatnonzero(hot_ids >= 0)
    unique_hot_ids, first_rows, hot_ids = np.unique(
        hot_ids[hot_rows], return_index=True, return_inverse=True
    )
    n_salts = np.minimum(layout.n_salts[unique_hot_ids], layout.n_shards)
    replica_hot_ids = segment_ids(sizes_to_offsets(n_salts))
    salts = np.arange(len(replica_hot_ids)) - sizes_to_offsets(n_salts)[replica_hot_ids]
    first_rows = hot_rows[first_rows][replica_hot_ids]
    counts = np.bincount(hot_ids, weights[hot_rows]).astype(np.int64)[replica_hot_ids]
    count_flags = (counts << FLAG_BITS | IS_COPY * (salts > 0)).astype(
        np.uint64
    ) | flags[first_rows]
    count_cols = [
        rarer[first_rows],
        other[first_rows],
        count_flags,
        np.zeros_like(count_flags),
    ]
    count_shard_ids = shard_ids[first_rows] + salts.astype(np.uint64)
    weights[hot_rows] = 0
    shard_ids[hot_rows] += mix64(token_doc_ids[hot_rows]) % n_salts[hot_ids].astype(
        np.uint64
    )

    order = np.argsort(rarer)
    token_cols = (rarer, other, weights << FLAG_BITS | IS_SCORED | flags, token_doc_ids)
    columns = np.array(
        [
            np.append(token_col[order], count_col)
            for token_col, count_col in zip(token_cols, count_cols)
        ]
    )
    return ShuffleTable(
        TOKENS, np.append(shard_ids[order], count_shard_ids) % layout.n_shards, columns
    )


def assign_owner_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard that aggregates the statistics of each word or document key."""
    return mix64(keys) % n_shards


def count_shard_bigrams(
    inbox: ShardInbox, layout: ShardLayout
) -> tuple[Shard, np.ndarray, np.ndarray]:
    """Count a shard's bigrams. Also return the bigram index and doc id of each scored token."""
    columns = inbox.take(TOKENS)
    flags = columns[2].astype(np.uint8)
    is_scored = flags & IS_SCORED > 0
    (rarer, rare_codes), (other, other_codes) = number(columns[0]), number(columns[1])
    weights = (columns[2] >> FLAG_BITS).astype(np.uint32)
    doc_ids = columns[3][is_scored]
    del columns
    bigram_ids, bigrams = number(
        (rarer * np.int64(len(other_codes)) + other) << 1 | flags & IS_REVERSED
    )
    counts = np.bincount(bigram_ids, weights).astype(np.int64)
    is_copy = np.zeros(len(bigrams), bool)
    is_copy[bigram_ids[flags & IS_COPY > 0]] = True

    word_ids, codes = number(np.append(rare_codes, other_codes))
    common_hashes = layout.common_words.take(codes.view(np.int64), mode="clip")
    words = np.where(codes >> 63, codes, common_hashes)
    order = np.lexsort([words, assign_owner_shards(words, layout.n_shards)])
    word_ids = np.argsort(order).astype(np.int32)[word_ids]

    rarer, other = np.divmod(bigrams >> 1, len(other_codes))
    rarer = word_ids[rarer]
    other = word_ids[len(rare_codes) + other]
    contexts, next_words = np.where(
        bigrams & IS_REVERSED, (rarer, other), (other, rarer)
    )
    return (
        Shard(words[order], contexts, next_words, counts, is_copy),
        bigram_ids[is_scored],
        doc_ids,
    )
