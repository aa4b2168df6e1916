"""MinHash signatures and LSH forest candidate search (Bawa, Condie and Ganesan, 2005)."""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfpulse.llm.arrays import combine, mix64, run_offsets
from shelfpulse.llm.words import ngram_fingerprints, split_words

# Number of shingles permuted per batch, chosen to keep the working set in the CPU cache.
SHINGLE_BATCH_SIZE = 1024

# Pairs whose estimated similarity is more than this many standard errors below the threshold are
# pruned. The false negative rate for pairs exactly at the threshold is under one in a million.
ESTIMATE_SLACK = 5.5


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct fingerprints of each text's ``n``-word shingles.

    A text shorter than ``n`` words is a single shingle, and a text without words has none.
    """
    words = split_words(texts)
    fingerprints = words.fingerprints()
    shingles = ngram_fingerprints(fingerprints, n)

    def get_text_shingles(start: int, end: int) -> np.ndarray:
        if end - start < n:
            text_fingerprint = ngram_fingerprints(fingerprints[start:end], end - start)[
                :1
            ]
            return combine(text_fingerprint, np.uint64(end - start))
        sorted_shingles = np.sort(shingles[start : end - n + 1])
        return sorted_shingles[
            np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
        ]

    return [
        get_text_shingles(start, end) for start, end in pairwise(words.bounds.tolist())
    ]


class LSHForest(NamedTuple):
    """A forest of ``n_trees`` tries, each indexing texts by a label of ``depth`` MinHash values.

    A pair with similarity exactly ``threshold`` is found with probability at least
    ``target_recall``. For texts with few neighbours, the search widens to ancestor nodes with at
    most ``spare_leaves`` leaves.
    """

    threshold: float = 0.8
    target_recall: float = 0.9999
    n_trees: int = 24
    depth: int = 8
    spare_leaves: int = 32

    def recall(self, prefix_length: int) -> float:
        """Return the probability that a pair at the threshold shares such a prefix in any tree."""
        return 1 - (1 - self.threshold**prefix_length) ** self.n_trees

    def subtree_depth(self) -> int:
        """Return the partitioning depth: one level above the deepest that meets the target recall."""
        valid_depths = [
            n for n in range(1, self.depth + 1) if self.recall(n) >= self.target_recall
        ]
        if not valid_depths:
            raise ValueError(f"{self} needs more trees to reach its target.")
        return max(valid_depths[-1] - 1, 1)

    def signatures(self, sets: list[np.ndarray]) -> list[bytes]:
        """Return each set's labels concatenated in tree order, using two bytes per MinHash value."""
        seeds = mix64(np.arange(self.n_trees * self.depth))
        multipliers = seeds.astype(np.uint32) | 1
        increments = (seeds >> np.uint64(32)).astype(np.uint32)
        minhashes = np.full((len(sets), len(seeds)), np.iinfo(np.uint32).max, np.uint32)
        for minhash, shingles in zip(minhashes, sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                permuted = (
                    shingles[start : start + SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                    * multipliers
                )
                permuted += increments
                np.minimum(minhash, permuted.min(axis=0), out=minhash)
        return [labels.tobytes() for labels in mix64(minhashes).astype("<u2")]

    def candidates(
        self,
        subtrees: np.ndarray,
        trees: np.ndarray,
        signatures: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs of row indices within each subtree, in bounded batches.

        Each input row is a leaf, described by its subtree id, tree index, signature and shingle
        set size.
        """
        labels = signatures.reshape(-1, self.n_trees, self.depth)[
            np.arange(len(trees)), trees
        ]
        order = np.lexsort([*labels.T[::-1], subtrees])
        nodes = self._ascend(subtrees[order], labels[order])

        n_hashes = signatures.shape[1]
        std_error = math.sqrt(self.threshold * (1 - self.threshold) * n_hashes)
        min_matches = self.threshold * n_hashes - ESTIMATE_SLACK * std_error
        positions, offset = np.arange(len(order)), 1
        nodes = np.append(nodes, -1)
        while len(
            positions := positions[
                nodes[positions] == nodes.take(positions + offset, mode="clip")
            ]
        ):
            a, b = order[positions], order[positions + offset]
            passes_size_filter = (
                np.minimum(sizes[a], sizes[b]) / np.maximum(sizes[a], sizes[b])
                >= self.threshold
            )
            a = a[passes_size_filter]
            b = b[passes_size_filter]
            is_candidate = (signatures[a] == signatures[b]).sum(
                axis=1, dtype=np.uint16
            ) >= min_matches
            yield a[is_candidate], b[is_candidate]
            offset += 1

    def _ascend(self, subtrees: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the ancestor node to search for each sorted leaf, identified by its first leaf.

        Each leaf starts with its full label and shortens the matched prefix until the target recall
        is met. It keeps ascending while the parent node has at most ``spare_leaves`` leaves.
        """
        nodes, recall = np.arange(len(labels)), 0.0
        for prefix_length in range(self.depth, self.subtree_depth() - 1, -1):
            offsets = run_offsets(subtrees, *labels.T[:prefix_length])
            sizes = np.diff(offsets)
            should_ascend = np.repeat(
                (recall < self.target_recall) | (sizes <= self.spare_leaves), sizes
            )
            nodes[should_ascend] = np.repeat(offsets[:-1], sizes)[should_ascend]
            recall = self.recall(prefix_length)
        return nodes
