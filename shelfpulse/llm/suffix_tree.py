"""Array-based suffix tree for a single group of suffixes."""

import numpy as np


class SuffixTree:
    """A compacted trie over the rows of a symbol matrix, with 0 as the row terminator.

    Stored as a suffix array (the leaves in lexicographic order) and an LCP array (the length of
    the longest common prefix of each leaf and its predecessor). Internal nodes correspond to LCP
    intervals (Abouelhoda, Kurtz and Ohlebusch, 2004).
    """

    def __init__(self, suffixes: np.ndarray) -> None:
        terminated = np.pad(suffixes, ((0, 0), (0, 1)))
        sort_keys = terminated.astype(">u4").view(f"S{4 * terminated.shape[1]}").ravel()
        self.leaves = np.argsort(sort_keys, kind="stable")
        sorted_suffixes = terminated[self.leaves]
        matches_previous = (sorted_suffixes[1:] == sorted_suffixes[:-1]) & (
            sorted_suffixes[1:] != 0
        )
        self.branch_depths = np.concatenate([[0], matches_previous.argmin(axis=1)])

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of each row's highest ancestor at least ``depth`` deep, or of its leaf."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.branch_depths < depth)
        return node_ids
