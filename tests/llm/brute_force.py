"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import regex


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def find_duplicate_positions(texts: list[str | None], width: int) -> list[set[int]]:
    """Return each text's word positions covered by an n-gram that repeats in the corpus."""
    ngrams_per_text = [windows(words(text), width) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        for ngrams in ngrams_per_text
    ]


def measures(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = (text or "").split("\n")
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(bool(words(line)) and line in lines[:i] for i, line in enumerate(lines)),
        len(find_duplicate_positions([text], 8)[0]),
    )


def tokenize_for_model(text: str | None) -> list[str]:
    return [*words((text or "").encode().lower().decode()), " "]


def compute_unigram_scores(
    texts: list[str | None], train_texts: list[str | None]
) -> list[tuple]:
    """Return (n_tokens, n_known, train_tokens, log10 probability) per text, with add-0.5 smoothing."""
    counts = Counter(
        token for text in train_texts for token in tokenize_for_model(text)
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    freqs_per_text = [
        [counts[token] for token in tokenize_for_model(text)] for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(math.log10((n + 0.5) / smoothed_total) for n in freqs),
        )
        for freqs in freqs_per_text
    ]


def find_similar_pairs(
    texts: list[str | None], threshold: float = 0.8
) -> list[tuple[int, int]]:
    shingle_sets = [
        set(windows(tokens, min(5, len(tokens)))) if tokens else set()
        for tokens in map(words, texts)
    ]
    inverted_index = defaultdict(list)
    for row_idx, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_idx)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    sizes = list(map(len, shingle_sets))
    return [
        (a, b)
        for (a, b), n in overlaps.items()
        if n / (sizes[a] + sizes[b] - n) >= threshold
    ]


def find_connected_components(
    n_nodes: int, edges: list[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def cluster_duplicates(
    rows: list[tuple[int | None, str | None]], threshold: float = 0.8
) -> list[tuple]:
    """Return each row's ID, the minimum ID in its cluster, and its number of similar rows."""
    pairs = find_similar_pairs([text for _, text in rows], threshold)
    degrees = Counter(row_idx for pair in pairs for row_idx in pair)
    ids = [
        {rows[member][0] for member in cluster} - {None}
        for cluster in find_connected_components(len(rows), pairs)
    ]
    return [
        (row[0], min(ids[i], default=None), degrees[i]) for i, row in enumerate(rows)
    ]


def find_contamination(
    text: str | None, items: list[tuple[int | None, str | None]]
) -> tuple[list[int], int]:
    """Return the leaked item IDs and word count, checking every alignment with matching words."""
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    leaked_ids = set()
    leaked_positions = set()
    positions_by_word = defaultdict(list)
    for pos, word in enumerate(tokens):
        positions_by_word[word].append(pos)
    for item_id, item_text in items:
        item_tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", (item_text or "").lower())
        width, max_mismatches = (
            (13, 2) if len(item_tokens) >= 13 else (max(len(item_tokens), 8), 0)
        )
        matches_by_offset = Counter(
            pos - i
            for i, word in enumerate(item_tokens)
            for pos in positions_by_word[word]
        )
        for offset in (
            offset
            for offset, n_matches in matches_by_offset.items()
            if n_matches >= width - max_mismatches
        ):
            for start, window in enumerate(windows(item_tokens, width), offset):
                n_mismatches = sum(
                    a != b for a, b in zip(window, tokens[start : start + width])
                )
                if 0 <= start <= len(tokens) - width and n_mismatches <= max_mismatches:
                    leaked_ids.add(item_id)
                    leaked_positions.update(range(start, start + width))
    return sorted(leaked_ids - {None}), len(leaked_positions)
