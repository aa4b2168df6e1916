"""Byte-level BPE vocabulary: loading, pre-tokenization and merging."""

import heapq
import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import pre_tokenizers

from shelfpulse.llm.arrays import to_binary_array, to_list_array, to_utf8_buffer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Printable bytes, which vocabulary files map to the same code point. The rest map to U+0100 onward.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# English contraction suffixes, which form a pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# One example of each character class used in pre-tokenization: letter, number, other, whitespace.
CLASS_EXAMPLES = "a1!\t"
SPACE_CLASS = CLASS_EXAMPLES.index("\t")

# Pre-tokens up to this many bytes use the vectorised merge; longer ones are merged one at a time.
SHORT_PIECE_BYTES = 32


class Vocabulary:
    """BPE vocabulary: bytes per token id, ranked (left, right, result) merges, special tokens."""

    def __init__(
        self,
        tokens: list[bytes],
        byte_ids: list[int],
        merges: list[tuple[int, int, int]],
        specials: dict[bytes, int],
    ) -> None:
        self.tokens = tokens
        self.byte_ids = byte_ids
        self.specials = specials
        self._merges = np.array(merges, np.int32)
        self._pairs = pd.Index(
            [left * len(tokens) + right for left, right, _ in merges]
        )
        self._merge_of = {}

    def merge(self, piece: bytes) -> list[int]:
        """Merge adjacent tokens in O(n log n) time, lowest rank first and leftmost on ties."""
        if not self._merge_of:
            ranked_merges = enumerate(self._merges.tolist())
            self._merge_of = {
                (a, b): (rank, result) for rank, (a, b, result) in ranked_merges
            }
        get_merge = self._merge_of.get
        ids = [*map(self.byte_ids.__getitem__, piece), None]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap = [
            (candidate, pos)
            for pos, candidate in enumerate(map(get_merge, pairwise(ids)))
            if candidate
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            removed_pos = next_pos[pos]
            if get_merge((ids[pos], ids[removed_pos])) is not merge:
                continue
            left, right = prev_pos[pos], next_pos[removed_pos]
            ids[pos], ids[removed_pos], next_pos[pos], prev_pos[right] = (
                merge[1],
                None,
                right,
                pos,
            )
            if candidate := get_merge((ids[left], merge[1])):
                heapq.heappush(heap, (candidate, left))
            if candidate := get_merge((merge[1], ids[right])):
                heapq.heappush(heap, (candidate, pos))
        return [token for token in ids if token is not None]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode one pre-token as token ids."""
        return [self.specials[piece]] if piece in self.specials else self.merge(piece)

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each pre-token as a list of token ids."""
        data, offsets = to_utf8_buffer(pieces)
        is_special = pc.is_in(pieces, pa.array(list(self.specials), pieces.type))
        use_fallback = is_special.to_numpy(zero_copy_only=False) | (
            np.diff(offsets) > SHORT_PIECE_BYTES
        )
        padded_ids = self._merge_side_by_side(
            data, offsets[:-1][~use_fallback], np.diff(offsets)[~use_fallback]
        )
        for start, piece in zip(
            offsets[:-1][use_fallback], pieces.filter(use_fallback).to_pylist()
        ):
            ids = self.encode_piece(piece)
            padded_ids[start : start + len(ids)] = ids
        token_positions = np.flatnonzero(padded_ids >= 0)
        return to_list_array(
            padded_ids[token_positions], np.searchsorted(token_positions, offsets)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Unmergeable pairs get -1, which wraps to uint32 max."""
        pairs = left.astype(np.int64) * len(self.tokens) + right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_side_by_side(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to many pieces at once, using vectorised operations.

        Returns one entry per byte: each piece's ids from its start offset, and -1 elsewhere.
        A piece is added to the working matrix when the matrix width shrinks to its size. Each
        iteration applies one merge per row, and rows with no merges left are written out.
        """
        padded_ids = np.full(len(data), -1, np.int32)
        max_width = sizes.max(initial=1)
        symbols = np.array(self.byte_ids, np.int32)[data]
        row_starts = starts[:0]
        ids = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 0, -1):
            new_starts = starts[sizes == width]
            new_ids = symbols[new_starts[:, None] + np.arange(width)]
            row_starts = np.append(row_starts, new_starts)
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, self._ranks(new_ids[:, :-1], new_ids[:, 1:])])
            can_merge = (ranks < len(self._merges)).any(axis=1)
            padded_ids[row_starts[~can_merge, None] + np.arange(width)] = ids[
                ~can_merge
            ]
            if width > 1:
                row_starts, (ids, ranks) = row_starts[can_merge], self._merge_once(
                    ids[can_merge], ranks[can_merge]
                )
        return padded_ids

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(ids))
        merge_pos = ranks.argmin(axis=1)
        ids[rows, merge_pos] = self._merges[ranks[rows, merge_pos], 2]
        is_prefix = np.arange(ranks.shape[1]) <= merge_pos[:, None]
        ids = np.where(is_prefix, ids[:, :-1], ids[:, 1:])
        ranks = np.where(is_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for left in (merge_pos - 1, merge_pos):
            valid = rows[(left >= 0) & (left < ranks.shape[1])]
            ranks[valid, left[valid]] = self._ranks(
                ids[valid, left[valid]], ids[valid, left[valid] + 1]
            )
        return ids, ranks

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens of all texts and each text's offsets in them."""
        data, text_offsets = to_utf8_buffer(texts)
        splits = self.cuts(data, text_offsets)
        return to_binary_array(data, splits).dictionary_encode(), np.searchsorted(
            splits, text_offsets
        )

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each pre-token, followed by the final end offset.

        A pre-token is a special token, a contraction, a run of one character class with an
        optional leading space, or whitespace up to the last character before the next such run.
        """
        raw = data.tobytes()
        chars = np.frombuffer(f"{raw.decode()}   ".encode("utf-32-le"), np.uint32)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        classes = _character_classes(chars)
        is_space = classes == SPACE_CLASS

        special_spans = np.searchsorted(
            char_offsets, self._special_spans(raw, text_offsets)
        )
        is_hard_boundary = np.zeros(len(chars), bool)
        is_hard_boundary[np.searchsorted(char_offsets, text_offsets)] = (
            is_hard_boundary[special_spans]
        ) = True

        is_split = is_hard_boundary.copy()
        is_split[1:] |= (classes[1:] != classes[:-1]) & (chars[:-1] != ord(" "))
        is_split[:-1] |= is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:]
        apostrophes = np.flatnonzero(is_split & (chars == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (chars[matches + i] == ord(letter)) & ~is_hard_boundary[matches + i]
                ]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        return char_offsets[is_split[: len(char_offsets)]]

    def context_bytes(self) -> int:
        """Return the bytes of context that can affect a split: a special token and 4 characters."""
        return max(map(len, self.specials), default=0) + 16

    def _special_spans(
        self, raw: bytes, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        present = sorted(
            (token for token in self.specials if token in raw), key=len, reverse=True
        )
        if not present:
            return []
        finditer = re.compile(b"|".join(map(re.escape, present))).finditer
        return [
            match.span()
            for span in pairwise(text_offsets)
            for match in finditer(raw, *span)
        ]


def _character_classes(chars: np.ndarray) -> np.ndarray:
    """Classify code points using the tokenizer, whose Unicode version differs from Python's."""
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    classes = np.zeros(chars.max() + 1, np.uint8)
    classes[chars] = 1
    for code_point in np.flatnonzero(classes):
        piece_counts = [
            len(pre_tokenize(example + chr(code_point))) for example in CLASS_EXAMPLES
        ]
        classes[code_point] = piece_counts.index(1)
    return classes[chars]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``tokenizers`` JSON file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    The file is read only on the driver. Raises ``ValueError`` unless it describes a plain
    byte-level BPE tokenizer.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    spec = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{file.name} is no plain byte-level BPE tokenizer.")

    non_printable = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in VISIBLE_BYTES}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}

    token_to_id = spec["model"]["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    specials = {
        added["content"].encode(): added["id"] for added in spec["added_tokens"]
    }
    tokens = {token_id: token for token, token_id in specials.items()}
    tokens |= {
        i: bytes(map(char_to_byte.get, token))
        for token, i in token_to_id.items()
        if i not in tokens
    }
    return Vocabulary(
        tokens=[tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
        byte_ids=[
            token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ],
        merges=[(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
        specials=specials,
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            added[option] for added in spec["added_tokens"] for option in token_options
        )
    )
