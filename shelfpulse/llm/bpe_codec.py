"""Distributed BPE encoding by tree concatenation, and BPE decoding.

A long text is bisected recursively, ignoring word boundaries, and the leaves are encoded in
separate tasks. Adjacent halves are then merged bottom-up: a window of tokens around the boundary
is re-encoded, and doubled in size until its first and last tokens match those of the halves.
The result is exact: a token sequence is the encoding of its bytes if every adjacent pair in it
is, and each adjacent pair comes from either one of the halves or the window.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from shelfpulse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    list_offsets,
    to_utf8_buffer,
)
from shelfpulse.llm.batches import (
    ROW_KEY,
    Columns,
    with_computed_columns,
    alias_passthrough_columns,
    map_text_chunks,
    restore_passthrough_columns,
    with_row_key,
)
from shelfpulse.llm.byte_bpe import Vocabulary

TOKEN_IDS = "token_ids array<int>"
DECODED = "decoded string"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_bytes: int = 16_384,
    *,
    and_decode: bool = False,
) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of each full text. No special tokens are inserted.

    Texts up to ``leaf_bytes`` form a single leaf and are not shuffled; this setting does not
    affect the ids. Null and empty texts produce an empty list. All rows are preserved, including
    those with null or duplicate ids, and empty input produces no rows. With ``and_decode``, the
    output of :func:`decode` is added in the same task.
    """
    if leaf_bytes < 4 * vocabulary.context_bytes():
        raise ValueError(
            f"leaf_bytes must be at least {4 * vocabulary.context_bytes()}."
        )
    added_cols = ("token_ids", "decoded") if and_decode else ("token_ids",)
    spellings = _build_decode_table(vocabulary)

    def with_outputs(
        df: DataFrame, encode_fn: Callable[[pa.Array], Columns], input_col: str
    ) -> DataFrame:
        def encode_and_decode(values: pa.Array) -> Columns:
            (ids,) = encode_fn(values)
            return [ids, *_decode_ids(spellings, ids)]

        if and_decode:
            return with_computed_columns(
                df, encode_and_decode, f"{TOKEN_IDS}, {DECODED}", input_col
            )
        return with_computed_columns(df, encode_fn, TOKEN_IDS, input_col)

    encode_leaves = partial(_encode_leaves, vocabulary)
    is_long = zeroifnull(octet_length("text")) > leaf_bytes
    long_docs = with_row_key(alias_passthrough_columns(docs).filter(is_long))

    leaves = map_text_chunks(
        long_docs.select(*ROW_KEY, "text"),
        partial(_split_into_leaves, leaf_bytes),
        "_id_key long, _text_key long, place long, text string",
    )
    # Deduplicating the leaves of duplicate rows also shuffles each text's leaves across tasks.
    encoded_leaves = with_computed_columns(leaves.distinct(), encode_leaves, TOKEN_IDS)
    sorted_leaves = sort_array(collect_list(struct("place", "token_ids")))
    trees = encoded_leaves.groupBy(*ROW_KEY).agg(
        sorted_leaves["token_ids"].alias("_leaves")
    )
    merge_leaves = partial(_merge_leaf_batch, vocabulary, spellings)
    long_encoded = with_outputs(long_docs.join(trees, ROW_KEY), merge_leaves, "_leaves")

    short_encoded = with_outputs(
        alias_passthrough_columns(docs).filter(~is_long), encode_leaves, "text"
    )
    return restore_passthrough_columns(short_encoded, docs, *added_cols).union(
        restore_passthrough_columns(long_encoded, docs, *added_cols)
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``, including special tokens.

    Null and unknown ids are skipped, invalid UTF-8 is replaced with U+FFFD, and a null or empty
    list decodes to an empty string.
    """
    return with_computed_columns(
        encoded,
        partial(_decode_ids, _build_decode_table(vocabulary)),
        DECODED,
        "token_ids",
    )


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build the lookup table from token id to bytes, with an empty last entry for unknown ids."""
    return pa.array([*vocabulary.tokens, b""], pa.large_binary())


def _decode_ids(spellings: pa.Array, lists: pa.Array) -> Columns:
    unknown_id = len(spellings) - 1
    ids = lists.flatten().fill_null(unknown_id).to_numpy()
    data, token_offsets = to_utf8_buffer(
        spellings.take(np.where(ids < 0, unknown_id, ids.clip(max=unknown_id)))
    )
    texts = to_binary_array(data, token_offsets[list_offsets(lists)]).to_pylist()
    return [[text.decode(errors="replace") for text in texts]]


def _bisect_text(text: bytes, leaf_bytes: int) -> list[bytes]:
    if len(text) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    while text[middle] & 0xC0 == 0x80:
        middle -= 1
    return _bisect_text(text[:middle], leaf_bytes) + _bisect_text(
        text[middle:], leaf_bytes
    )


def _split_into_leaves(leaf_bytes: int, docs: pa.RecordBatch) -> Columns:
    texts = docs["text"].cast(pa.large_binary()).to_pylist()
    leaf_rows = [
        (i, *leaf)
        for i, text in enumerate(texts)
        for leaf in enumerate(_bisect_text(text, leaf_bytes))
    ]
    row_indices, positions, leaves = map(list, zip(*leaf_rows))
    return [*(docs[name].take(row_indices) for name in ROW_KEY), positions, leaves]


def _encode_leaves(vocabulary: Vocabulary, texts: pa.Array) -> Columns:
    pieces, offsets = vocabulary.pre_tokenize(texts)
    ids = vocabulary.encode_pieces(pieces.dictionary).take(pieces.indices)
    return [to_list_array(ids.flatten(), list_offsets(ids)[offsets])]


def _merge_leaf_batch(
    vocabulary: Vocabulary, spellings: pa.Array, trees: pa.Array
) -> Columns:
    encodings = [
        _merge_leaf_encodings(vocabulary, spellings, leaves.values) for leaves in trees
    ]
    return [pa.array(encodings, pa.list_(pa.int32()))]


def _merge_leaf_encodings(
    vocabulary: Vocabulary, spellings: pa.Array, leaves: pa.Array
) -> np.ndarray:
    """Merge the encodings of a text's leaves into the encoding of the full text."""
    leaf_ids = leaves.flatten().to_numpy()
    leaf_offsets = list_offsets(leaves)
    data, token_offsets = to_utf8_buffer(spellings.take(leaf_ids))
    text = data.tobytes()
    splits = vocabulary.cuts(data, sizes_to_offsets([len(data)]))

    def count_bytes(ids: np.ndarray) -> int:
        return sum(len(vocabulary.tokens[token]) for token in ids.tolist())

    def encode_window(start: int, end: int) -> list[int]:
        inner_splits = splits[
            np.searchsorted(splits, start, "right") : np.searchsorted(splits, end)
        ]
        pieces = (text[a:b] for a, b in pairwise([start, *inner_splits.tolist(), end]))
        return [token for piece in pieces for token in vocabulary.encode_piece(piece)]

    def merge_halves(left: np.ndarray, right: np.ndarray, boundary: int) -> np.ndarray:
        # The initial window covers every split that a half may have misplaced for lack of context.
        radius = vocabulary.context_bytes() + 1
        while True:
            tail, head = left[-radius:], right[:radius]
            window = encode_window(
                boundary - count_bytes(tail), boundary + count_bytes(head)
            )
            left_matches = radius >= len(left) or window[0] == tail[0]
            right_matches = radius >= len(right) or window[-1] == head[-1]
            if left_matches and right_matches:
                return np.concatenate(
                    [left[:-radius], window, right[radius:]], dtype=np.int32
                )
            radius *= 2

    def merge_subtree(start: int, end: int) -> np.ndarray:
        if end - start == 1:
            return leaf_ids[leaf_offsets[start] : leaf_offsets[end]]
        middle = (start + end) // 2
        return merge_halves(
            merge_subtree(start, middle),
            merge_subtree(middle, end),
            token_offsets[leaf_offsets[middle]],
        )

    return merge_subtree(0, len(leaves))
