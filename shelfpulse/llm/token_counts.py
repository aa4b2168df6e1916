"""Exact token counting that skips BPE merges for pre-tokens known to encode as one token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfpulse.llm.arrays import segment_sums
from shelfpulse.llm.batches import Columns, with_computed_columns
from shelfpulse.llm.byte_bpe import Vocabulary


def find_atomic_tokens(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode as a single token, verified by encoding each.

    Vocabulary membership is not sufficient: an earlier merge can consume bytes that the string's
    own merges need.
    """
    tokens = pa.array(vocabulary.tokens, pa.large_binary())
    return tokens.filter(pc.equal(vocabulary.encode_pieces(tokens).value_lengths(), 1))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the encoding of each full text.

    Pre-tokens returned by :func:`find_atomic_tokens` count as 1; the rest are deduplicated and
    BPE-encoded. A special token in the text counts as 1, and no special tokens are added. Null
    and empty texts count as 0. Rows are counted independently, regardless of id, with no shuffle.
    Empty input returns no rows.
    """
    atomic_tokens = find_atomic_tokens(vocabulary)

    def count_batch(texts: pa.Array) -> Columns:
        pieces, offsets = vocabulary.pre_tokenize(texts)
        is_atomic = pc.is_in(pieces.dictionary, atomic_tokens).to_numpy(
            zero_copy_only=False
        )
        non_atomic_pieces = pieces.dictionary.filter(~is_atomic)
        tokens_per_piece = np.ones(len(is_atomic), np.int64)
        tokens_per_piece[~is_atomic] = vocabulary.encode_pieces(
            non_atomic_pieces
        ).value_lengths()
        return [segment_sums(tokens_per_piece[pieces.indices.to_numpy()], offsets)]

    return with_computed_columns(docs, count_batch, "n_tokens long")
