"""Test token counts, encoding and decoding against the ``tokenizers`` library."""

import hashlib
import os
import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfpulse.llm import queries
from shelfpulse.llm.bpe_codec import decode, encode
from shelfpulse.llm.byte_bpe import DEFAULT_VOCABULARY, Vocabulary, load_vocabulary
from shelfpulse.llm.token_counts import count_tokens, find_atomic_tokens
from tests.comparison import assert_same_rows
from tests.llm import corpora

FRAGMENTS = [
    *"ab1 !'\n\t é語😀",
    "  ",
    "'s",
    "'ll",
    "re",
    "<|endoftext|>",
    "<|end",
    "aaaa",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> tuple[int, ...]:
    return tuple(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_sequential_and_batch_encoding_match_library(vocabulary, library, texts):
    pieces, offsets = vocabulary.pre_tokenize(pa.array(texts, pa.string()))
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        text_pieces = pieces[start:end].dictionary_decode()
        sequential_ids = sum(map(vocabulary.encode_piece, text_pieces.to_pylist()), [])
        batch_ids = vocabulary.encode_pieces(text_pieces).flatten().to_pylist()
        assert sequential_ids == batch_ids == list(encode_token_ids(library, text))


def test_token_unreachable_by_merge_order_is_not_atomic(spark):
    # "abc" is the merge of "ab" and "c", but the "bc" merge has higher priority.
    tokens = [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"abc"]
    merges = [(98, 99, 256), (97, 98, 257), (257, 99, 258)]
    toy_vocabulary = Vocabulary(tokens, list(range(256)), merges, {})
    assert set(tokens) - set(find_atomic_tokens(toy_vocabulary).to_pylist()) == {b"abc"}
    result = count_tokens(
        corpora.documents(spark, [(1, "abc"), (2, "ab")]), toy_vocabulary
    )
    assert_same_rows(result.select("doc_id", "n_tokens"), [(1, 2), (2, 1)])


def test_token_counts_match_library_on_edge_cases(spark, vocabulary, library):
    rows = corpora.make_edge_case_rows()
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows), "n_tokens")
    result = count_tokens(docs, vocabulary).collect()
    corpora.assert_conflicting_columns_preserved(result)
    expected = Counter(
        (doc_id, len(encode_token_ids(library, text))) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.n_tokens) for row in result) == expected


@pytest.mark.parametrize("leaf_bytes", [120, 16_384])
def test_chunked_encoding_matches_library_and_round_trips(
    spark, vocabulary, library, leaf_bytes
):
    rng = random.Random(1)
    # Garbled texts put chunk boundaries inside multi-byte characters, special tokens and
    # repeated runs whose merges depend on alignment.
    garbled = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(40, 900))) for _ in range(150)
    ]
    runs = [
        unit * n + "z"
        for unit in ("a", " ", "-", "ab", "0", "'s", "語")
        for n in (333, 1_001)
    ]
    rows = [
        *enumerate([*garbled, *runs, "<|endoftext|>" * 77]),
        *corpora.make_edge_case_rows(),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "token_ids", "decoded"
    )

    result = decode(encode(docs, vocabulary, leaf_bytes), vocabulary).collect()
    corpora.assert_conflicting_columns_preserved(result)
    expected = Counter(
        (doc_id, encode_token_ids(library, text), text or "") for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(row.token_ids), row.decoded) for row in result)
        == expected
    )


def test_decodes_invalid_token_sequences(spark, vocabulary, library):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=12) for _ in range(200)
    ]
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ] + ["", "", "a"]
    rows = list(enumerate([*id_sequences, None, [], [None, -1, 64]]))
    decoded = decode(
        spark.createDataFrame(rows, "n int, token_ids array<int>"), vocabulary
    )
    assert_same_rows(decoded.select("n", "decoded"), enumerate(expected))


def test_empty_tables(spark, vocabulary):
    empty_df = corpora.documents(spark, [])
    assert not count_tokens(empty_df, vocabulary).collect()
    assert not decode(encode(empty_df, vocabulary), vocabulary).collect()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="no plain byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_queries_on_sample_corpus(spark, medium_dir, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    source_rows = corpora.read_table_rows(medium_dir, "documents", "doc_id", "text")
    rows = [
        (doc_id, text, encode_token_ids(library, text)) for doc_id, text in source_rows
    ]
    assert_same_rows(
        queries.document_token_counts(spark, medium_dir),
        [(n, len(text.encode()), len(ids), len(ids) > 512) for n, text, ids in rows],
    )
    assert_same_rows(
        queries.encoding_round_trip(spark, medium_dir),
        [
            (n, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
            for n, text, ids in rows
        ],
    )
