"""Test that suffix-tree deduplication removes the same words as brute-force n-gram counting."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from shelfpulse.llm import queries
from shelfpulse.llm.substring_dedup import remove_repeated_substrings
from shelfpulse.llm.suffix_tree import SuffixTree
from tests.comparison import assert_same_rows
from tests.llm import brute_force, corpora


def compute_expected_removals(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, word count, removed word positions and remaining text."""
    removals = []
    duplicate_positions = brute_force.find_duplicate_positions(
        [text for _, text in rows], window
    )
    for (doc_id, text), removed_positions in zip(rows, duplicate_positions):
        words = brute_force.words(text)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        removals.append((doc_id, len(words), frozenset(removed_positions), kept_text))
    return removals


def assert_removals_match(
    result_rows: list, input_rows: list[tuple], window: int
) -> None:
    removals = []
    for row in result_rows:
        removed_positions = frozenset(
            pos for span in row.removed_spans for pos in range(*span)
        )
        assert row.n_removed == len(removed_positions)
        assert removed_positions or row.kept_text == row.text
        removals.append(
            (
                row.doc_id,
                row.n_words,
                removed_positions,
                " ".join(brute_force.words(row.kept_text)),
            )
        )
    assert Counter(removals) == Counter(compute_expected_removals(input_rows, window))


def test_leaves_share_nodes_up_to_common_prefix_length():
    tree = SuffixTree(
        np.array([[1, 2, 3], [300, 0, 0], [1, 2, 4], [1, 2, 3], [300, 0, 0]])
    )
    assert tree.nodes(1).tolist() == [1, 2, 1, 1, 2]
    assert tree.nodes(3).tolist() == [1, 3, 2, 1, 4]


def test_window_length_boundary_and_edge_cases(either_session):
    passage = corpora.generate_words("passage", 80)
    texts = [
        corpora.generate_words(1, 20) + passage[:35] + corpora.generate_words(2, 9),
        passage[:35],
        corpora.generate_words(3, 50) + passage[40:74] + ["first"],
        ["second"] + passage[40:74],
        corpora.generate_words(4, 40) + ["and"] + corpora.generate_words(4, 40),
    ]
    separators = [" ", "\n", " \t ", "  ", " "]
    rows = [
        *enumerate(sep.join(text) for sep, text in zip(separators, texts)),
        *corpora.make_edge_case_rows(),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(either_session, rows), "n_words"
    )
    result = remove_repeated_substrings(docs).collect()
    corpora.assert_conflicting_columns_preserved(result)
    assert_removals_match(result, rows, 35)
    removed_counts = {row.doc_id: row.n_removed for row in result}
    assert [removed_counts[doc_id] for doc_id in range(5)] == [35, 35, 0, 0, 80]


@pytest.mark.parametrize(("window", "group_size"), [(9, 20_000), (9, 3), (1, 2)])
def test_extending_skewed_prefixes_does_not_change_result(cramped, window, group_size):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 120))) for _ in range(80)]
    rows = list(enumerate([*texts, *["a b a b a b a b a b a b"] * 5, "unique"]))
    result = remove_repeated_substrings(
        corpora.documents(cramped, rows), window, group_size
    ).collect()
    assert_removals_match(result, rows, window)


def test_kept_text_preserves_whitespace(spark):
    rows = [(1, " keep\tme a b c\nand  me\n"), (2, "last\na b c\n")]
    result = remove_repeated_substrings(corpora.documents(spark, rows), 3).select(
        "doc_id", "kept_text"
    )
    assert_same_rows(result, [(1, " keep\tme and  me\n"), (2, "last\n")])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_empty_table_and_texts_shorter_than_window(spark, rows):
    assert_removals_match(
        remove_repeated_substrings(corpora.documents(spark, rows)).collect(), rows, 35
    )


def test_query_on_sample_corpus(spark, medium_dir):
    removals = compute_expected_removals(
        corpora.read_table_rows(medium_dir, "documents", "doc_id", "text"), 35
    )
    assert_same_rows(
        queries.repeated_passage_removal(spark, medium_dir),
        [
            (i, n, len(removed), hashlib.sha256(text.encode()).hexdigest())
            for i, n, removed, text in removals
        ],
    )
