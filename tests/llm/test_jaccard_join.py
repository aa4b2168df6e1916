"""Test that the LSH forest finds the same similar pairs and clusters as an all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfpulse.llm import queries
from shelfpulse.llm.components import connected_components
from shelfpulse.llm.jaccard_join import drop_near_duplicates, similarity_classes
from shelfpulse.llm.lsh_forest import LSHForest
from tests.comparison import assert_same_rows
from tests.llm import brute_force, corpora


def make_near_duplicate_rows() -> list[tuple]:
    rng = random.Random(4)
    base = corpora.generate_words("base", 150)
    edits = {f"copy{n}-": rng.sample(range(150), n % 4) for n in range(70)}
    variants = [
        corpora.replace_words(base, positions, prefix)
        for prefix, positions in edits.items()
    ]
    chain_words = corpora.generate_words("line", 400)
    chain = [chain_words[start : start + 100] for start in range(0, 300, 8)]
    # Sharing 40 of 50 shingles gives a Jaccard similarity of exactly 0.8; 39 of 49 is just below.
    at_threshold = corpora.generate_words("edge", 54)
    below_threshold = corpora.generate_words("under", 53)
    texts = [
        *variants,
        *chain,
        at_threshold,
        at_threshold[:44],
        below_threshold,
        below_threshold[:43],
        ["a b"],
        ["a\nb"],
        ["a"],
    ]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts), 1), *corpora.make_edge_case_rows()]


@pytest.mark.parametrize(("session", "block_size"), [("spark", 256), ("cramped", 6)])
def test_clusters_and_link_counts_match_brute_force(request, session, block_size):
    rows = make_near_duplicate_rows()
    docs = corpora.documents(request.getfixturevalue(session), rows)
    docs = corpora.with_conflicting_columns(docs, "class_id", "n_links")
    result = similarity_classes(docs, block_size=block_size).collect()
    corpora.assert_conflicting_columns_preserved(result)
    result = Counter((row.doc_id, row.class_id, row.n_links) for row in result)
    assert result == Counter(brute_force.cluster_duplicates(rows))


def test_keeps_one_row_per_cluster(spark):
    text, other_text = (" ".join(corpora.generate_words(seed, 90)) for seed in "xy")
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, ""),
        (9, ""),
    ]
    rows += [(None, other_text), (None, other_text), (7, None)]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows), "class_id")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [3, 7, 8, 9, None]
    )


def test_pairs_at_threshold_reach_target_recall():
    forest = LSHForest(target_recall=0.9, n_trees=8, spare_leaves=0)
    n_pairs = 2_000
    shingle_hashes = np.random.default_rng(5).integers(
        0, 2**63, (n_pairs, 100), np.uint64
    )
    shingle_sets = [*shingle_hashes[:, :90], *shingle_hashes[:, 10:]]
    signatures = np.array(
        [
            np.frombuffer(signature, "<u2")
            for signature in forest.signatures(shingle_sets)
        ]
    )

    def measure_recall(search_forest: LSHForest) -> float:
        matched_pairs = set()
        sizes = np.full(len(shingle_sets), 90)
        for tree in range(forest.n_trees):
            prefixes = signatures[:, tree * forest.depth :][:, : forest.subtree_depth()]
            subtrees = np.unique(prefixes, axis=0, return_inverse=True)[1]
            for a, b in search_forest.candidates(
                subtrees, np.full(len(shingle_sets), tree), signatures, sizes
            ):
                matched_pairs.update(a[np.abs(a - b) == n_pairs] % n_pairs)
        return len(matched_pairs) / n_pairs

    assert measure_recall(forest) == pytest.approx(
        forest.recall(forest.subtree_depth() + 1), abs=0.02
    )
    assert (
        0.9 <= measure_recall(forest) < measure_recall(forest._replace(spare_leaves=32))
    )


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="more trees"):
        LSHForest(threshold=0.3, n_trees=2).subtree_depth()


def test_connected_components_of_path_and_star_graphs(either_session):
    rng = random.Random(6)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((199, n) for n in range(150, 199)),
        (200, 200),
        (5, 5),
    ]
    edges += [(rng.randrange(100, 150), rng.randrange(100, 150)) for _ in range(30)]
    expected = [
        (n, min(component))
        for n, component in enumerate(brute_force.find_connected_components(201, edges))
    ]
    graph = either_session.createDataFrame(
        [*edges, *edges[:9], (None, 1)], "a long, b long"
    )
    assert_same_rows(
        connected_components(graph), [(n, root) for n, root in expected if n != root]
    )


def test_empty_table(spark):
    assert not similarity_classes(corpora.documents(spark, [])).collect()


def test_query_on_sample_corpus(spark, medium_dir):
    rows = corpora.read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert_same_rows(
        queries.near_duplicate_classes(spark, medium_dir),
        brute_force.cluster_duplicates(rows),
    )
