"""Self-join documents on the Jaccard similarity of word shingles, using a MinHash LSH forest.

1. Documents with identical shingle sets are deduplicated into one *text*, indexed in every trie.
2. The tries are partitioned into subtrees, and large subtrees into tiles, for parallel search.
3. Each text is assigned to a bounded-size *block* (``home``) within its largest subtree. For each
   pair of blocks, the texts with a candidate in the other block are co-located and compared
   exactly. A text is therefore shuffled once per candidate block rather than once per candidate.
4. Each block pair emits link counts and a spanning forest, whose components are the classes.

This spreads a large group of near-duplicates over many tasks without materializing pairs as rows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from shelfpulse.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    number,
    run_offsets,
    segment_ids,
    to_utf8_buffer,
)
from shelfpulse.llm.batches import (
    ROW_KEY,
    Columns,
    with_computed_columns,
    alias_passthrough_columns,
    map_batches,
    map_groups,
    restore_passthrough_columns,
    iter_text_chunks,
    with_row_key,
)
from shelfpulse.llm.components import connected_components
from shelfpulse.llm.joins import lookup_join, materialize_build_side
from shelfpulse.llm.lsh_forest import LSHForest, shingle_sets
from shelfpulse.workspace import stage

SHINGLE_WORDS = 5

# When sizing blocks, a text takes one slot plus an extra slot per this many shingles.
SHINGLES_PER_SLOT = 2_000


class BlockMember(NamedTuple):
    """A text in a block pair, which may pair a block with itself.

    ``is_visitor`` marks the probe side: texts from the higher-id block of two distinct blocks.
    """

    lesser_home: int
    greater_home: int
    is_visitor: bool
    node: bytes
    n_copies: int
    shingles: np.ndarray


def similarity_classes(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    n: int = SHINGLE_WORDS,
    block_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``class_id`` and ``n_links``.

    Two documents are linked if their sets of ``n``-word shingles have a Jaccard similarity of at
    least the forest's threshold. ``n_links`` is the number of linked rows, including exact
    duplicates. A class is a connected component, identified by its minimum ``doc_id`` (null if all
    its ids are null). Each task compares blocks of about ``block_size`` texts at a time.

    A text shorter than ``n`` words is a single shingle. Null and empty texts have no links and keep
    their own id. All rows are preserved, including those with null or duplicate ids; repeated rows
    count as exact duplicates. Empty input returns no rows.
    """
    return restore_passthrough_columns(
        _assign_similarity_classes(docs, forest, n, block_size),
        docs,
        "class_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    n: int = SHINGLE_WORDS,
    block_size: int = 256,
) -> DataFrame:
    """Keep one row per class from :func:`similarity_classes`, preserving the input schema.

    The row with the lowest id is kept; null ids sort last, and ties are broken by text hash. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    representatives = _assign_similarity_classes(docs, forest, n, block_size).filter(
        "leads"
    )
    row_key_window = Window.partitionBy(*ROW_KEY).orderBy(asc_nulls_last("doc_id"))
    deduplicated = representatives.withColumn(
        "n", row_number().over(row_key_window)
    ).filter("n = 1")
    return restore_passthrough_columns(deduplicated, docs)


def _assign_similarity_classes(
    docs: DataFrame, forest: LSHForest, n: int, block_size: int
) -> DataFrame:
    """Add the row key, ``class_id``, ``n_links`` and ``leads`` (true for class representatives)."""
    keyed_docs = with_row_key(alias_passthrough_columns(docs))
    doc_id = col("doc_id").cast("long")
    sort_key = struct(doc_id.isNull().alias("lacks_id"), *ROW_KEY)
    with_signatures = with_computed_columns(
        keyed_docs.select(sort_key.alias("row"), "text"),
        partial(_compute_signatures, forest, n),
        "node binary, size int, signature binary",
    )
    signatures = stage(with_signatures.drop("text").filter("size > 0"), "signatures")
    texts = signatures.groupBy("node").agg(
        count("*").alias("n_copies"),
        F.min("row").alias("row"),
        *(first(name).alias(name) for name in ("size", "signature")),
    )
    texts = stage(texts, "texts")

    candidate_blocks = materialize_build_side(
        _find_candidate_blocks(texts, forest, block_size), "homes"
    )
    candidates = (
        keyed_docs.select(*ROW_KEY, "text")
        .join(candidate_blocks, ROW_KEY)
        .dropDuplicates(ROW_KEY)
    )
    edges = stage(_verify_candidates(candidates, forest.threshold, n), "findings")
    classes = materialize_build_side(_summarise_classes(texts, edges))

    row_key, representative_key = (
        col(name).dropFields("lacks_id") for name in ("row", "leader")
    )
    assignments = signatures.join(classes, "node").select(
        *(f"row.{name}" for name in ROW_KEY),
        when(~col("leader.lacks_id"), col("leader._id_key")).alias("class_id"),
        "n_links",
        (row_key == representative_key).alias("leads"),
    )
    assigned_docs = keyed_docs.join(
        materialize_build_side(assignments.distinct()), ROW_KEY, "left"
    )
    singleton_defaults = {"class_id": doc_id, "n_links": lit(0), "leads": lit(True)}
    return assigned_docs.withColumns(
        {name: coalesce(name, value) for name, value in singleton_defaults.items()}
    )


def _compute_signatures(forest: LSHForest, n: int, texts: pa.Array) -> Columns:
    sets = shingle_sets(texts, n)
    return [
        list(map(xxhash.xxh3_128_digest, sets)),
        list(map(len, sets)),
        forest.signatures(sets),
    ]


def _split_group(group_size: Column, block_size: int) -> tuple[Column, Column]:
    """Return the number of hash buckets for a group of texts, and each text's bucket index."""
    n_buckets = ceil(group_size / block_size).cast("int")
    return n_buckets, pmod(F.hash("node"), n_buckets)


def _find_candidate_blocks(
    texts: DataFrame, forest: LSHForest, block_size: int
) -> DataFrame:
    """Return each text that has candidates, with its block (``home``) and theirs (``homes``)."""
    label_bytes = 2 * forest.depth
    prefix_bytes = 2 * forest.subtree_depth()
    tree = explode(sequence(lit(0), lit(forest.n_trees - 1)))
    prefix = substring("signature", col("tree") * label_bytes + 1, prefix_bytes)
    indexed = texts.withColumn("tree", tree).withColumn(
        "subtree", xxhash64("tree", prefix)
    )

    n_slots = (count("*") + F.sum("size") / SHINGLES_PER_SLOT).alias("n_places")
    subtrees = indexed.groupBy("subtree").agg(n_slots, count("*").alias("n_leaves"))
    collisions = indexed.join(
        materialize_build_side(subtrees.filter("n_leaves > 1")), "subtree"
    )
    memberships = collisions.groupBy("node").agg(
        collect_list(struct("n_places", "n_leaves", "subtree", "tree")).alias(
            "subtrees"
        )
    )
    largest_subtree = array_max("subtrees")
    block_id = xxhash64(
        largest_subtree["subtree"],
        _split_group(largest_subtree["n_places"], block_size)[1],
    )
    leaves = texts.join(memberships, "node").select(
        "node", "size", "signature", block_id.alias("home"), inline("subtrees")
    )

    # Each tile covers two buckets of a subtree, so every pair of leaves shares at least one tile.
    n_buckets, bucket = _split_group(col("n_leaves"), block_size)
    tiled = leaves.withColumn("other", explode(sequence(lit(0), n_buckets - 1)))
    tile = xxhash64("subtree", least(bucket, "other"), greatest(bucket, "other")).alias(
        "tile"
    )
    tiled = tiled.filter((col("other") != bucket) | (n_buckets == 1))
    tile_candidates = map_groups(
        tiled.select(tile, "tree", "node", "size", "signature", "home"),
        "tile",
        partial(_find_tile_candidates, forest),
        "node binary, home long, homes array<long>",
    )
    target_blocks = array_distinct(flatten(collect_set("homes"))).alias("homes")
    candidate_blocks = tile_candidates.groupBy("node").agg(
        first("home").alias("home"), target_blocks
    )
    return candidate_blocks.join(
        texts.select("node", "n_copies", "row.*").drop("lacks_id"), "node"
    )


def _find_tile_candidates(forest: LSHForest, leaves: pa.RecordBatch) -> Columns:
    """Return each leaf that has candidates in its tile, with the block ids of those candidates."""
    signatures = (
        to_utf8_buffer(leaves["signature"])[0].view("<u2").reshape(len(leaves), -1)
    )
    tiles, trees, sizes = (leaves[name].to_numpy() for name in ("tile", "tree", "size"))
    block_indices, block_ids = number(leaves["home"].to_numpy())
    leaf_block_keys = [np.empty(0, np.int64)]
    for a, b in forest.candidates(tiles, trees, signatures, sizes):
        leaf_block_keys += [
            a * len(block_ids) + block_indices[b],
            b * len(block_ids) + block_indices[a],
        ]
    leaf_block_keys = np.sort(np.concatenate(leaf_block_keys))
    rows, targets = np.divmod(
        leaf_block_keys[run_offsets(leaf_block_keys)[:-1]], len(block_ids)
    )
    offsets = run_offsets(rows)
    matched_leaves = leaves.select(["node", "home"]).take(rows[offsets[:-1]])
    return [*matched_leaves.columns, to_list_array(block_ids[targets], offsets)]


def _verify_candidates(texts: DataFrame, threshold: float, n: int) -> DataFrame:
    """Return edges from a ``node`` to a ``partner`` in its class, with partial ``n_links`` counts."""
    block_pair = {
        "lesser_home": least("home", "other"),
        "greater_home": greatest("home", "other"),
    }
    partitioned = (
        texts.withColumn("other", explode("homes"))
        .withColumns({**block_pair, "is_visitor": col("home") > col("other")})
        .select(*block_pair, "is_visitor", "node", "n_copies", "text")
        .repartition(*block_pair)
        .sortWithinPartitions(*block_pair, "is_visitor", "node")
    )

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[BlockMember]:
        for chunk in iter_text_chunks(batches):
            metadata = chunk.drop_columns("text").to_pydict().values()
            yield from map(BlockMember, *metadata, shingle_sets(chunk["text"], n))

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        groups = groupby(
            iter_members(batches), key=attrgetter("lesser_home", "greater_home")
        )
        edges = (
            edge
            for _, members in groups
            for edge in _find_similar_pairs(list(members), threshold)
        )
        while rows := list(islice(edges, 10_000)):
            yield list(zip(*rows))

    return map_batches(
        partitioned, compare_blocks, "node binary, partner binary, n_links long"
    )


def _find_similar_pairs(
    members: list[BlockMember], threshold: float
) -> Iterator[tuple[bytes, bytes, int]]:
    """Compare each probe-side text with the build side, or with earlier texts in a single block."""
    build_side = [text for text in members if not text.is_visitor]
    probe_start = len(build_side) if members[-1].is_visitor else 0
    sets = [member.shingles for member in build_side]
    sizes, copy_counts = np.array(
        [(len(text.shingles), text.n_copies) for text in build_side]
    ).T
    vocab, shingle_indices = np.unique(np.concatenate(sets), return_inverse=True)
    incidence = np.zeros((len(vocab), len(build_side)), bool)
    incidence[shingle_indices, segment_ids(sizes_to_offsets(sizes))] = True

    roots = np.arange(len(build_side))
    n_links = np.zeros(len(build_side), np.int64)
    for i, text in enumerate(members[probe_start:], probe_start):
        positions = np.searchsorted(vocab, text.shingles)
        n_common = incidence[
            positions[vocab.take(positions, mode="clip") == text.shingles]
        ].sum(axis=0)
        is_similar = n_common / (sizes + len(text.shingles) - n_common) >= threshold
        if len(linked := np.flatnonzero(is_similar[:i])):
            root = roots[linked].min()
            roots[np.isin(roots, roots[linked])] = roots[i : i + 1] = root
            n_links[linked] += text.n_copies
            yield text.node, build_side[root].node, copy_counts[linked].sum()
    for i in np.flatnonzero(n_links):
        yield build_side[i].node, build_side[roots[i]].node, n_links[i]


def _summarise_classes(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``n_links`` and the representative (``leader``) of each duplicated or linked text."""
    roots = connected_components(edges.select("node", "partner"))
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = texts.join(
        link_counts.join(roots, "node", "left"), "node", "left"
    ).select(
        "node",
        "row",
        coalesce("root", "node").alias("root"),
        (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
    )
    members = stage(members.filter("n_links > 0"), "members")
    representatives = members.groupBy("root").agg(
        F.min("row").alias("leader"), count("*").alias("size")
    )
    joined = lookup_join(
        members,
        stage(representatives, "leaders"),
        "root",
        "size",
        "inner",
        spread="node",
    )
    return joined.select("node", "leader", "n_links")
