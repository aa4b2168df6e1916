"""Substring deduplication with prefix-partitioned suffix trees (after Mansour et al., 2011).

A suffix tree over the whole corpus is too large to build, so suffixes are partitioned by prefix:

1. Count prefixes one third of the window long. A suffix with a unique prefix cannot be part of a
   long enough repeat and is dropped. Suffixes that share a prefix form a group if they fit in
   memory.
2. Repartition the suffixes of hot prefixes (``is_crowded``) by longer prefixes. A prefix that is
   still hot at the full window length is itself a long enough repeat and needs no tree.
3. Build each group's subtree from the actual words in a single task. Its internal nodes are the
   right-maximal repeats. A second tree over the reversed words preceding each leaf extends them
   to the left, and maximal repeats that span at least one window are removed.

The tree is sparse. Each window is represented by one suffix, its *anchor*, which starts at the
window's minimizer: the prefix-length n-gram with the smallest hash. Identical windows select the
same anchor and adjacent windows usually share one, so a twelfth of the suffixes are enough to find
every repeat. Hashes are only used for partitioning; removed text is always compared word by word.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    regexp_replace,
    size,
    struct,
    xxhash64,
)

from shelfpulse.llm.arrays import (
    sizes_to_offsets,
    range_coverage_mask,
    reduce_windows,
    duplicate_mask,
    to_list_array,
    list_offsets,
    run_offsets,
    segment_ids,
    segment_sums,
    to_utf8_buffer,
)
from shelfpulse.llm.batches import (
    ROW_KEY,
    Columns,
    with_computed_columns,
    alias_passthrough_columns,
    map_groups,
    map_text_chunks,
    restore_passthrough_columns,
    with_row_key,
)
from shelfpulse.llm.joins import with_hash_join_hint, lookup_join
from shelfpulse.llm.suffix_tree import SuffixTree
from shelfpulse.llm.words import (
    WHITESPACE_PATTERN,
    Words,
    ngram_fingerprints,
    split_words,
)
from shelfpulse.workspace import stage

# A passage is a contiguous part of a document that begins at word index ``start``.
PASSAGE_KEY = [*ROW_KEY, "start"]
PASSAGE_KEY_DDL = "_id_key long, _text_key long, start int"

ADDED_COLUMN_TYPES = {
    "n_words": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<start: int, end: int>>",
    "kept_text": "string",
}


class Windows(NamedTuple):
    """Parallel arrays of each window's row, first word index, anchor and anchor prefix hash."""

    rows: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    prefixes: np.ndarray

    def take(self, selector: np.ndarray) -> "Windows":
        """Return the windows selected by an index array or boolean mask."""
        return Windows(*(column[selector] for column in self))


def remove_repeated_substrings(
    docs: DataFrame, window: int = 35, max_group_size: int = 20_000
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``.

    A word is removed if it is part of ``window`` consecutive words that also occur elsewhere in
    the input, including in the same text. Every occurrence is removed, even the first. Spans are
    half-open ranges of word indices. ``kept_text`` preserves the original whitespace, except after
    removed words. ``max_group_size`` caps the leaves per subtree and does not affect the result.

    Null texts stay null with a word count of 0, and texts shorter than the window are unchanged.
    All rows are preserved, including those with null or duplicate ids; duplicate rows count as
    repeats of each other. Empty input returns no rows.
    """
    keyed_docs = with_row_key(alias_passthrough_columns(docs))
    spans = _find_repeated_spans(keyed_docs, window, max_group_size)
    spans_by_doc = spans.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    docs_with_spans = keyed_docs.join(
        spans_by_doc.hint("shuffle_hash"), ROW_KEY, "left"
    )
    ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in ADDED_COLUMN_TYPES.items()
    )
    return restore_passthrough_columns(
        with_computed_columns(
            docs_with_spans, _remove_spans, ddl, struct("text", "spans")
        ),
        docs,
        *ADDED_COLUMN_TYPES,
    )


def _find_repeated_spans(
    keyed_docs: DataFrame, window: int, max_group_size: int
) -> DataFrame:
    """Return the row key, ``start`` and ``end`` of spans covering all repeated windows."""
    passages = keyed_docs.withColumn("start", lit(0))
    span_dfs = []
    step = -(-window // 3)
    for length in (*range(step, window, step), window):
        texts = passages.select(*PASSAGE_KEY, "text")
        shared_prefixes = stage(
            _find_shared_prefixes(texts, window, length, max_group_size), "prefixes"
        )
        counts_by_is_hot = dict(
            shared_prefixes.groupBy("is_crowded").agg(F.sum(size("prefixes"))).collect()
        )
        if False in counts_by_is_hot:
            # Keep all document columns so that this join and the final one share a single shuffle.
            cold_prefixes = shared_prefixes.filter("not is_crowded").hint(
                "shuffle_hash"
            )
            span_dfs.append(
                _spans_from_subtrees(
                    passages.join(cold_prefixes, PASSAGE_KEY), window, length
                )
            )
        if True not in counts_by_is_hot:
            break
        hot_passages = texts.join(
            with_hash_join_hint(
                shared_prefixes.filter("is_crowded"), counts_by_is_hot[True]
            ),
            PASSAGE_KEY,
        )
        extract_passages = partial(_extract_passages, window, length)
        passages = stage(
            map_text_chunks(
                hot_passages, extract_passages, f"{PASSAGE_KEY_DDL}, text string"
            ),
            "passages",
        )
    else:
        span_dfs.append(_spans_from_hot_windows(passages, window))
    empty_df = keyed_docs.sparkSession.createDataFrame(
        [], f"{PASSAGE_KEY_DDL}, end int"
    )
    return reduce(DataFrame.union, span_dfs) if span_dfs else empty_df


def _find_shared_prefixes(
    passages: DataFrame, window: int, length: int, max_group_size: int
) -> DataFrame:
    """Return each passage's non-unique ``prefixes``, with hot prefixes in a separate row."""

    def count_prefixes(chunk: pa.RecordBatch) -> Columns:
        windows = _anchor_windows(split_words(chunk["text"]), window, length)
        suffixes = windows.take(run_offsets(windows.anchors)[:-1])
        suffixes = suffixes.take(np.lexsort([suffixes.prefixes, suffixes.rows]))
        offsets = run_offsets(suffixes.rows, suffixes.prefixes)
        distinct = suffixes.take(offsets[:-1])
        keys = chunk.select(PASSAGE_KEY).take(distinct.rows).columns
        return [*keys, distinct.prefixes, np.diff(offsets)]

    prefix_counts = stage(
        map_text_chunks(
            passages, count_prefixes, f"{PASSAGE_KEY_DDL}, prefix long, n int"
        ),
        "suffixes",
    )
    group_sizes = (
        prefix_counts.groupBy("prefix").agg(F.sum("n").alias("size")).filter("size > 1")
    )
    shared_prefixes = prefix_counts.join(
        stage(group_sizes, "groups").hint("shuffle_hash"), "prefix"
    )
    is_hot = (col("size") > max_group_size).alias("is_crowded")
    return shared_prefixes.groupBy(*PASSAGE_KEY, is_hot).agg(
        collect_set("prefix").alias("prefixes")
    )


def _spans_from_subtrees(passages: DataFrame, window: int, length: int) -> DataFrame:
    extract_leaves = partial(_extract_leaves, window, length)
    leaves = map_text_chunks(
        passages,
        extract_leaves,
        f"{PASSAGE_KEY_DDL}, text string, prefix long, lead int",
    )
    find_repeats = partial(_find_maximal_repeats, window, length)
    return map_groups(leaves, "prefix", find_repeats, f"{PASSAGE_KEY_DDL}, end int")


def _spans_from_hot_windows(passages: DataFrame, window: int) -> DataFrame:
    """Verify windows with hot hashes by counting exact texts, so no task holds a whole group."""

    def extract_windows(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"])
        windows = _anchor_windows(words, window, window)
        return _windows_to_passages(
            chunk, words, windows, run_offsets(windows.starts), window
        )

    windows = map_text_chunks(
        passages, extract_windows, f"{PASSAGE_KEY_DDL}, text string"
    )
    windows = windows.withColumn(
        "text", regexp_replace("text", f"{WHITESPACE_PATTERN}+", " ")
    )
    repeated = stage(windows.groupBy("text").count().filter("count > 1"), "windows")
    salted = windows.withColumn("place", xxhash64(*PASSAGE_KEY))
    matched = lookup_join(salted, repeated, "text", "count", "inner", spread="place")
    return matched.select(*PASSAGE_KEY, (col("start") + window).alias("end"))


def _anchor_windows(words: Words, window: int, length: int) -> Windows:
    prefixes = ngram_fingerprints(words.fingerprints(), length).view(np.int64)
    # Pack the position into the low 32 bits so the minimum identifies the leftmost smallest hash.
    packed = prefixes << 32 | np.arange(len(prefixes))
    starts = words.window_starts(window)
    anchors = (
        reduce_windows(packed, window - length + 1, np.minimum)[starts] & 0xFFFFFFFF
    )
    return Windows(words.rows()[starts], starts, anchors, prefixes[anchors])


def _filter_windows_by_prefix(
    chunk: pa.RecordBatch, words: Words, window: int, length: int
) -> Windows:
    """Return the windows whose anchor prefix is in the chunk's ``prefixes`` column."""
    windows = _anchor_windows(words, window, length)
    offsets = run_offsets(windows.anchors)
    is_match = np.isin(
        windows.prefixes[offsets[:-1]], chunk["prefixes"].flatten().to_numpy()
    )
    return windows.take(np.repeat(is_match, np.diff(offsets)))


def _windows_to_passages(
    chunk: pa.RecordBatch,
    words: Words,
    windows: Windows,
    offsets: np.ndarray,
    window: int,
) -> Columns:
    """Return the passage covered by each run of consecutive windows."""
    rows = windows.rows[offsets[:-1]]
    first_words = windows.starts[offsets[:-1]]
    last_words = windows.starts[offsets[1:] - 1] + window - 1
    raw_bytes = words.data.tobytes()
    texts = [
        raw_bytes[start:end]
        for start, end in zip(
            words.starts[first_words].tolist(), words.ends[last_words].tolist()
        )
    ]
    starts = chunk["start"].to_numpy()[rows] + first_words - words.bounds[rows]
    return [*chunk.select(ROW_KEY).take(rows).columns, starts, texts]


def _extract_passages(window: int, length: int, chunk: pa.RecordBatch) -> Columns:
    words = split_words(chunk["text"])
    windows = _filter_windows_by_prefix(chunk, words, window, length)
    offsets = run_offsets(windows.rows, windows.starts - np.arange(len(windows.starts)))
    return _windows_to_passages(chunk, words, windows, offsets, window)


def _extract_leaves(window: int, length: int, chunk: pa.RecordBatch) -> Columns:
    """Return one row per anchor with its windows' text; ``lead`` words precede the anchor."""
    words = split_words(chunk["text"])
    windows = _filter_windows_by_prefix(chunk, words, window, length)
    offsets = run_offsets(windows.anchors)
    first_windows = windows.take(offsets[:-1])
    passage_cols = _windows_to_passages(chunk, words, windows, offsets, window)
    return [
        *passage_cols,
        first_windows.prefixes,
        first_windows.anchors - first_windows.starts,
    ]


def _find_maximal_repeats(window: int, length: int, leaves: pa.RecordBatch) -> Columns:
    """Return the spans covered by repeated windows. ``leaves`` must hold complete groups."""
    words = split_words(leaves["text"])
    symbols = words.symbols()
    lead = leaves["lead"].to_numpy()
    anchors = words.bounds[:-1] + lead
    n_after = words.counts() - lead

    def gather_symbols(
        start_indices: np.ndarray, step: int, n_words: np.ndarray, width: int
    ) -> np.ndarray:
        gathered = symbols.take(
            start_indices[:, None] + step * np.arange(width), mode="clip"
        )
        return np.where(np.arange(width) < n_words[:, None], gathered, 0)

    forward_tree = SuffixTree(gather_symbols(anchors, 1, n_after, window))
    reverse_tree = SuffixTree(gather_symbols(anchors - 1, -1, lead, window - length))

    # Leaves under a node of depth d share a window if the preceding window - d words also match.
    is_repeat_start = np.zeros(len(symbols), bool)
    for n_before in range(window - length + 1):
        leaf_indices = np.flatnonzero(
            (lead >= n_before) & (n_after >= window - n_before)
        )
        node_keys = forward_tree.nodes(window - n_before) << 32 | reverse_tree.nodes(
            n_before
        )
        is_repeat_start[anchors[leaf_indices] - n_before] = duplicate_mask(
            node_keys[leaf_indices]
        )

    starts = np.flatnonzero(is_repeat_start)
    rows = words.rows()[starts]
    # All windows of a leaf overlap, so its repeats merge into a single span.
    offsets = run_offsets(rows)
    rows = rows[offsets[:-1]]
    shift = leaves["start"].to_numpy()[rows] - words.bounds[rows]
    span_cols = [starts[offsets[:-1]] + shift, starts[offsets[1:] - 1] + shift + window]
    return [*leaves.select(ROW_KEY).take(rows).columns, *span_cols]


def _remove_spans(marked: pa.StructArray) -> Columns:
    texts = marked.field("text")
    spans = marked.field("spans")
    words = split_words(texts)
    first_words = words.bounds[segment_ids(list_offsets(spans))]
    starts, ends = (
        field.to_numpy() + first_words for field in spans.flatten().flatten()
    )
    is_removed = range_coverage_mask(starts, ends, len(words.starts))

    removed = np.flatnonzero(is_removed)
    rows = words.rows()[removed]
    runs = run_offsets(rows, removed - np.arange(len(removed)))
    rows = rows[runs[:-1]]
    starts = removed[runs[:-1]]
    ends = removed[runs[1:] - 1] + 1

    _, text_offsets = to_utf8_buffer(texts)
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_offsets[rows + 1]
    )
    raw_bytes = words.data.tobytes()
    kept_texts = texts.cast(pa.large_binary()).to_pylist()
    span_offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    for row in np.unique(rows):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        kept_ranges = zip(
            [text_offsets[row], *byte_ends[row_spans]],
            [*byte_starts[row_spans], text_offsets[row + 1]],
        )
        kept_texts[row] = b"".join(raw_bytes[start:end] for start, end in kept_ranges)

    span_cols = [starts - words.bounds[rows], ends - words.bounds[rows]]
    merged_spans = to_list_array(
        pa.StructArray.from_arrays(span_cols, ["start", "end"]), span_offsets
    )
    return [
        words.counts(),
        segment_sums(is_removed, words.bounds),
        merged_spans,
        kept_texts,
    ]
