"""Detect benchmark contamination in training text using spaced seeds and only built-in functions.

A document leaks a benchmark item if they share a 13-word window with at most two substitutions.
A seed mask selects six words near each position and skips those in between. For any two
substitutions, some mask avoids both at some position (Burkhardt and Kärkkäinen, 2003). Joining on
the seed hashes therefore has no false negatives, and only the context of each hit needs verifying.

Words are lowercased runs of letters, marks and digits, so matching ignores case and punctuation.
"""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfpulse.llm.batches import (
    ROW_KEY,
    alias_passthrough_columns,
    restore_passthrough_columns,
    with_row_key,
)
from shelfpulse.llm.joins import materialize_build_side

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Seed hits tend to be consecutive, so they are tracked per segment of this many words.
SEGMENT_WORDS = 32


class SpacedSeeds(NamedTuple):
    """Match criteria and seed masks. In a mask, 1 selects a word and 0 skips it."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")
    min_item_words: int = 8

    def picks(self) -> list[list[int]]:
        """Return the word offsets selected by each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def is_lossless(self) -> bool:
        """Return whether every match produces a seed hit, wherever its substitutions are."""
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.picks()
            for start in range(self.window - offsets[-1])
        ]
        return min(map(len, self.masks)) <= self.min_item_words and all(
            any(placement.isdisjoint(substituted) for placement in placements)
            for substituted in combinations(range(self.window), self.substitutions)
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``leaked_items``, ``n_leaked_words`` and ``contaminated``, computed over the full text.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Items shorter than the
    window must match exactly and in full; null items and those under ``min_item_words`` are ignored.
    An item with a null id flags the document but is not listed, and duplicate items count once.
    Null and empty texts are never flagged. All rows are preserved, including those with null or
    duplicate ids, and either input may be empty.
    """
    if not seeds.is_lossless():
        raise ValueError(f"The masks of {seeds} would miss some leaks.")
    keyed_docs = with_row_key(alias_passthrough_columns(docs))
    windows = _find_contaminated_windows(
        keyed_docs.select(*ROW_KEY, "text"), benchmark, seeds
    )
    leaked_words = windows.select(*ROW_KEY, "item_id", explode("places").alias("place"))
    leaks = leaked_words.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("item_id")).alias("leaked_items"),
        size(collect_set("place")).cast("long").alias("n_leaked_words"),
    )
    flags = {
        "leaked_items": coalesce("leaked_items", array()),
        "n_leaked_words": zeroifnull("n_leaked_words"),
        "contaminated": col("n_leaked_words").isNotNull(),
    }
    leaks = materialize_build_side(leaks, "leaked_items")
    return restore_passthrough_columns(
        keyed_docs.join(leaks, ROW_KEY, "left").withColumns(flags), docs, *flags
    )


def _find_contaminated_windows(
    texts: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the row key, ``item_id`` and word positions (``places``) of each matching window."""
    items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    items = _with_word_hashes(items).filter(size("words") >= seeds.min_item_words)
    item_seeds = _explode_seed_hashes(items, _word_positions(), seeds).select(
        "seed",
        "item_id",
        _context_words(seeds).alias("item_words"),
        least("place", lit(seeds.window - 1)).alias("item_at"),
        least(size("words"), lit(seeds.window)).alias("width"),
    )
    item_seeds = materialize_build_side(item_seeds, "item_words")

    # The first pass keeps rows narrow so that it also scales to benchmarks that are too large to
    # broadcast. The second pass fetches the context words around each hit.
    distinct_seeds = materialize_build_side(item_seeds.select("seed").distinct())
    hits = _explode_seed_hashes(
        _with_word_hashes(texts), _word_positions(), seeds
    ).join(distinct_seeds, "seed", "left_semi")
    segment_start = col("place") - col("place") % SEGMENT_WORDS
    hit_segments = hits.groupBy(*ROW_KEY).agg(
        collect_set(segment_start).alias("stretches")
    )
    candidate_docs = _with_word_hashes(
        texts.join(materialize_build_side(hit_segments, "stretches"), ROW_KEY)
    )
    positions = transform(
        "stretches", lambda start: sequence(start, start + SEGMENT_WORDS - 1)
    )
    doc_seeds = _explode_seed_hashes(candidate_docs, flatten(positions), seeds).select(
        *ROW_KEY,
        "seed",
        "place",
        _context_words(seeds).alias("doc_words"),
        least("place", lit(seeds.window - 1)).alias("doc_at"),
    )
    return _verify_seed_hits(doc_seeds.join(item_seeds, "seed"), seeds)


def _verify_seed_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Compare each window containing a hit word by word; ``lead`` is the hit's offset within it."""
    hit_offset, width = col("lead"), col("width")
    windows = hits.withColumn(
        "lead", explode(sequence(lit(0), least("doc_at", "item_at")))
    )

    def get_word(side: str, offset: Column | int) -> Column:
        return get(f"{side}_words", col(f"{side}_at") - hit_offset + offset)

    n_mismatches = sum(
        when(
            (width > offset) & (get_word("doc", offset) != get_word("item", offset)), 1
        ).otherwise(0)
        for offset in range(seeds.window)
    )
    in_bounds = (
        get_word("doc", width - 1).isNotNull() & get_word("item", width - 1).isNotNull()
    )
    max_mismatches = when(width == seeds.window, seeds.substitutions).otherwise(0)
    start = col("place") - hit_offset
    matches = windows.filter(in_bounds & (n_mismatches <= max_mismatches))
    return matches.select(
        *ROW_KEY, "item_id", sequence(start, start + width - 1).alias("places")
    )


def _with_word_hashes(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its word hashes, using a generator so they are evaluated only once."""
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    hashes = transform(words, lambda word: xxhash64(word))
    return texts.withColumn("words", explode(array(hashes))).drop("text")


def _word_positions() -> Column:
    return sequence(lit(0), greatest(size("words") - 1, lit(0)))


def _explode_seed_hashes(
    texts: DataFrame, positions: Column, seeds: SpacedSeeds
) -> DataFrame:
    """Return one ``seed`` hash row per position (``place``) and mask that fits within the text."""
    position = col("place")

    def hash_seed(mask_index: int, offsets: list[int]) -> Column:
        seed_hash = xxhash64(
            lit(mask_index), *(get("words", position + offset) for offset in offsets)
        )
        return when(position + offsets[-1] < size("words"), seed_hash)

    hashes = array(
        *(
            hash_seed(mask_index, offsets)
            for mask_index, offsets in enumerate(seeds.picks())
        )
    )
    exploded = texts.withColumn("place", explode(positions))
    return exploded.withColumn("seed", explode(hashes)).filter(col("seed").isNotNull())


def _context_words(seeds: SpacedSeeds) -> Column:
    """Return the slice of words that can share a window with the word at ``place``."""
    start = greatest(col("place") - (seeds.window - 1), lit(0))
    return F.slice("words", start + 1, col("place") + seeds.window - start)
