"""Document quality classifier: a linear SVM on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a binary vector of hashed n-grams. Each feature is scaled by its
log-count ratio between the two classes, and the vector is L2-normalised. The hinge loss is
minimised by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from shelfpulse.llm.arrays import (
    combine,
    duplicate_mask,
    mix64,
    run_offsets,
    segment_ids,
)
from shelfpulse.llm.batches import (
    Columns,
    with_computed_columns,
    map_batches,
    iter_text_chunks,
)
from shelfpulse.llm.words import Words, ngram_fingerprints, split_words
from shelfpulse.workspace import broadcast_if_small

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS
WORD_ORDERS, SHAPE_ORDERS = (1, 2), (1, 2, 3)

# Slope of the sigmoid that maps margins to scores: margins of +1 and -1 score 0.88 and 0.12.
SCORE_SLOPE = 2.0

# The solver stops once the duality gap is at most this fraction of the primal objective.
GAP_TOLERANCE = 0.01


class QualityModel(NamedTuple):
    """Fitted model parameters: per-feature log-count ratios and weights, plus the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    max_svm_rows: int = 20_000,
) -> QualityModel:
    """Train the classifier on documents whose ``doc_id`` is labelled 0 or 1 in ``labels``.

    Log-count ratios are computed over all labelled documents. The SVM is fitted in a single task
    on at most ``max_svm_rows`` of them, sampled by id hash. ``cost`` is the SVM's C parameter,
    which weights the loss against the L2 penalty. Null ids and other label values are ignored,
    conflicting labels resolve to the minimum, and documents are not deduplicated. With no
    labels, the model scores every document 0.5.
    """
    labels_by_doc = labels.filter(col(label_col).isin(0, 1)).groupBy("doc_id")
    doc_labels = broadcast_if_small(
        labels_by_doc.agg((F.min(label_col) == 1).alias("is_good"))
    )
    labelled = docs.select("doc_id", "text").join(doc_labels, "doc_id")
    counts = _count_features(labelled)

    # Compute the hash cutoff from the ids alone so that unsampled texts are never shuffled.
    id_hash = xxhash64("doc_id")
    lowest_hashes = (
        labelled.select(id_hash.alias("ticket"))
        .orderBy("ticket")
        .limit(max_svm_rows + 1)
    )
    n_hashes, hash_cutoff = lowest_hashes.agg(count("*"), F.max("ticket")).first()
    sample = (
        labelled.filter(id_hash < hash_cutoff) if n_hashes > max_svm_rows else labelled
    )
    sample = sample.repartition(1).sortWithinPartitions(id_hash, "text")
    weights_df = map_batches(
        sample, partial(_fit_svm, counts, cost), "feature int, weight double"
    )

    features, values = weights_df.toArrow().columns
    weights = np.zeros(N_FEATURES + 1)
    weights[features.to_numpy()] = values.to_numpy()
    return QualityModel(
        _log_count_ratios(counts, counts.sum(axis=1)), weights[:-1], weights[-1]
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality_score`` between 0 and 1, where 0.5 or higher predicts label 1.

    Each row is scored independently on its full text, regardless of id, with no shuffle. Null
    and empty texts are scored by the intercept alone. Empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> Columns:
        features, offsets = extract_ngram_features(texts)
        rows = segment_ids(offsets)
        scaled = model.ratios[features]
        norms = np.sqrt(np.bincount(rows, scaled**2, len(texts)))
        dot_products = np.bincount(rows, scaled * model.weights[features], len(texts))
        margins = dot_products / np.where(norms > 0, norms, 1) + model.intercept
        return [(1 + np.tanh(SCORE_SLOPE * margins / 2)) / 2]

    return with_computed_columns(docs, score_batch, "quality_score double")


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed word and word-shape n-grams, with per-text offsets."""
    words = split_words(texts)
    fingerprints = words.fingerprints()
    rows = words.rows()
    keys = []
    for symbols, orders in (
        (fingerprints, WORD_ORDERS),
        (_word_shapes(words, fingerprints), SHAPE_ORDERS),
    ):
        for n in orders:
            features = (
                ngram_fingerprints(symbols, n) >> np.uint64(64 - FEATURE_BITS)
            ).view(np.int64)
            keys.append((rows << FEATURE_BITS | features)[words.window_starts(n)])
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_offsets(keys)[:-1]]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return (keys & N_FEATURES - 1).astype(np.int32), offsets


def _word_shapes(words: Words, fingerprints: np.ndarray) -> np.ndarray:
    """Hash each word's shape, a feature that generalises to unseen words.

    The shape is the character class of the word's first and last bytes, plus whether it starts
    a trigram that is repeated in the same text.
    """
    char_classes = np.arange(256)
    for first, last in (b"az", b"AZ", b"09", b"\x80\xff"):
        char_classes[first : last + 1] = first
    starts = words.window_starts(3)
    is_repeated = np.zeros(len(fingerprints), bool)
    is_repeated[starts] = duplicate_mask(
        combine(ngram_fingerprints(fingerprints, 3), mix64(words.rows()))[starts]
    )
    first = char_classes[words.data[words.starts]]
    last = char_classes[words.data[words.ends - 1]]
    return mix64(first << 9 | last << 1 | is_repeated)


def _count_features(labelled: DataFrame) -> np.ndarray:
    """Return each feature's document frequency in bad (row 0) and good (row 1) texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(2 * N_FEATURES, np.int64)
        for docs in iter_text_chunks(batches):
            features, offsets = extract_ngram_features(docs["text"])
            is_good = docs["is_good"].to_numpy(zero_copy_only=False)
            np.add.at(counts, features + N_FEATURES * is_good[segment_ids(offsets)], 1)
        indices = np.flatnonzero(counts)
        yield [indices, counts[indices]]

    partial_counts = map_batches(labelled, count_partition, "cell int, n long")
    indices, totals = partial_counts.groupBy("cell").sum("n").toArrow().columns
    counts = np.zeros(2 * N_FEATURES, np.float32)
    counts[indices.to_numpy()] = totals.to_numpy()
    return counts.reshape(2, N_FEATURES)


def _log_count_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good versus bad texts.

    Smoothing is proportional to class size, so an unseen feature has a log ratio of zero.
    """
    totals = totals + 1
    log_bad, log_good = np.log(counts / totals[:, None] + 1 / totals.min())
    return log_good - log_bad


def _fit_svm(
    counts: np.ndarray, cost: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Fit the SVM and yield its non-zero weights, with the intercept at index ``N_FEATURES``."""
    totals = counts.sum(axis=1)
    vectors, labels = [], []
    for docs in iter_text_chunks(batches):
        features, offsets = extract_ngram_features(docs["text"])
        for doc_features, is_good in zip(
            np.split(features, offsets[1:-1]), docs["is_good"].to_pylist()
        ):
            # Use leave-one-out counts to avoid label leakage: unseen texts are not in the counts.
            loo_counts = counts[:, doc_features]
            loo_counts[int(is_good)] -= 1
            scaled = _log_count_ratios(loo_counts, totals)
            values = np.append(scaled / (np.linalg.norm(scaled) or 1), np.float32(1))
            vectors.append((np.append(doc_features, np.int32(N_FEATURES)), values))
            labels.append(1 if is_good else -1)
    weights = dual_coordinate_descent(vectors, labels, N_FEATURES + 1, cost)
    nonzero_indices = np.flatnonzero(weights)
    yield [nonzero_indices, weights[nonzero_indices]]


def dual_coordinate_descent(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    n_features: int,
    cost: float,
) -> np.ndarray:
    """Minimise |w|^2/2 + cost * sum(hinge loss) over non-zero sparse (indices, values) vectors."""
    weights = np.zeros(n_features)
    duals = np.zeros(len(vectors))
    squared_norms = [float(values @ values) for _, values in vectors]
    rng = np.random.default_rng(0)

    def margin(row: int) -> float:
        indices, values = vectors[row]
        return labels[row] * (weights.take(indices) @ values)

    while True:
        for row in rng.permutation(len(vectors)):
            dual = min(
                max(duals[row] + (1 - margin(row)) / squared_norms[row], 0), cost
            )
            if dual != duals[row]:
                indices, values = vectors[row]
                weights[indices] += (dual - duals[row]) * labels[row] * values
                duals[row] = dual
        penalty = weights @ weights / 2
        objective = penalty + cost * sum(
            max(0, 1 - margin(row)) for row in range(len(vectors))
        )
        if objective - (duals.sum() - penalty) <= GAP_TOLERANCE * objective:
            return weights
