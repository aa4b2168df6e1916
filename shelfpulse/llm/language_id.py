"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the top character 1- to 3-grams of a text or language in descending frequency.
Each text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from shelfpulse.llm.batches import Columns, with_computed_columns, map_text_chunks

UNDETERMINED = "und"
PROFILE_SIZE = 400

# Caps the number of profiles, which are sent to every task. There are about 8,000 language codes.
MAX_LANGUAGES = 10_000

# An n-gram packs up to three code points into a 64-bit integer, with the last in the lowest bits.
CHAR_BITS = 21
SPACE_CODE_POINT = ord(" ")

Profiles = Mapping[str, Sequence[str]]


def learn_profiles(
    labelled_docs: DataFrame, size: int = PROFILE_SIZE
) -> dict[str, list[str]]:
    """Build a profile for each ``lang`` from the n-gram counts of all its texts.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time.
    Ties are broken in favour of the shorter n-gram, then the lower code points.
    """
    lowercase_table = _build_lowercase_table()

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        langs, ngram_counts = batch["lang"].unique(), []
        for lang in langs:
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            ngram_counts.append(
                np.unique(
                    _extract_ngrams(" ".join(texts), lowercase_table),
                    return_counts=True,
                )
            )
        lang_indices = np.repeat(
            np.arange(len(langs)), [len(ngrams) for ngrams, _ in ngram_counts]
        )
        return [langs.take(lang_indices), *map(np.concatenate, zip(*ngram_counts))]

    valid_docs = labelled_docs.select("lang", "text").dropna()
    counts = map_text_chunks(
        valid_docs, count_ngrams, "lang string, gram long, n long"
    ).groupBy("lang", "gram")
    by_frequency = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    ranked = counts.agg(F.sum("n").alias("n")).withColumn(
        "rank", row_number().over(by_frequency)
    )
    top_ngrams = (
        ranked.filter(col("rank") <= size).limit(MAX_LANGUAGES * size + 1).collect()
    )

    profiles = defaultdict(list)
    for row in sorted(top_ngrams, key=lambda row: (row.lang, row.rank)):
        profiles[row.lang].append(_decode_ngram(row.gram))
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it the right column?"
        )
    return dict(profiles)


def identify_language(
    docs: DataFrame, profiles: Profiles, size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, computed from each row's full text without a shuffle.

    An n-gram's penalty is its rank difference between the two profiles, or ``size`` if the language
    profile lacks it. The score is ``1 - mean penalty / size``. Ties go to the first language in
    sort order. Null texts and texts without letters get ``und`` and 0, as do all texts if
    ``profiles`` is empty. Rows are classified independently of id, and empty input returns no rows.
    """
    lowercase_table = _build_lowercase_table()
    langs = sorted(profiles)
    entries = sorted(
        (_encode_ngram(ngram), lang_index, rank)
        for lang_index, lang in enumerate(langs)
        for rank, ngram in enumerate(profiles[lang][:size])
    )
    known_ngrams, known_langs, known_ranks = (
        np.array(entries, np.int64).reshape(-1, 3).T.copy()
    )

    def predict_language(text: str | None) -> tuple[str, float]:
        ngrams, counts = np.unique(
            _extract_ngrams(text or "", lowercase_table), return_counts=True
        )
        if not (langs and len(ngrams)):
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        starts = np.searchsorted(known_ngrams, profile)
        n_langs = np.searchsorted(known_ngrams, profile, "right") - starts
        ranks = np.repeat(np.arange(len(profile)), n_langs)
        matches = np.arange(len(ranks)) + (starts + n_langs - np.cumsum(n_langs))[ranks]
        match_scores = size - np.abs(known_ranks[matches] - ranks)
        max_distance = size * len(profile)
        distances = max_distance - np.bincount(
            known_langs[matches], match_scores, len(langs)
        )
        return langs[distances.argmin()], 1 - distances.min() / max_distance

    def predict_batch(texts: pa.Array) -> Columns:
        return [
            list(column) for column in zip(*map(predict_language, texts.to_pylist()))
        ]

    return with_computed_columns(
        docs, predict_batch, "lang_pred string, lang_score double"
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and all else to a space."""
    table = np.full(sys.maxunicode + 1, SPACE_CODE_POINT, np.int32)
    all_chars = (
        np.arange(len(table), dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    letters = regex.findall(r"\p{L}", all_chars)
    table[[ord(letter) for letter in letters]] = [
        ord(letter.lower()[0]) for letter in letters
    ]
    return table[: ord(letters[-1]) + 2]


def _extract_ngrams(text: str, lowercase_table: np.ndarray) -> np.ndarray:
    """Return the encoded 1- to 3-grams of each run of letters, padded with a space on both sides."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    chars = lowercase_table.take(code_points, mode="clip").astype(np.int64)
    is_letter = chars != SPACE_CODE_POINT
    bigrams = chars[:-1] << CHAR_BITS | chars[1:]
    trigrams = bigrams[:-1] << CHAR_BITS | chars[2:]
    return np.concatenate(
        [
            chars[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << CHAR_BITS * position
        for position, char in enumerate(reversed(ngram))
    )


def _decode_ngram(encoded: int) -> str:
    prefix, last_code_point = divmod(encoded, 1 << CHAR_BITS)
    return (_decode_ngram(prefix) if prefix else "") + chr(last_code_point)
