"""Test language identification: rank-order n-gram profiles, distances and held-out accuracy."""

from collections import Counter

import pytest
import regex
from pyspark.sql.functions import avg, col

from shelfpulse.llm import queries
from shelfpulse.llm.language_id import identify_language, learn_profiles
from tests.llm import corpora

LABELLED_ROWS = [
    (n, " ".join(corpora.generate_words(n, 200, lang)), lang)
    for n, lang in enumerate(["en", "fr"])
]


def build_ngram_profile(text: str | None, size: int) -> list[str]:
    counts = Counter()
    for word in regex.findall(r"\p{L}+", text or ""):
        padded = f" {''.join(letter.lower()[0] for letter in word)} "
        counts.update(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_profiles_count_every_labelled_text(spark):
    rows = [
        *LABELLED_ROWS,
        LABELLED_ROWS[0],
        (7, "More", "en"),
        (8, "other", None),
        (9, None, "de"),
    ]
    profiles = learn_profiles(corpora.documents(spark, [*rows, (10, "42", "es")]), 50)
    english_text = f"{LABELLED_ROWS[0][1]} {LABELLED_ROWS[0][1]} More"
    assert profiles == {
        "en": build_ngram_profile(english_text, 50),
        "fr": build_ngram_profile(LABELLED_ROWS[1][1], 50),
    }


def test_prediction_minimizes_out_of_place_distance_on_edge_cases(spark):
    profiles = {lang: build_ngram_profile(text, 60) for _, text, lang in LABELLED_ROWS}
    profiles["tied"] = profiles["fr"]
    rows = [
        *corpora.make_edge_case_rows(),
        (1, " ".join(corpora.generate_words(5, 30, "fr"))),
    ]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows), "lang_pred")
    result = identify_language(docs, profiles, 60).collect()

    corpora.assert_conflicting_columns_preserved(result)
    assert len(result) == len(rows)
    for row in result:
        doc_profile, expected = build_ngram_profile(row.text, 60), ("und", 0)
        if doc_profile:
            distance, lang = min(
                (
                    sum(
                        abs(p.index(g) - rank) if g in p else 60
                        for rank, g in enumerate(doc_profile)
                    ),
                    lang,
                )
                for lang, p in profiles.items()
            )
            expected = (lang, pytest.approx(1 - distance / (60 * len(doc_profile))))
        assert (row.lang_pred, row.lang_score) == expected


def test_empty_tables(spark):
    empty_df = corpora.documents(spark, [])
    assert learn_profiles(empty_df) == {}
    assert not identify_language(empty_df, {"en": ["e"]}).collect()
    assert (
        identify_language(corpora.documents(spark, LABELLED_ROWS), {}).first().lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    held_out = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )
