"""Test that spaced-seed decontamination matches brute-force alignment and uses no Python UDFs."""

import re
from collections import Counter
from itertools import combinations

import pytest

from shelfpulse.llm import joins, queries
from shelfpulse.llm.decontamination import SpacedSeeds, flag_contamination
from shelfpulse.workspace import stage
from tests.comparison import assert_same_rows
from tests.llm import brute_force, corpora

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION, SHORT, NAMELESS = (
    corpora.generate_words(*args) for args in (("q", 40), ("s", 9), ("n", 15))
)
BENCHMARK_ROWS = [
    *[(1, " ".join(QUESTION))] * 2,
    (2, " ".join(SHORT)),
    (3, "too short to be evidence"),
    (4, None),
    (5, ""),
    (6, " ".join(QUESTION[20:])),
    (None, " ".join(NAMELESS)),
]


def test_flags_any_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(corpora.replace_words(QUESTION[3:16], positions))
        for positions in substitutions
    ]
    docs = corpora.documents(spark, list(enumerate(texts)))
    flagged = flag_contamination(
        docs, spark.createDataFrame(BENCHMARK_ROWS, BENCHMARK_SCHEMA)
    )
    expected = [(n, len(positions) == 2) for n, positions in enumerate(substitutions)]
    assert_same_rows(flagged.select("doc_id", "contaminated"), expected)


def test_injected_leaks_and_edge_cases_match_brute_force(either_session):
    filler = corpora.generate_words("filler", 30)
    texts = [
        " ".join(filler + QUESTION + filler + QUESTION[:14]),
        ",\n".join(QUESTION[5:18]).upper(),
        " ".join(corpora.replace_words(QUESTION, range(0, 40, 5))),
        " ".join(filler + SHORT),
        " ".join(NAMELESS),
        " ".join(filler + QUESTION[:10] + filler),
        " ".join(corpora.replace_words(SHORT, [8]) + filler),
        "this is too short to be evidence of anything at all",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        *corpora.make_edge_case_rows(),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(either_session, rows), "contaminated"
    )
    result = flag_contamination(
        docs, either_session.createDataFrame(BENCHMARK_ROWS, BENCHMARK_SCHEMA)
    ).collect()

    corpora.assert_conflicting_columns_preserved(result)
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {row.doc_id for row in result if row.contaminated} == {0, 1, 2, 3, 4, None}
    for row in result:
        assert (row.leaked_items, row.n_leaked_words) == brute_force.find_contamination(
            row.text, BENCHMARK_ROWS
        )


def test_rejects_masks_that_could_miss_a_leak(spark):
    docs = corpora.documents(spark, [])
    benchmark = spark.createDataFrame(BENCHMARK_ROWS, BENCHMARK_SCHEMA)
    with pytest.raises(ValueError, match="miss some leaks"):
        flag_contamination(docs, benchmark, SpacedSeeds(masks=("111111",)))


def test_empty_tables(spark):
    docs = corpora.documents(spark, [(1, "a")])
    benchmark = spark.createDataFrame(BENCHMARK_ROWS, BENCHMARK_SCHEMA)
    assert not flag_contamination(docs.limit(0), benchmark).collect()
    assert not flag_contamination(docs, benchmark.limit(0)).first().contaminated


def test_query_on_sample_corpus(spark, small_dir):
    items = corpora.read_table_rows(small_dir, "benchmark", "item_id", "text")
    docs = corpora.read_table_rows(small_dir, "documents", "doc_id", "text")
    leaks = [
        (doc_id, *brute_force.find_contamination(text, items)) for doc_id, text in docs
    ]
    assert any(n for _, _, n in leaks)
    expected = [(doc_id, n > 0, len(leaked_ids), n) for doc_id, leaked_ids, n in leaks]
    assert_same_rows(queries.benchmark_contamination(spark, small_dir), expected)


def test_plans_have_no_python_udfs_or_cross_joins(
    spark, small_dir, monkeypatch, capsys
):
    def explain_and_stage(df, purpose):
        df.explain()
        return stage(df, purpose)

    monkeypatch.setattr(joins, "stage", explain_and_stage)
    queries.benchmark_contamination(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert "regexp_extract_all" in plans
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
