"""Test that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from shelfpulse.sources.tables import table_path
from tests.llm import corpora

QUESTION = corpora.generate_words("question", 25)
PASSAGE = corpora.generate_words("passage", 60)


def write_data_dir(spark, data_dir, rows: list[tuple]) -> str:
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "n_words", "contaminated"
    )
    docs.write.parquet(table_path(data_dir, "documents"))
    benchmark = spark.createDataFrame(
        [(1, " ".join(QUESTION))], "item_id long, text string"
    )
    benchmark.write.parquet(table_path(data_dir, "benchmark"))
    return str(data_dir)


def test_pipeline_handles_duplicates_leaks_and_edge_cases(spark, tmp_path):
    unique_words = [corpora.generate_words(n, 120) for n in range(6)]
    words_by_id = {
        1: unique_words[0],
        2: unique_words[0],
        3: corpora.replace_words(unique_words[0], [60]),
        4: unique_words[1] + PASSAGE,
        5: PASSAGE + unique_words[2],
        6: PASSAGE,
        7: unique_words[3] + QUESTION,
        8: unique_words[4],
        None: unique_words[5],
    }
    rows = [(doc_id, " ".join(words), "en") for doc_id, words in words_by_id.items()]
    long_text = " ".join(corpora.generate_words("long", 30_000, "fr"))
    rows += [
        rows[7],
        (9, long_text, "fr"),
        (10, " ".join(corpora.generate_words(1, 50, "ru"))),
    ]
    rows += [(11, None, "en"), (12, ""), (13, "12 34 !!")]

    result = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows)).collect()
    expected = {
        1: unique_words[0],
        4: unique_words[1],
        5: unique_words[2],
        8: unique_words[4],
        None: unique_words[5],
        9: long_text.split(),
    }
    assert len(result) == len(expected)
    assert {row.doc_id: row.text.split() for row in result} == expected
    corpora.assert_conflicting_columns_preserved(result)
    for row in result:
        assert row.round_trips and row.n_tokens == len(row.token_ids) > 0
        assert (row.n_chars, row.n_words) == (len(row.text), "n_words")


@pytest.mark.parametrize("rows", [[], [(None, None), (1, ""), (2, None)]])
def test_stages_pass_through_tables_without_text(spark, tmp_path, rows):
    data_dir = write_data_dir(spark, tmp_path, rows)
    docs = corpora.documents(spark, rows)
    for name, run_stage in corpus_pipeline.PIPELINE_STAGES:
        result = run_stage(spark, docs, data_dir)
        assert result.count() == len(rows)
        assert (
            result.dtypes == docs.dtypes
            or name == corpus_pipeline.PIPELINE_STAGES[-1][0]
        )
