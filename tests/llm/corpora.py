"""Small test corpora. All texts are synthetic, and the garbled ones are intentional."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfpulse.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th he in er an re on at en nd ing tion".split(),
    "fr": "eau ou é è ai ment que oi ç ier aux".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12345 !!! ...",
    "  spaces   around\tand\n\nbetween \n",
    "no break spaces\u0085and\x1ccontrols\x00here",
    "İstanbul ǅ ß ΟΔΟΣ é 日本語のテキスト 👩‍👩‍👧 \U0001e5d0\U00010940",
    "it's they're we'll I'd 'tis ''s !'ve 'S don't'",
    "before<|endoftext|> after <|endoftext|><|endoftext|> <|endoftext",
    "same line\nsame line\n\n \n \nsame line \nsame line",
    "again " * 300,
    "x" * 5_000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc node size start end prefix seed place words key n count rank lead block tree signature"
    " leaves item_id is_good n_docs _id_key _leaves _hidden2 a.b"
).split()


def generate_words(seed: object, n_words: int, lang: str = "en") -> list[str]:
    """Generate deterministic synthetic words from the syllables of ``lang``."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def replace_words(
    words: list[str], positions: object, prefix: str = "changed"
) -> list[str]:
    """Return a copy of ``words`` with placeholders at the given positions."""
    return [
        f"{prefix}{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case and very long texts, null and extreme IDs, and duplicate IDs and rows."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, " ".join(generate_words("long", 40_000))], first_id
        )
    )
    duplicate_text = " ".join(generate_words("twice", 60))
    unique_texts = [" ".join(generate_words(n, 50)) for n in "abcde"]
    rows += zip([None, None, -7, -7, 2**62], unique_texts)
    return [
        *rows,
        (-8, duplicate_text),
        (-8, duplicate_text),
        (None, None),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (id, text[, lang[, source]]) tuples."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or 0) for row in rows
    ]
    return (
        spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA)
        .coalesce(n_partitions)
        .checkpoint()
    )


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names the operators also use, each with its name as its value."""
    return docs.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that the default columns added by :func:`with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(table_path(data_dir, name), columns=list(columns))
    return list(zip(*table.to_pydict().values()))
