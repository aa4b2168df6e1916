"""Tests for column expressions against hand-computed expected values.

The malformed input strings are synthetic.
"""

import datetime
import math
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds

from shelfpulse.columns import MARKDOWN_COLS
from shelfpulse.functions import (
    aggregates,
    arithmetic,
    dates,
    labels,
    markdowns,
    parsing,
)
from tests.tables import BAD_DATES, BAD_NUMBERS, make_df, values


def read_all(spark, parser, raw_values):
    df = make_df(spark, "text string", [(text,) for text in raw_values])
    return dict(df.select("text", parser("text")).collect())


def test_parse_date_is_day_first_with_optional_zero_padding(spark):
    expected = {
        "05/02/2010": datetime.date(2010, 2, 5),
        "5/2/2010": datetime.date(2010, 2, 5),
        "29/2/2024": datetime.date(2024, 2, 29),
        **dict.fromkeys(
            (*BAD_DATES, "12/31/2021", "00/00/0000", "1/1/0000", "001/1/2020")
        ),
    }
    assert read_all(spark, parsing.parse_date, expected) == expected


def test_strict_parse_date_raises_on_invalid_input_but_allows_null(spark):
    def parse_strict(col):
        return parsing.parse_date(col, strict=True)

    assert read_all(spark, parse_strict, [None]) == {None: None}
    with pytest.raises(SparkRuntimeException, match="31/02/2010"):
        read_all(spark, parse_strict, ["31/02/2010"])


def test_parse_decimal(spark):
    expected = {"1.5": 1.5, " -2 ": -2.0, "+.5": 0.5, "7.": 7.0, "1.2E+03": 1200.0}
    expected |= dict.fromkeys((*BAD_NUMBERS, "\t1", "1 2", "1e", "9" * 50_000 + "x"))
    assert read_all(spark, parsing.parse_decimal, expected) == expected


def test_parse_integer_accepts_only_64_bit_integers(spark):
    expected = {" +7 ": 7, "007": 7, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys((str(2**63), "1.0", "1e3", "", "7L"))
    assert read_all(spark, parsing.parse_integer, expected) == expected


def test_parse_boolean_accepts_only_true_and_false(spark):
    expected = {"TRUE": True, "fAlse": False} | dict.fromkeys(
        ("yes", "1", "t", " true")
    )
    assert read_all(spark, parsing.parse_boolean, expected) == expected


def test_split_csv_line_splits_on_unquoted_commas(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        ',"x"': ["", "x"],
        '"' + '"",' * 100_000 + '"': ['",' * 100_000],
        'a,"open': None,
    }
    assert read_all(spark, parsing.split_csv_line, expected) == expected


def test_iso_week_can_belong_to_previous_year(spark):
    parts = dates.calendar_parts(lit(datetime.date(2010, 1, 1)))
    assert tuple(spark.range(1).select(*parts.values()).first()) == (2010, 1, 53)


def test_utc_day_truncates_timestamp_in_utc(spark):
    timestamps = timestamp_seconds(lit(86_399)), timestamp_seconds(lit(-1))
    days = spark.range(1).select(*map(dates.utc_day, timestamps)).first()
    assert tuple(days) == (datetime.date(1970, 1, 1), datetime.date(1969, 12, 31))


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ((5.0, -10.0, None, None, None), (-5.0, 1, False)),
        ((None,) * 5, (0.0, 0, False)),
        ((0.1, 0.2, -0.3, 0.0, None), (0.0, 2, False)),
        ((1.0, 2.0, 3.0, 4.0, 0.005), (10.005, 5, True)),
    ],
)
def test_markdown_total_active_count_and_flag(spark, amounts, expected):
    df = make_df(
        spark, ", ".join(f"{name} double" for name in MARKDOWN_COLS), [amounts]
    )
    result_df = df.select(
        markdowns.markdown_total(),
        markdowns.markdown_active_count(),
        markdowns.markdown_active_flag(),
    )
    assert tuple(result_df.first()) == expected


def test_offsetting_amounts_sum_to_exactly_zero(spark):
    df = values(spark, [0.1, 0.2, -0.3])
    result_df = df.agg(aggregates.money_sum("x"), aggregates.money_mean("x"))
    assert tuple(result_df.first()) == (0.0, 0.0)


def test_money_sum_preserves_fractional_cents_and_large_totals(spark):
    assert (
        values(spark, [0.00125] * 2).agg(aggregates.money_sum("x")).first()[0] == 0.0025
    )
    assert values(spark, [1e18] * 3).agg(aggregates.money_sum("x")).first()[0] == 3e18


def test_constant_column_has_zero_std_and_null_correlation(spark):
    df = spark.range(999, numPartitions=7).withColumn("x", F.col("id") * 0 + 0.1)
    result = df.agg(
        aggregates.sample_std("x"), aggregates.correlation("x", "id")
    ).first()
    assert tuple(result) == (0.0, None)


def test_round_to_bits_preserves_order_and_magnitude(spark):
    rng = random.Random(0)
    numbers = [rng.choice((-1, 1)) * rng.lognormvariate(0, 40) for _ in range(2000)]
    numbers += [0.0, 5e-324, 1.7e308, -1.7e308, *(1 + step / 512 for step in range(64))]
    df = values(spark, numbers).select("x", arithmetic.round_to_bits("x", 7))
    exact, rounded = zip(*sorted(df.collect()), strict=True)
    assert list(rounded) == sorted(rounded)
    assert rounded == pytest.approx(exact, rel=2**-7, abs=0)


def test_cv_keeps_sign_of_mean_and_is_null_for_zero_mean(spark):
    cv_exprs = (
        arithmetic.coefficient_of_variation(lit(1.0), lit(mean)) for mean in (-2.0, 0.0)
    )
    assert tuple(spark.range(1).select(*cv_exprs).first()) == (-0.5, None)


def test_signed_log(spark):
    result_df = values(spark, [1 - math.e, 0.0, math.e - 1]).select(
        arithmetic.signed_log("x")
    )
    assert [row[0] for row in result_df.collect()] == pytest.approx([-1, 0, 1])


def test_cv_on_cut_point_gets_less_volatile_tier(spark):
    tier_expr = labels.tier_label("x", lit(0.1), lit(0.2))
    tiers_df = values(spark, [0.1, 0.2, 0.21, None]).select(tier_expr)
    assert [row[0] for row in tiers_df.collect()] == [
        *labels.TIERS,
        labels.UNKNOWN_TIER,
    ]
