"""Edge case tests for stability tiers and demand quadrants."""

import random

import pytest

from shelfpulse.operators import segmentation
from tests.tables import SALES_SCHEMA, make_df, make_series_rows

PROFILE_SCHEMA = (
    "store bigint, dept bigint, n_weeks bigint, mean_sales double, cv_sales double"
)


def collect_tiers_by_dept(tiers):
    return [row.stability_tier for row in tiers.orderBy("dept").collect()]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (
            "signed",
            [
                "Stable",
                "Semi-Volatile",
                "Highly Volatile",
                "Highly Volatile",
                "Unknown",
            ],
        ),
        (
            "abs",
            [
                "Highly Volatile",
                "Stable",
                "Semi-Volatile",
                "Highly Volatile",
                "Unknown",
            ],
        ),
        ("positive_only", [None, "Stable", "Semi-Volatile", "Highly Volatile", None]),
    ],
)
def test_short_series_are_excluded_from_tiers_and_thresholds(spark, mode, expected):
    stats = [
        (12, -2, -0.5),
        (12, 1, 0.1),
        (12, 1, 0.2),
        (12, 1, 0.9),
        (12, 0, None),
        (11, 1, 99),
    ]
    profile = make_df(
        spark, PROFILE_SCHEMA, [(1, dept, *row) for dept, row in enumerate(stats)]
    )
    assert (
        collect_tiers_by_dept(
            segmentation.assign_stability_tiers(profile, cv_mode=mode)
        )
        == expected
    )


def test_equal_cvs_get_same_tier_regardless_of_row_order(spark):
    rng = random.Random(0)
    cents = [rng.randrange(100, 900_000) for _ in range(50)]
    rows = [
        row
        for dept in range(1, 21)
        for row in make_series_rows(1, dept, (amount * dept / 100 for amount in cents))
    ]
    rng.shuffle(rows)
    profile = segmentation.build_pair_profile(
        make_df(spark, SALES_SCHEMA, rows).repartition(5)
    )
    assert set(collect_tiers_by_dept(segmentation.assign_stability_tiers(profile))) == {
        "Stable"
    }


def test_quadrants_classify_threshold_values_as_high_and_nulls_as_low(spark):
    stats = [(1, 5), (2, 4), (3, 3), (4, 2), (5, 1), (None, None)]
    profile = make_df(
        spark, PROFILE_SCHEMA, [(1, dept, 9, *row) for dept, row in enumerate(stats)]
    )
    quadrants = segmentation.demand_quadrants(profile).orderBy("dept").collect()
    assert [segmentation.QUADRANTS.index(row.quadrant) for row in quadrants] == [
        2,
        2,
        3,
        1,
        1,
        3,
    ]


def test_representative_pairs_use_lowest_key_for_ties_and_null_distances(spark):
    tied, partly_null, all_null, _ = segmentation.QUADRANTS
    rows = [
        (2, 1, 9, 0.1, 0.7, tied),
        (1, 5, 9, 0.7, 0.1, tied),
        (3, 1, 9, 5.0, None, partly_null),
        (4, 1, 9, 900.0, 0.3, partly_null),
        (6, 1, 0, None, None, all_null),
        (5, 1, 1, 5.0, None, all_null),
    ]
    selected = segmentation.select_representative_pairs(
        make_df(spark, f"{PROFILE_SCHEMA}, quadrant string", rows)
    )
    store_by_quadrant = dict(selected.select("quadrant", "store").collect())
    assert store_by_quadrant == {tied: 1, partly_null: 4, all_null: 5}
