"""Tests for joining, ranking, repeating and sampling rows."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from shelfpulse.columns import (
    SALES_COL,
    SERIES_WEEK_KEY,
    HOLIDAY_COL,
    PROMO_COL,
    WEIGHT_COL,
)
from shelfpulse.operators import merge, profiling, ranking, rows
from shelfpulse.operators.excerpts import sample_markdown_rows
from shelfpulse.operators.sampling import sample_rows, with_max_copies
from shelfpulse.operators.skew import skew_join, split_hot_groups
from shelfpulse.plans.distribution import sales_sample
from shelfpulse.plans.promotions import markdown_intensity, markdown_sales_sample
from shelfpulse.sources.tables import read_features, read_sales
from tests.comparison import assert_same_rows
from tests.tables import make_df


def test_only_groups_above_limit_are_hot(cramped):
    keys = [("at the limit",)] * 20 + [("above",)] * 21 + [(None,)] * 30
    df = make_df(cramped, "k string", keys)
    regular_df, hot_df = split_hot_groups(df, ["k"])
    assert_same_rows(regular_df, [("at the limit",)] * 20)
    assert_same_rows(hot_df, [("above",)] * 21)
    assert split_hot_groups(regular_df, ["k"]).hot is None


def test_left_join_keeps_unmatched_rows_and_fans_out_duplicate_keys(either_session):
    left = make_df(
        either_session, "k bigint, a string", [(1, "hot"), (2, "alone"), (None, "null")]
    )
    right = make_df(
        either_session, "k bigint, b bigint", [(None, 0), *((1, b) for b in range(25))]
    )
    expected = [
        (2, "alone", None),
        (None, "null", None),
        *((1, "hot", b) for b in range(25)),
    ]
    assert_same_rows(skew_join(left, right, ["k"], "left"), expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_matches_plain_join(cramped, how):
    left = make_df(
        cramped, "k int, a int", [(k, n % 3) for k in (1, 2, None) for n in range(30)]
    )
    right = make_df(
        cramped, "k int, b int", [(k, n % 4) for k in (1, 3, None) for n in range(40)]
    )
    assert_same_rows(skew_join(left, right, ["k"], how), left.join(right, "k", how))


@pytest.mark.parametrize("n_variants", [1, 5_000], ids=["copies", "distinct rows"])
def test_skew_join_balances_partitions_when_key_is_hot_on_both_sides(spark, n_variants):
    session, n_partitions = spark.newSession(), 8
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed = session.range(6_000).select(
        greatest("id", lit(4_999)), col("id") % n_variants
    )
    joined = skew_join(skewed.toDF("k", "a"), skewed.toDF("k", "b"), ["k"], "left")
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5_000 * 5_000 + 1_000
    assert max(partition_sizes) < 2 * sum(partition_sizes) / n_partitions


def test_pre_shuffle_filter_does_not_change_sample(spark, dirty_dir):
    sales = read_sales(spark, dirty_dir)
    assert_same_rows(
        sample_rows(with_max_copies(sales), 200, 1), sample_rows(sales, 200, 1)
    )


def test_expanded_weighted_join_matches_plain_join(spark, dirty_dir):
    inputs = (
        read_sales(spark, dirty_dir),
        read_features(spark, dirty_dir),
        HOLIDAY_COL,
        PROMO_COL,
    )
    weighted = merge.with_weighted_features(*inputs)
    assert weighted.agg(F.max(WEIGHT_COL)).first()[0] > 1
    assert_same_rows(
        rows.repeat_rows(weighted, WEIGHT_COL).drop(WEIGHT_COL),
        merge.with_features(*inputs),
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = make_df(
        spark, "k string, n bigint", [("hot", 300_001), ("once", 1), ("never", 0)]
    )
    repeated = rows.repeat_rows(df, "n").withColumn("task", spark_partition_id())
    counts = repeated.groupBy("k").agg(count("*"), count_distinct("task"))
    assert_same_rows(counts, [("hot", 300_001, 3), ("once", 1, 1)])


def test_duplicate_detection_is_null_safe(spark):
    df = make_df(spark, "a bigint, b string", [(1, None)] * 3 + [(None, "x")])
    assert_same_rows(profiling.duplicate_rows(df), [(4, 2)])


def test_reindex_adds_missing_and_drops_unlisted_categories(spark):
    counts = make_df(spark, "tier string, n bigint", [("b", 2), ("other", 9)])
    reindexed = rows.reindex_by_categories(counts, "tier", ["a", "b"], "position")
    assert_same_rows(reindexed, [(1, "a", None), (2, "b", 2)])


def test_nulls_sort_last_in_both_directions(spark):
    df = make_df(
        spark, "id bigint, x double", [(1, None), (3, 5.0), (2, 5.0), (4, 1.0)]
    )
    top_df = ranking.top_k(df, ranking.desc_order("x", "id"), 3)
    assert [row.id for row in top_df.orderBy("rank").collect()] == [2, 3, 4]
    sorted_df = ranking.sort_rows(df, ranking.asc_order("x", "id"))
    assert [row.id for row in sorted_df.collect()] == [4, 2, 3, 1]


def test_running_totals_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "9")
    df = session.range(500).withColumn("x", col("id") * 37 % 11 - 3)
    actual = ranking.with_running_totals(
        df, ranking.desc_order("x", "id"), rank=lit(1), so_far=col("x")
    )
    ids, xs = zip(*sorted(df.collect(), key=lambda row: (-row.x, row.id)), strict=True)
    assert_same_rows(actual, zip(ids, xs, range(1, 501), accumulate(xs), strict=True))


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(5000).select((col("id") % 3000).alias("x"))
    sample = sample_rows(df, 100, seed=1)
    assert sample.count() == 100
    assert_same_rows(
        sample, sample_rows(df.orderBy(desc("x")).repartition(5), 100, seed=1)
    )
    assert sample.intersect(sample_rows(df, 100, seed=2)).count() < 20


def test_heavily_duplicated_row_is_sampled_proportionally(spark):
    df = spark.range(90_000).select(when(col("id") % 3 > 0, col("id")).alias("x"))
    sample_counts = Counter(row.x for row in sample_rows(df, 9000, seed=1).collect())
    assert sample_counts.pop(None) == pytest.approx(3000, abs=120)
    assert set(sample_counts.values()) == {1}


def test_sample_of_small_table_returns_all_rows(spark, dirty_dir):
    assert_same_rows(sales_sample(spark, dirty_dir), read_sales(spark, dirty_dir))
    population = markdown_intensity(spark, dirty_dir).select(
        *SERIES_WEEK_KEY, SALES_COL, "markdown_total"
    )
    assert_same_rows(markdown_sales_sample(spark, dirty_dir), population)


def test_markdown_sample_of_dirty_data_is_order_independent_subset_of_join(
    spark, dirty_dir
):
    sales = read_sales(spark, dirty_dir)
    features = read_features(spark, dirty_dir)
    sample = sample_markdown_rows(sales, features, 2000, seed=7)
    assert sample.count() == 2000
    assert sample.exceptAll(
        markdown_intensity(spark, dirty_dir).select(*sample.columns)
    ).isEmpty()
    reordered = sales.repartition(4), features.orderBy("cpi")
    assert_same_rows(sample_markdown_rows(*reordered, 2000, seed=7), sample)


def test_markdown_sample_matches_population_distribution(spark, medium_dir):
    sample = markdown_sales_sample(spark, medium_dir)
    population = markdown_intensity(spark, medium_dir).select(*sample.columns)
    assert sample.exceptAll(population).isEmpty()

    sample, population = sample.toArrow().to_pandas(), population.toArrow().to_pandas()
    assert len(sample) == 30_000
    for expr in (
        "dept",
        "markdown_total > 0",
        f"weekly_sales > {population[SALES_COL].median()}",
    ):
        actual, expected = (
            pdf.eval(expr).value_counts(normalize=True) for pdf in (sample, population)
        )
        assert actual.sub(expected, fill_value=0).abs().max() < 0.015
