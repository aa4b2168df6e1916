"""Compare sales in event weeks (holidays or promotions) with sales in other weeks.

The operators take merged rows, from either the saved retail table or a weighted join.
They scan the input several times, so cache it if it is the result of a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, month, when, zeroifnull

from shelfpulse.columns import (
    SALES_COL,
    HOLIDAY_COL,
    MARKDOWN_TOTAL_COL,
    SERIES_KEY,
    PROMO_COL,
    WEEK_COL,
    get_weight_column,
)
from shelfpulse.functions.aggregates import row_count
from shelfpulse.functions.arithmetic import uplift
from shelfpulse.operators.binning import (
    bin_index,
    compute_histogram,
    compute_quantile_edges,
)
from shelfpulse.operators.boxplot import compute_box_stats
from shelfpulse.operators.quantiles import MEDIAN, QUARTILES, Quantiles, exact_quantiles
from shelfpulse.operators.rows import explode_dimensions, drop_nulls
from shelfpulse.operators.summaries import (
    to_sales_stats,
    describe_large_groups,
    describe_small_groups,
)

UPLIFT_STATS = ("mean", "median")

# Quantiles that split promotion rows into five bands by total markdown.
BAND_CUTS = (0.2, 0.4, 0.6, 0.8)


def event_summary(
    rows: DataFrame, flag: str, quantiles: Quantiles = MEDIAN
) -> DataFrame:
    """Compute sales statistics grouped by the ``flag`` column."""
    summary = describe_large_groups(
        rows, [flag], SALES_COL, quantiles, weight=get_weight_column(rows)
    )
    extra_quantile_cols = (name for name in quantiles if name != "median")
    return to_sales_stats(summary).select(
        flag, "n_sales", "mean_sales", "median_sales", "std_sales", *extra_quantile_cols
    )


def with_uplift(summary: DataFrame, flag: str, baseline_name: str) -> DataFrame:
    """Add uplift columns to an :func:`event_summary`, using the false ``flag`` row as the baseline."""

    def uplift_vs_baseline(column: str) -> Column:
        baseline = F.max(when(~col(flag), col(column))).over(Window.partitionBy())
        return uplift(column, baseline)

    return summary.withColumns(
        {
            f"{name}_uplift_vs_{baseline_name}": uplift_vs_baseline(f"{name}_sales")
            for name in UPLIFT_STATS
        }
    )


def holiday_uplift(rows: DataFrame) -> DataFrame:
    """Summarize sales in holiday and non-holiday weeks, with mean and median uplift."""
    return with_uplift(
        event_summary(rows, HOLIDAY_COL, QUARTILES), HOLIDAY_COL, "nonholiday"
    )


def promo_uplift(rows: DataFrame) -> DataFrame:
    """Summarize sales in weeks with and without markdowns, with mean and median uplift."""
    return with_uplift(event_summary(rows, PROMO_COL), PROMO_COL, "no_promo")


def _pivot_by_flag(
    summary: DataFrame, keys: Sequence[str], flag: str, count_names: tuple[str, str]
) -> DataFrame:
    """Pivot a summary on ``flag`` to one row per key, with event and baseline counts and uplifts."""

    def get_stat(statistic: str, has_event: bool) -> Column:
        return F.max(when(col(flag) == has_event, col(statistic)))

    event_count_col, baseline_count_col = count_names
    return summary.groupBy(*keys).agg(
        zeroifnull(get_stat("n", True)).alias(event_count_col),
        zeroifnull(get_stat("n", False)).alias(baseline_count_col),
        *(
            uplift(get_stat(name, True), get_stat(name, False)).alias(f"{name}_uplift")
            for name in UPLIFT_STATS
        ),
    )


def holiday_uplift_by_pair(rows: DataFrame) -> DataFrame:
    """Compute holiday uplift for each series that has both holiday and non-holiday weeks."""
    summary = describe_small_groups(
        rows, [*SERIES_KEY, HOLIDAY_COL], weight=get_weight_column(rows)
    )
    pivoted = _pivot_by_flag(
        summary, SERIES_KEY, HOLIDAY_COL, ("n_holiday", "n_nonholiday")
    )
    return pivoted.filter("n_holiday > 0 AND n_nonholiday > 0")


def promo_uplift_by_context(rows: DataFrame) -> DataFrame:
    """Compute promotion uplift separately by department, month, store type and holiday flag."""
    dimensions = {
        "dept": col("dept"),
        "month": month(WEEK_COL),
        "store_type": col("store_type"),
        "holiday": col(HOLIDAY_COL),
    }
    keys = ["dimension", "segment"]
    segmented = explode_dimensions(
        drop_nulls(rows, SALES_COL), dimensions, *rows.columns
    )
    summary = describe_large_groups(
        segmented, [*keys, PROMO_COL], weight=get_weight_column(rows)
    )
    return _pivot_by_flag(summary, keys, PROMO_COL, ("n_promo", "n_no_promo"))


def markdown_response_curve(
    rows: DataFrame, cuts: Sequence[float] = BAND_CUTS
) -> DataFrame:
    """Summarize sales by department and markdown quantile band, where band 0 is no promotion."""
    markdown = col(MARKDOWN_TOTAL_COL)
    weight = get_weight_column(rows)
    keys = ["dept", "band"]
    # Rounding a double requires a decimal conversion, so skip it for the many zero totals.
    rounded_markdown = when(markdown != 0, F.round(markdown, 2)).otherwise(0.0)
    valid_df = drop_nulls(rows, "dept", SALES_COL).withColumn(
        MARKDOWN_TOTAL_COL, rounded_markdown
    )
    edges = compute_quantile_edges(
        valid_df.filter(markdown > 0), markdown, cuts, weight
    )
    banded = valid_df.withColumn(
        "band", when(markdown > 0, bin_index(markdown, edges)).otherwise(0)
    )

    mean_markdown = F.sum(markdown * col(weight) if weight else markdown) / row_count(
        weight
    )
    markdown_means = banded.groupBy(*keys).agg(mean_markdown.alias("mean_markdown"))
    curve = to_sales_stats(describe_large_groups(banded, keys, weight=weight)).join(
        markdown_means, keys
    )
    return curve.select(*keys, "n_sales", "mean_markdown", "mean_sales", "median_sales")


def event_box_stats(rows: DataFrame) -> DataFrame:
    """Compute box plot statistics for sales overall, by holiday flag and by promotion flag."""
    segments = array(
        lit("all"),
        when(col(HOLIDAY_COL), "holiday").when(~col(HOLIDAY_COL), "non_holiday"),
        when(col(PROMO_COL), "promo").otherwise("no_promo"),
    )
    segmented = rows.withColumn("segment", explode(segments))
    box_stats = compute_box_stats(
        segmented, ["segment"], weight=get_weight_column(rows)
    )
    return box_stats.withColumnsRenamed({"n": "n_sales", "median": "median_sales"})


def compute_non_holiday_median(rows: DataFrame) -> Column:
    """Return the exact median of non-holiday sales as a literal, or null if there are none."""
    median_df = exact_quantiles(
        rows.filter(~col(HOLIDAY_COL)), [], SALES_COL, MEDIAN, get_weight_column(rows)
    )
    return lit(median_df.first().median).cast("double")


def holiday_delta_histogram(rows: DataFrame, n_bins: int) -> DataFrame:
    """Compute a histogram of holiday sales minus ``baseline``, the non-holiday median."""
    baseline = compute_non_holiday_median(rows)
    holiday_df = rows.filter(col(HOLIDAY_COL))
    histogram = compute_histogram(
        holiday_df, col(SALES_COL) - baseline, n_bins, get_weight_column(rows)
    )
    return histogram.withColumn("baseline", baseline)
