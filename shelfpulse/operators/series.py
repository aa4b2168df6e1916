"""Time series operators: totals by date, rolling means, indexes and seasonality.

Window functions are only applied after aggregating by date. A window partition therefore has at
most one row per calendar day, regardless of how many sales rows its series has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from shelfpulse.columns import SALES_COL, SERIES_WEEK_KEY, SERIES_KEY, WEEK_COL
from shelfpulse.functions.aggregates import money_sum
from shelfpulse.functions.arithmetic import cents
from shelfpulse.functions.dates import DAYS_PER_RETAIL_YEAR, calendar_parts
from shelfpulse.operators.boxplot import filter_iqr_outliers
from shelfpulse.operators.quantiles import QUARTILES, array_quantile
from shelfpulse.operators.rows import union_all, drop_nulls
from shelfpulse.operators.skew import split_by_skew
from shelfpulse.operators.summaries import compute_group_moments

ROLLING_SIZES = (4, 8)


def weekly_totals(
    sales: DataFrame, keys: Sequence[str] = (), name: str = SALES_COL
) -> DataFrame:
    """Sum sales by key and date. A group whose sales values are all null sums to 0."""
    return (
        drop_nulls(sales, *keys, WEEK_COL)
        .groupBy(*keys, WEEK_COL)
        .agg(money_sum(SALES_COL).alias(name))
    )


def build_pair_series(
    sales: DataFrame, *, keep_empty_weeks: bool = False, in_place: bool = False
) -> DataFrame:
    """Compute weekly totals per pair, partitioned by pair for downstream window functions.

    A date whose sales values are all null is omitted, or set to 0 with ``keep_empty_weeks``.

    Most dates have one row, so pre-aggregating would add a second shuffle without reducing the
    data. Only hot pairs, detected by scanning the keys, are pre-aggregated. The same scan sets
    the partition count. Pass ``in_place`` if each pair is already in one bounded-size partition.
    """

    def select_valid_sales(df: DataFrame) -> DataFrame:
        required_cols = [WEEK_COL] if keep_empty_weeks else [WEEK_COL, SALES_COL]
        return drop_nulls(df, *required_cols).select(*SERIES_WEEK_KEY, SALES_COL)

    keyed_sales = drop_nulls(sales, *SERIES_KEY)
    if in_place:
        return weekly_totals(select_valid_sales(keyed_sales), SERIES_KEY)
    non_skewed, *skewed = split_by_skew(keyed_sales, SERIES_KEY)
    pre_aggregated = (
        weekly_totals(select_valid_sales(subset.restrict(keyed_sales)), SERIES_KEY)
        for subset in skewed
    )
    combined = union_all(
        [select_valid_sales(non_skewed.restrict(keyed_sales)), *pre_aggregated]
    )
    return weekly_totals(non_skewed.deal(combined), SERIES_KEY)


def trailing_mean(value: str, keys: Sequence[str], size: int, skip: int = 0) -> Column:
    """Return the mean over up to ``size`` rows, ending ``skip`` rows before the current row."""
    window = Window.partitionBy(*keys).orderBy(unix_date(WEEK_COL))
    return avg(value).over(window.rowsBetween(1 - size - skip, -skip))


def lag_by_days(value: str, keys: Sequence[str], days: int) -> Column:
    """Return the value exactly ``days`` days earlier, so missing weeks never shift the lag."""
    window = Window.partitionBy(*keys).orderBy(unix_date(WEEK_COL))
    return F.max(value).over(window.rangeBetween(-days, -days))


def with_rolling_means(
    totals: DataFrame,
    keys: Sequence[str],
    value: str,
    sizes: Sequence[int] = ROLLING_SIZES,
) -> DataFrame:
    """Add row-based trailing means as ``roll_<n>w``. The first rows use a partial window."""
    return totals.withColumns(
        {f"roll_{n}w": trailing_mean(value, keys, n) for n in sizes}
    )


def compute_sales_trend(
    sales: DataFrame, sizes: Sequence[int] = ROLLING_SIZES
) -> DataFrame:
    """Compute overall ``total_sales`` by date, with rolling means."""
    return with_rolling_means(
        weekly_totals(sales, name="total_sales"), [], "total_sales", sizes
    )


def sales_index(
    totals: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    keep_if_mean_zero: bool = False,
) -> DataFrame:
    """Add ``sales_index``, the value divided by its series mean, to make series comparable.

    Where the mean is 0 the index is null, or the original value with ``keep_if_mean_zero``.
    """
    mean = avg(cents(value)).over(Window.partitionBy(*keys)) / 100
    index = try_divide(col(value), mean)
    if keep_if_mean_zero:
        index = coalesce(index, value)
    return totals.withColumn("sales_index", index)


def compute_seasonality(sales: DataFrame, date_part: str) -> DataFrame:
    """Average the sales rows by ``week_of_year`` or ``month_of_year`` across all years."""
    summary = compute_group_moments(
        sales.withColumn(date_part, calendar_parts(WEEK_COL)[date_part]), [date_part]
    )
    return summary.select(
        date_part, col("n").alias("n_sales"), col("mean").alias("mean_sales")
    )


def pivot_series(
    totals: DataFrame, key: str, value: str, columns: Mapping[str, object]
) -> DataFrame:
    """Pivot to one row per date. ``columns`` maps each output column name to its series key."""
    return totals.groupBy(WEEK_COL).agg(
        *(
            F.max(when(col(key) == key_value, col(value))).alias(name)
            for name, key_value in columns.items()
        )
    )


def with_yoy_growth(series: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add sales from 52 weeks earlier and year-over-year growth relative to their absolute value."""
    prior_sales = col("prior_sales")
    return series.withColumn(
        "prior_sales", lag_by_days(SALES_COL, keys, DAYS_PER_RETAIL_YEAR)
    ).withColumn("growth", try_divide(col(SALES_COL) - prior_sales, F.abs(prior_sales)))


def find_outlier_weeks(
    series: DataFrame, min_weeks: int, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the weeks that are IQR outliers within each series of at least ``min_weeks`` values."""
    sorted_points = sort_array(collect_list(struct(SALES_COL, WEEK_COL)))
    return filter_iqr_outliers(
        series.groupBy(*keys)
        .agg(sorted_points.alias("points"))
        .filter(F.size("points") >= min_weeks)
        .withColumn("amounts", col(f"points.{SALES_COL}"))
        .withColumns(
            {name: array_quantile("amounts", p) for name, p in QUARTILES.items()}
        )
        .select(*keys, inline("points"), "q25", "q75")
        .select(*keys, WEEK_COL, SALES_COL, "q25", "q75")
    )
