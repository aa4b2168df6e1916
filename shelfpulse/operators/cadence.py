"""Gap detection and coverage checks for weekly time series.

Most operators work on each series' *distinct* dates. Their count is bounded by the date range
regardless of row count, and collecting them as a set keeps the shuffle small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    greatest,
    inline,
    lag,
    lit,
    map_from_entries,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from shelfpulse.columns import (
    SALES_COL,
    SERIES_KEY,
    WEEK_COL,
    WEIGHT_COL,
    ColumnLike,
    as_column,
)
from shelfpulse.functions.dates import DAYS_PER_WEEK, days_between
from shelfpulse.operators.rows import (
    deduplicate_with_counts,
    repeat_rows,
    union_all,
    drop_nulls,
)
from shelfpulse.operators.skew import split_hot_groups
from shelfpulse.workspace import materialize


def collect_series_dates(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, time: str = WEEK_COL
) -> DataFrame:
    """Return each series' sorted distinct ``dates`` and its count of rows with a non-null date."""
    return (
        drop_nulls(df, *keys, time)
        .groupBy(*keys)
        .agg(sort_array(collect_set(time)).alias("dates"), count("*").alias("n_rows"))
    )


def steps(dates: ColumnLike) -> Column:
    """Return the number of days between consecutive dates in a sorted array."""
    dates = as_column(dates)
    n_gaps = greatest(size(dates) - 1, lit(0))
    return zip_with(F.slice(dates, 1, n_gaps), F.slice(dates, 2, n_gaps), days_between)


def zip_with_previous_date(dates: ColumnLike, time: str = WEEK_COL) -> Column:
    """Pair each date of a sorted array with its ``previous_date``, which is null for the first."""
    dates = as_column(dates)
    previous_dates = F.slice(
        array_prepend(dates, lit(None).cast("date")), 1, size(dates)
    )
    return arrays_zip(dates.alias(time), previous_dates.alias("previous_date"))


def explode_date_gaps(
    series: DataFrame, *passthrough_cols: ColumnLike, time: str = WEEK_COL
) -> DataFrame:
    """Explode each series' ``dates`` into rows with ``previous_date`` and ``gap_days``."""
    with_date_pairs = series.select(
        *passthrough_cols, zip_with_previous_date("dates", time).alias("steps")
    )
    exploded = with_date_pairs.select(*with_date_pairs.columns[:-1], inline("steps"))
    return exploded.withColumn("gap_days", days_between("previous_date", time))


def date_gaps(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, time: str = WEEK_COL
) -> DataFrame:
    """Return the days since the series' previous row for each dated row, or null for the first.

    For duplicate dates, one row gets the gap and the others get 0. Regular series use a window
    directly; hot keys are first aggregated to counts per date to avoid skew.
    """

    def with_gaps(rows: DataFrame) -> DataFrame:
        previous_date = lag(time).over(Window.partitionBy(*keys).orderBy(time))
        gap_days = days_between(previous_date, time).alias("gap_days")
        return drop_nulls(rows, time).select(*keys, time, gap_days)

    regular_df, hot_df = split_hot_groups(df, keys)
    if hot_df is None:
        return with_gaps(regular_df)
    date_counts = materialize(
        deduplicate_with_counts(drop_nulls(hot_df, time), *keys, time)
    )
    duplicates = (
        repeat_rows(date_counts, col(WEIGHT_COL) - 1)
        .drop(WEIGHT_COL)
        .withColumn("gap_days", lit(0))
    )
    return union_all([with_gaps(regular_df), with_gaps(date_counts), duplicates])


def gap_counts(
    df: DataFrame,
    by: Sequence[str] = (),
    keys: Sequence[str] = SERIES_KEY,
    time: str = WEEK_COL,
) -> DataFrame:
    """Count gaps by length, overall or grouped ``by`` keys. A duplicate date is a gap of 0."""
    n_duplicates = (col("n_rows") - size("dates")).alias("n_repeats")
    # A series' first date has no gap, so its row is reused to hold the duplicate count.
    n_gaps = when(col("gap_days").isNull(), col("n_repeats")).otherwise(1)
    return (
        explode_date_gaps(
            collect_series_dates(df, keys, time), *by, n_duplicates, time=time
        )
        .groupBy(*by, zeroifnull("gap_days").alias("gap_days"))
        .agg(F.sum(n_gaps).alias("n_gaps"))
        .filter(col("n_gaps") > 0)
    )


def gap_distribution(df: DataFrame, n_marked: int = 20) -> DataFrame:
    """Count gaps by length across all series, flagging the shortest and longest lengths."""
    # Unpartitioned windows are safe here: one row per gap length, bounded by the date range.
    rank = row_number().over(Window.orderBy("gap_days"))
    n_longer = count("*").over(Window.partitionBy()) - rank
    return gap_counts(df).withColumns(
        {"among_shortest": rank <= n_marked, "among_longest": n_longer < n_marked}
    )


def filter_abnormal_gaps(
    gaps: DataFrame, expected_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Keep gaps that differ from ``expected_days``. Each series' first row (null gap) is dropped."""
    return gaps.filter(col("gap_days") != expected_days)


def build_gap_maps(counts: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Aggregate gap counts per series into a total and a map from gap length to count."""
    entries = sort_array(collect_list(struct("gap_days", "n_gaps")))
    gap_map = map_from_entries(entries).alias("gaps")
    return counts.groupBy(*keys).agg(F.sum("n_gaps").alias("n_gaps"), gap_map)


def compute_series_coverage(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, time: str = WEEK_COL
) -> DataFrame:
    """Return each series' coverage of its own date range, longest gap and longest weekly streak."""
    first_date = array_min("dates")
    last_date = array_max("dates")
    n_dates = size("dates").cast("bigint")
    expected_weeks = (
        F.round(days_between(first_date, last_date) / DAYS_PER_WEEK).cast("bigint") + 1
    )
    return (
        collect_series_dates(df, keys, time)
        .withColumn("steps", steps("dates"))
        .select(
            *keys,
            first_date.alias("first_week"),
            last_date.alias("last_week"),
            n_dates.alias("n_dates"),
            expected_weeks.alias("expected_weeks"),
            (n_dates / expected_weeks).alias("coverage"),
            array_max("steps").alias("longest_gap_days"),
            _longest_weekly_streak(col("steps")).alias("longest_run"),
        )
    )


def _longest_weekly_streak(gaps: Column) -> Column:
    def make_state(current: Column, best: Column) -> Column:
        return struct(current.alias("current"), best.alias("best"))

    def update_streak(acc: Column, gap_days: Column) -> Column:
        current = when(gap_days == DAYS_PER_WEEK, acc["current"] + 1).otherwise(1)
        return make_state(current, greatest(acc["best"], current))

    return aggregate(gaps, make_state(lit(1), lit(1)), update_streak)["best"].cast(
        "bigint"
    )


def find_closure_periods(
    sales: DataFrame, min_days: int = 2 * DAYS_PER_WEEK
) -> DataFrame:
    """Return the periods in which a store had no positive sales in any department."""
    positive_sales = sales.filter(col(SALES_COL) > 0)
    return (
        explode_date_gaps(collect_series_dates(positive_sales, ["store"]), "store")
        .filter(col("gap_days") >= min_days)
        .select(
            "store",
            col("previous_date").alias("last_open"),
            col(WEEK_COL).alias("reopened"),
            (floor(col("gap_days") / DAYS_PER_WEEK) - 1).alias("weeks_closed"),
        )
    )
