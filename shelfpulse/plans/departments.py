"""Reports comparing departments by sales volume, volatility and seasonality."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.columns import SALES_COL, SERIES_WEEK_KEY
from shelfpulse.operators import boxplot, departments, series, summaries
from shelfpulse.operators.correlation import compute_correlation_matrix
from shelfpulse.operators.quantiles import PERCENTILES, exact_quantiles
from shelfpulse.operators.rows import drop_nulls
from shelfpulse.operators.segmentation import MIN_WEEKS
from shelfpulse.sources.tables import read_sales


def dept_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales volume and volatility for each department."""
    return departments.dept_stats(read_sales(spark, data_dir))


def dept_ranking(
    spark: SparkSession, data_dir: str, k: int = departments.N_RANKED
) -> DataFrame:
    """Return the top and bottom ``k`` departments by average weekly sales."""
    return departments.rank_depts(read_sales(spark, data_dir), k)


def dept_sales_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's share of total sales across departments."""
    totals = departments.compute_dept_volumes(read_sales(spark, data_dir)).select(
        "dept", "total_sales"
    )
    return summaries.with_share_of_total(totals, "total_sales", "sales_share")


def dept_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact sales percentiles for each department."""
    quantiles = exact_quantiles(
        read_sales(spark, data_dir), ["dept"], SALES_COL, PERCENTILES
    )
    return quantiles.withColumnRenamed("n", "n_sales")


def dept_tail_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales skewness and kurtosis for each department to identify heavy tails."""
    moments = summaries.compute_shape_moments(read_sales(spark, data_dir), ["dept"])
    return moments.withColumnRenamed("n", "n_sales")


def dept_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each department's sales."""
    box_stats = boxplot.compute_box_stats(read_sales(spark, data_dir), ["dept"])
    return box_stats.withColumnsRenamed({"n": "n_sales", "median": "median_sales"})


def dept_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales rows outside the whiskers of their department's box plot."""
    return boxplot.find_box_outliers(
        read_sales(spark, data_dir).select(*SERIES_WEEK_KEY, SALES_COL), ["dept"]
    )


def _load_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return departments.compute_dept_weekly_totals(read_sales(spark, data_dir))


def dept_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each department's weekly totals by their mean to make seasonality comparable."""
    return series.sales_index(
        _load_weekly_totals(spark, data_dir), ["dept"], "total_sales"
    )


def dept_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's weekly totals with 4-week and 8-week rolling means."""
    return series.with_rolling_means(
        _load_weekly_totals(spark, data_dir), ["dept"], "total_sales"
    )


def dept_weekly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CV of each department's weekly totals: variation over time, not across stores."""
    summary = summaries.compute_group_moments(
        _load_weekly_totals(spark, data_dir), ["dept"], "total_sales"
    )
    return summaries.to_sales_stats(summary.drop("total"), "n_weeks")


def contrast_depts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top three departments and the bottom one by sales for comparison."""
    return departments.select_comparison_depts(read_sales(spark, data_dir))


def contrast_dept_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows of the comparison departments."""
    sales, _ = departments.get_comparison_sales(read_sales(spark, data_dir))
    return sales


def contrast_dept_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals for the comparison departments, one row per department and date."""
    return departments.compute_dept_weekly_totals(contrast_dept_sales(spark, data_dir))


def contrast_dept_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the comparison departments' weekly totals into one column per department."""
    sales, depts = departments.get_comparison_sales(read_sales(spark, data_dir))
    return series.pivot_series(
        departments.compute_dept_weekly_totals(sales), "dept", "total_sales", depts
    )


def dept_seasonality_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised weekly series for the top three departments and the bottom one."""
    return departments.compare_seasonality(read_sales(spark, data_dir))


def dept_series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between departments' weekly sales totals."""
    totals = series.weekly_totals(
        drop_nulls(read_sales(spark, data_dir), SALES_COL), ["dept"]
    )
    return compute_correlation_matrix(totals, "dept", MIN_WEEKS)
