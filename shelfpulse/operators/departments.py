"""Department comparisons by volume, volatility and seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, concat_ws, desc, lit

from shelfpulse.columns import WEEK_COL
from shelfpulse.operators import series
from shelfpulse.operators.ranking import desc_order, union_with_labels, asc_order, top_k
from shelfpulse.operators.summaries import (
    to_sales_stats,
    describe_large_groups,
    compute_group_moments,
)
from shelfpulse.workspace import materialize

N_RANKED = 15

# Departments to compare: the top ones by mean sales and, for contrast, the bottom one.
N_STRONGEST, N_WEAKEST = 3, 1
COMPARISON_ROLES = (
    *(f"top_{rank}" for rank in range(1, N_STRONGEST + 1)),
    *(f"bottom_{rank}" for rank in range(1, N_WEAKEST + 1)),
)


def dept_stats(sales: DataFrame) -> DataFrame:
    """Return the count, mean, exact median, standard deviation, total and CV per department."""
    return to_sales_stats(describe_large_groups(sales, ["dept"]), "dept_weeks").select(
        "dept",
        "dept_weeks",
        "mean_sales",
        "median_sales",
        "std_sales",
        "total_sales",
        "cv_sales",
    )


def compute_dept_volumes(sales: DataFrame) -> DataFrame:
    """Compute the count, mean and total per department in one pass and materialize the result."""
    stats = to_sales_stats(compute_group_moments(sales, ["dept"]), "dept_weeks")
    return materialize(stats.select("dept", "dept_weeks", "mean_sales", "total_sales"))


def rank_depts(sales: DataFrame, k: int = N_RANKED) -> DataFrame:
    """Return the top and bottom ``k`` departments by mean sales."""
    volumes = compute_dept_volumes(sales)
    rankings = {
        "top": top_k(volumes, desc_order("mean_sales", "dept"), k),
        "bottom": top_k(volumes, asc_order("mean_sales", "dept"), k),
    }
    return union_with_labels(rankings, "side")


def compute_dept_weekly_totals(sales: DataFrame) -> DataFrame:
    """Return ``total_sales`` across all stores, per department and date."""
    return series.weekly_totals(sales, ["dept"], "total_sales")


def select_comparison_depts(sales: DataFrame) -> DataFrame:
    """Select a department for each of ``COMPARISON_ROLES``. With few departments, one may fill two."""
    volumes = compute_dept_volumes(sales)
    reverse_order = [asc_nulls_first("mean_sales"), desc("dept")]
    rankings = {
        "top": top_k(volumes, desc_order("mean_sales", "dept"), N_STRONGEST),
        "bottom": top_k(volumes, reverse_order, N_WEAKEST),
    }
    role = concat_ws("_", "side", "rank").alias("role")
    return union_with_labels(rankings, "side").select(role, "dept", "mean_sales")


def get_comparison_sales(sales: DataFrame) -> tuple[DataFrame, dict[str, int | None]]:
    """Return the compared departments' sales (via a pushed-down filter) and each role's department."""
    dept_by_role = dict(select_comparison_depts(sales).select("role", "dept").collect())
    comparison_sales = sales.filter(col("dept").isin(*dept_by_role.values()))
    return comparison_sales, {role: dept_by_role.get(role) for role in COMPARISON_ROLES}


def compare_seasonality(sales: DataFrame) -> DataFrame:
    """Return one row per date with each role's department and sales index (total / own mean)."""
    comparison_sales, dept_by_role = get_comparison_sales(sales)
    indexed = series.sales_index(
        compute_dept_weekly_totals(comparison_sales), ["dept"], "total_sales"
    )
    columns = []
    for role, dept in dept_by_role.items():
        columns.append(lit(dept).cast("bigint").alias(f"{role}_dept"))
        columns.append(col(role).alias(f"{role}_index"))
    return series.pivot_series(indexed, "dept", "sales_index", dept_by_role).select(
        WEEK_COL, *columns
    )
