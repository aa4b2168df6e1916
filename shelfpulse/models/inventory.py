"""Inventory policy derived from the risk table, with stock measured in sales value."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    datediff,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from shelfpulse.columns import SALES_COL, SERIES_KEY, WEEK_COL
from shelfpulse.functions.aggregates import money_sum
from shelfpulse.functions.dates import DAYS_PER_WEEK
from shelfpulse.functions.labels import HIGHLY_VOLATILE, SEMI_VOLATILE, STABLE
from shelfpulse.models.forecast_cases import training_cutoff
from shelfpulse.operators.segmentation import (
    MIN_WEEKS,
    build_pair_profile,
    assign_stability_tiers,
)
from shelfpulse.operators.series import build_pair_series

LEAD_TIME_WEEKS = 2
BACKTEST_WEEKS = 52

# Lost sales below half a cent are treated as rounding error rather than a stockout.
MIN_LOSS = 0.005

# Z-scores for service levels of about 90, 95 and 98 percent.
SAFETY_FACTORS = {STABLE: 1.28, SEMI_VOLATILE: 1.65, HIGHLY_VOLATILE: 2.05}


def reorder_points(
    tiers: DataFrame,
    lead_time_weeks: float = LEAD_TIME_WEEKS,
    safety_factors: Mapping[str, float] = SAFETY_FACTORS,
) -> DataFrame:
    """Compute the safety stock and reorder point of each series with positive mean sales.

    Safety stock covers demand variability during the lead time. The reorder point is the safety
    stock plus the expected lead-time demand.
    """
    safety_factor = coalesce(
        *(
            when(col("stability_tier") == tier, value)
            for tier, value in safety_factors.items()
        )
    )
    safety_stock = safety_factor * col("std_sales") * math.sqrt(lead_time_weeks)
    return tiers.filter(col("mean_sales") > 0).select(
        *SERIES_KEY,
        "stability_tier",
        "mean_sales",
        "std_sales",
        safety_stock.alias("safety_stock"),
        (col("mean_sales") * lead_time_weeks + safety_stock).alias("reorder_point"),
    )


def backtest_reorder_points(
    sales: DataFrame,
    n_weeks: int = BACKTEST_WEEKS,
    lead_time_weeks: int = LEAD_TIME_WEEKS,
) -> DataFrame:
    """Simulate the last ``n_weeks`` of each series using a reorder point fitted on earlier data.

    Stock starts at the reorder point. Each week, the order due arrives, demand is either served
    from stock or lost, and a new order replenishes what was sold. Net returns count as zero demand.
    """
    cutoff = training_cutoff(sales, n_weeks * DAYS_PER_WEEK)
    tiers = assign_stability_tiers(
        build_pair_profile(sales.filter(col(WEEK_COL) <= cutoff), MIN_WEEKS)
    )
    weekly_demand = (
        build_pair_series(sales.filter(col(WEEK_COL) > cutoff))
        .groupBy(
            *SERIES_KEY,
            ceil(datediff(WEEK_COL, cutoff) / DAYS_PER_WEEK).cast("int").alias("week"),
        )
        .agg(money_sum(SALES_COL).alias("demand"))
        .groupBy(*SERIES_KEY)
        .agg(map_from_entries(collect_list(struct("week", "demand"))).alias("demands"))
    )
    simulated = (
        reorder_points(tiers, lead_time_weeks)
        .join(weekly_demand, list(SERIES_KEY), "left")
        .select("*", inline(array(_simulate_inventory(n_weeks, lead_time_weeks))))
    )
    return simulated.select(
        *SERIES_KEY,
        "stability_tier",
        "reorder_point",
        "total_demand",
        "served_sales",
        try_divide("served_sales", "total_demand").alias("fill_rate"),
        col("stockout_weeks").cast("bigint"),
        (col("stock_held") / n_weeks).alias("mean_stock"),
    )


def _simulate_inventory(n_weeks: int, lead_time_weeks: int) -> Column:
    """Reduce a series' ``demands`` to its final stock, open orders (oldest first) and totals."""
    total_fields = ("total_demand", "served_sales", "stockout_weeks", "stock_held")

    def build_state(stock: Column, orders: Column, totals: list[Column]) -> Column:
        total_cols = (
            value.alias(name) for value, name in zip(totals, total_fields, strict=True)
        )
        return struct(stock.alias("stock"), orders.alias("orders"), *total_cols)

    def simulate_week(state: Column, week: Column) -> Column:
        demand = greatest(try_element_at("demands", week), lit(0.0))
        available = state["stock"] + state["orders"][0]
        served = least(available, demand)
        orders = array_append(F.slice(state["orders"], 2, lead_time_weeks), served)
        increments = (
            demand,
            served,
            (demand - served > MIN_LOSS).cast("int"),
            available - served,
        )
        return build_state(
            available - served,
            orders,
            [state[n] + x for n, x in zip(total_fields, increments)],
        )

    zero = lit(0.0)
    initial_state = build_state(
        col("reorder_point"), array_repeat(zero, lead_time_weeks), [zero] * 4
    )
    return aggregate(sequence(lit(1), lit(n_weeks)), initial_state, simulate_week)
