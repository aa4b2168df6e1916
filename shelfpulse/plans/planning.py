"""Model-based reports: baselines, effects, forecasts and inventory levels."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.models import baselines, forecast, inventory, two_way
from shelfpulse.models.clipping import clipped_baseline
from shelfpulse.models.conditions import condition_effects
from shelfpulse.models.promotion_response import promotion_response
from shelfpulse.models.shapes import shape_clusters
from shelfpulse.models.trend import trend_models
from shelfpulse.operators.series import build_pair_series
from shelfpulse.plans.risk import stability_tiers
from shelfpulse.sources.tables import read_features, read_merge_inputs, read_sales

logger = logging.getLogger(__name__)


def store_dept_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series' sales into a store effect, a department effect and a residual."""
    return two_way.store_dept_effects(read_sales(spark, data_dir))


def clipped_pair_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' baseline demand after clipping one-off spikes and returns."""
    return clipped_baseline(read_sales(spark, data_dir))


def seasonal_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series into six clusters by yearly seasonality, each a candidate for a shared model."""
    return shape_clusters(read_sales(spark, data_dir))


def dept_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate within-store effects of external factors, holidays and promotions by department."""
    return condition_effects(
        read_sales(spark, data_dir), read_features(spark, data_dir)
    )


def promo_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental sales per markdown type and size, by department, season and store size."""
    return promotion_response(*read_merge_inputs(spark, data_dir))


def pair_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend and yearly seasonality to each series and forecast one week ahead."""
    return trend_models(build_pair_series(read_sales(spark, data_dir)))


def baseline_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four baseline forecasts by stability tier to show where simple models suffice."""
    series = build_pair_series(read_sales(spark, data_dir))
    return baselines.backtest_by_tier(series, stability_tiers(spark, data_dir))


def global_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last 13 weeks with one model for all series and log its error metrics."""
    forecasts = forecast.global_forecast(*read_merge_inputs(spark, data_dir))
    for metrics in baselines.overall_error_metrics(forecasts).collect():
        logger.info("%s held-out forecasts: MAE %s, RMSE %s, WAPE %s", *metrics)
    return forecasts


def global_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE, RMSE and WAPE of the global forecast."""
    return baselines.overall_error_metrics(
        forecast.global_forecast(*read_merge_inputs(spark, data_dir))
    )


def upper_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 90th percentile of weekly demand for sizing safety stock."""
    return forecast.upper_forecast(*read_merge_inputs(spark, data_dir))


def segment_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model, global or segmented, for each department and stability tier."""
    return forecast.select_models(*read_merge_inputs(spark, data_dir))


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' safety stock and reorder point, which increase with tier volatility."""
    return inventory.reorder_points(stability_tiers(spark, data_dir))


def replenishment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the reorder point policy on the last year, reporting demand met and stock held."""
    return inventory.backtest_reorder_points(read_sales(spark, data_dir))
