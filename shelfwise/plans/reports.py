"""Reports as runnable units: ``report(spark, folder) -> DataFrame``.

``folder`` holds the input tables as ``<name>.parquet``.  Each function reads
what it needs (lazily: only the referenced columns are scanned) and returns the
report's lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import approx, backtest, drivers, forecast, insights, model, promotions, quality, receipts, replenishment, sales, stock, transfers, turnover
from shelfwise.operators.log import all_present, inventory_log
from shelfwise.schema import LOG_REQUIRED
from shelfwise.sources import read_feed, read_table


def all_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every report of this module by its name."""
    return {name: f for name, f in globals().items() if isfunction(f) and f.__module__ == __name__ and name[0] != "_" and f is not all_reports}


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return inventory_log(read_feed(spark, folder))


# Model tables
def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return model.dim_store(read_feed(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return model.dim_product(read_feed(spark, folder))


def dim_weather(spark: SparkSession, folder: str) -> DataFrame:
    return model.dim_weather(read_feed(spark, folder))


def dim_season(spark: SparkSession, folder: str) -> DataFrame:
    return model.dim_season(read_feed(spark, folder))


def fact_inventory_log(spark: SparkSession, folder: str) -> DataFrame:
    return model.fact_inventory_log(read_feed(spark, folder))


def ordered_log(spark: SparkSession, folder: str) -> DataFrame:
    return model.ordered_log(read_feed(spark, folder))


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return model.product_catalog(read_feed(spark, folder))


def constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    return model.feed_constraint_report(read_feed(spark, folder))


# Stock
def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return stock.snapshot(inventory_log(stock.on_latest_date(read_feed(spark, folder).where(all_present(LOG_REQUIRED)))))


def understock_events(spark: SparkSession, folder: str) -> DataFrame:
    return stock.understock_events(_log(spark, folder))


def days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    return stock.days_of_cover(_log(spark, folder))


def understock_rate(spark: SparkSession, folder: str) -> DataFrame:
    return stock.understock_rate(_log(spark, folder))


def product_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return stock.product_velocity(_log(spark, folder))


def store_product_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return stock.store_product_velocity(_log(spark, folder))


def stock_history(spark: SparkSession, folder: str) -> DataFrame:
    return stock.stock_history(_log(spark, folder))


def stockout_days(spark: SparkSession, folder: str) -> DataFrame:
    return stock.stockout_days(_log(spark, folder))


def logging_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return stock.logging_gaps(_log(spark, folder))


def understock_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return stock.understock_streaks(_log(spark, folder))


# Replenishment
def cumulative_orders(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.cumulative_orders(_log(spark, folder))


def order_events(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.order_events(_log(spark, folder))


def order_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.order_deliveries(_log(spark, folder))


def lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.lead_times(_log(spark, folder))


def reorder_points(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.reorder_points(_log(spark, folder))


def reorder_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.reorder_alerts(_log(spark, folder))


def orphan_replenishment_targets(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.orphan_targets(read_table(spark, folder, "replenishment_targets"), _log(spark, folder))


def safety_stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.safety_stock_levels(_log(spark, folder))


def stock_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    latest = inventory_log(stock.on_latest_date(read_feed(spark, folder).where(all_present(LOG_REQUIRED))))
    return transfers.stock_transfer_plan(transfers.stock_balances(latest, replenishment.replenishment_targets(_log(spark, folder))))


def order_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.order_fulfilment(_log(spark, folder), read_table(spark, folder, "goods_receipts"))


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.stock_reconciliation(_log(spark, folder), read_table(spark, folder, "goods_receipts"))


def reorder_policy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.reorder_policy_backtest(_log(spark, folder))


# Turnover
def monthly_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return turnover.monthly_turnover(_log(spark, folder), month="2022-01-01")


def turnover_classes(spark: SparkSession, folder: str) -> DataFrame:
    return turnover.turnover_classes(_log(spark, folder))


def turnover_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return turnover.turnover_extremes(_log(spark, folder))


# Sales and pricing
def quarterly_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.quarterly_category_sales(_log(spark, folder))


def seasonal_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.seasonal_category_sales(_log(spark, folder))


def sales_vs_demand(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_vs_demand(_log(spark, folder))


def promotion_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.promotion_sales(_log(spark, folder))


def weather_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.weather_sales(_log(spark, folder))


def promotion_payoff(spark: SparkSession, folder: str) -> DataFrame:
    return promotions.promotion_payoff(_log(spark, folder))


def promotion_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return sales.promotion_uplift(_log(spark, folder))


def sales_driver_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.sales_driver_correlation(_log(spark, folder))


def price_position(spark: SparkSession, folder: str) -> DataFrame:
    return sales.price_position(_log(spark, folder))


def daily_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_store_sales(_log(spark, folder))


def monthly_category_region_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_category_region_sales(_log(spark, folder))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return sales.forecast_accuracy(_log(spark, folder))


# Dashboard tables
def top_understocked(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_understocked(_log(spark, folder))


def movement_vs_doh(spark: SparkSession, folder: str) -> DataFrame:
    return insights.movement_vs_doh(_log(spark, folder))


def store_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return insights.store_comparison(_log(spark, folder))


def region_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return insights.region_comparison(_log(spark, folder))


def pair_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return insights.pair_scorecard(_log(spark, folder))


def abc_classification(spark: SparkSession, folder: str) -> DataFrame:
    return insights.abc_classification(_log(spark, folder))


# Feed audits
def feed_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_duplicate_rows(read_feed(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(read_feed(spark, folder))


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_quality_profile(read_feed(spark, folder))


def store_region_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.store_region_conflicts(read_feed(spark, folder))


def product_category_changes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_category_changes(_log(spark, folder))


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.correction_audit(read_feed(spark, folder))


# Approximate aggregates
def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_sales_quantiles(_log(spark, folder))


def approx_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_products(read_feed(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(_log(spark, folder))


# Forecasting
def demand_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.demand_forecast_model(_log(spark, folder))


def predictive_reorder_points(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.predictive_reorder_points(_log(spark, folder))
