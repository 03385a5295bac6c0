"""Dashboard and report queries: each reads the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocksight.operators import kpis
from stocksight.plans import common


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.executive_kpis(
        common.orders(spark, root),
        common.demand_daily(spark, root),
        common.fact_inventory(spark, root),
        common.dim_suppliers(spark, root),
    )


def demand_trend(spark: SparkSession, root: str) -> DataFrame:
    return kpis.demand_trend(common.demand_daily(spark, root))


def demand_series(spark: SparkSession, root: str, category: str | None = None, region: str | None = None) -> DataFrame:
    return kpis.demand_series(common.demand_daily(spark, root), category, region)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return kpis.top_categories(common.orders(spark, root))


def regional_demand(spark: SparkSession, root: str) -> DataFrame:
    return kpis.regional_demand(common.orders(spark, root))


def dimension_values(spark: SparkSession, root: str, dim: str = "category_name") -> DataFrame:
    return kpis.dimension_values(common.demand_daily(spark, root), dim)


def top_series(spark: SparkSession, root: str) -> DataFrame:
    return kpis.top_series(common.demand_daily(spark, root))


def demand_ranking(spark: SparkSession, root: str, dim: str = "category_name") -> DataFrame:
    return kpis.demand_ranking(common.demand_daily(spark, root), dim)


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpis.inventory_summary(common.fact_inventory(spark, root))


def stock_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return kpis.stock_status_distribution(common.fact_inventory(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return kpis.category_revenue(common.fact_inventory(spark, root))


def low_stock_items(spark: SparkSession, root: str) -> DataFrame:
    return kpis.low_stock_items(common.fact_inventory(spark, root))


def seasonality_trend(spark: SparkSession, root: str) -> DataFrame:
    return kpis.seasonality_trend(common.fact_inventory(spark, root))


def occupancy_by_region(spark: SparkSession, root: str) -> DataFrame:
    return kpis.occupancy_by_region(common.fact_inventory(spark, root))


def stock_by_store(spark: SparkSession, root: str) -> DataFrame:
    return kpis.stock_by_store(common.fact_inventory(spark, root))


def warehouse_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.warehouse_kpis(common.fact_inventory(spark, root))


def transfer_suggestion(spark: SparkSession, root: str) -> DataFrame:
    return kpis.transfer_suggestion(common.fact_inventory(spark, root))


def stock_grid(spark: SparkSession, root: str) -> DataFrame:
    return kpis.stock_grid(common.fact_inventory(spark, root))


def top_product_history(spark: SparkSession, root: str) -> DataFrame:
    return kpis.top_product_history(common.fact_inventory(spark, root))


def shipping_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpis.shipping_summary(common.orders(spark, root))


def regional_performance(spark: SparkSession, root: str) -> DataFrame:
    return kpis.regional_performance(common.orders(spark, root))


def delay_distribution(spark: SparkSession, root: str) -> DataFrame:
    return kpis.delay_distribution(common.orders(spark, root))


def logistics_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.logistics_kpis(common.orders(spark, root))


def delay_variance_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return kpis.delay_variance_by_mode(common.orders(spark, root))


def delivery_analysis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.delivery_analysis(common.orders(spark, root))


def spend_by_category(spark: SparkSession, root: str) -> DataFrame:
    return kpis.spend_by_category(common.orders(spark, root))


def monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    return kpis.monthly_spend(common.orders(spark, root))


def delivery_status_share(spark: SparkSession, root: str) -> DataFrame:
    return kpis.delivery_status_share(common.orders(spark, root))


def procurement_kpis(spark: SparkSession, root: str) -> DataFrame:
    orders = common.orders(spark, root)
    return kpis.procurement_kpis(kpis.spend_by_category(orders), kpis.delivery_analysis(orders))


def supplier_ranking(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    return kpis.supplier_ranking(common.dim_suppliers(spark, root), k)


def supplier_risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    return kpis.supplier_risk_distribution(common.dim_suppliers(spark, root))


def supplier_score_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return kpis.supplier_score_breakdown(common.dim_suppliers(spark, root))


def critical_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return kpis.critical_suppliers(common.dim_suppliers(spark, root))


def supplier_risk_levels(spark: SparkSession, root: str) -> DataFrame:
    return kpis.supplier_risk_levels(common.dim_suppliers(spark, root))


def risk_overview(spark: SparkSession, root: str) -> DataFrame:
    return kpis.risk_overview(
        common.orders(spark, root), common.dim_suppliers(spark, root), common.fact_inventory(spark, root)
    )


def risk_matrix(spark: SparkSession, root: str) -> DataFrame:
    return kpis.risk_matrix(
        common.orders(spark, root), common.dim_suppliers(spark, root), common.fact_inventory(spark, root)
    )


def weather_impact(spark: SparkSession, root: str) -> DataFrame:
    return kpis.weather_impact(common.fact_inventory(spark, root))


def seasonal_weather_impact(spark: SparkSession, root: str) -> DataFrame:
    return kpis.seasonal_weather_impact(common.fact_inventory(spark, root))


def category_weather_matrix(spark: SparkSession, root: str) -> DataFrame:
    return kpis.category_weather_matrix(common.fact_inventory(spark, root))


def demand_drivers(spark: SparkSession, root: str) -> DataFrame:
    return kpis.demand_drivers(common.fact_inventory(spark, root))


def value_counts(spark: SparkSession, root: str, table: str = "inventory", column: str = "weather_condition") -> DataFrame:
    """Counts per value of a column of fact_inventory (``table='inventory'``) or fact_orders."""
    df = common.fact_inventory(spark, root) if table == "inventory" else common.orders(spark, root)
    return kpis.value_counts(df, column)


def spend_analytics(spark: SparkSession, root: str) -> DataFrame:
    from stocksight.operators import procurement

    return procurement.spend_analytics(common.raw(spark, root, "purchase_orders"), common.raw(spark, root, "supplier_master"))


def price_benchmark(spark: SparkSession, root: str) -> DataFrame:
    from stocksight.operators import procurement

    return procurement.price_benchmark(common.raw(spark, root, "purchase_order_lines"), common.raw(spark, root, "purchase_orders"))


def topic_briefings(spark: SparkSession, root: str) -> DataFrame:
    from stocksight.operators import briefings
    from stocksight.plans.market import price_signals

    return briefings.topic_briefings(
        common.orders(spark, root), common.demand_daily(spark, root), common.fact_inventory(spark, root),
        common.dim_suppliers(spark, root), price_signals(spark, root),
    )
