"""Statistics, profiling and forecast-feature queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.operators import features, planning, stats
from stocksight.plans import common
from stocksight.streaming import decode

DRIFT_BASELINE = (dt.date(2025, 7, 1), dt.date(2025, 12, 31))
DRIFT_CURRENT = (dt.date(2026, 1, 1), dt.date(2026, 6, 30))
DRIFT_FEATURES = ("inventory_level", "units_sold", "units_ordered", "demand_forecast", "price", "competitor_pricing")


def panel(spark: SparkSession, root: str) -> DataFrame:
    return features.inventory_panel(common.raw(spark, root, "store_inventory"))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(common.fact_inventory(spark, root))


def histogram(spark: SparkSession, root: str, column: str = "units_sold", bins: int = 20) -> DataFrame:
    return stats.histogram(common.fact_inventory(spark, root), column, bins)


def zscore_outliers(spark: SparkSession, root: str, column: str = "units_sold") -> DataFrame:
    return stats.zscore_outliers(common.fact_inventory(spark, root), column)


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.summary_stats(common.fact_inventory(spark, root))


def correlation_importance(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_importance(common.fact_inventory(spark, root))


def profile_table(spark: SparkSession, root: str, table: str = "order_lines") -> DataFrame:
    return stats.profile_table(common.raw(spark, root, table))


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    p = panel(spark, root)
    base = p.filter(F.col("date").between(F.lit(DRIFT_BASELINE[0]), F.lit(DRIFT_BASELINE[1])))
    cur = p.filter(F.col("date").between(F.lit(DRIFT_CURRENT[0]), F.lit(DRIFT_CURRENT[1])))
    return stats.population_stability(base, cur, DRIFT_FEATURES)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return features.calendar_features(panel(spark, root))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return features.lag_features(panel(spark, root))


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    return features.rolling_features(panel(spark, root))


def ema_features(spark: SparkSession, root: str) -> DataFrame:
    return features.ema_features(panel(spark, root))


def yoy_change(spark: SparkSession, root: str) -> DataFrame:
    return features.yoy_change(panel(spark, root))


def covariate_features(spark: SparkSession, root: str) -> DataFrame:
    return features.covariate_features(panel(spark, root))


def demand_momentum(spark: SparkSession, root: str) -> DataFrame:
    return features.demand_momentum(panel(spark, root))


def eligible_series(spark: SparkSession, root: str, min_rows: int = 60) -> DataFrame:
    return features.eligible_series(common.demand_daily(spark, root), min_rows)


def time_index(spark: SparkSession, root: str) -> DataFrame:
    return features.time_index(common.demand_daily(spark, root))


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    return features.label_encode(common.demand_daily(spark, root))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    return features.minmax_scale(panel(spark, root))


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    return features.standard_scale(panel(spark, root))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return features.chronological_split(panel(spark, root))


def holdout_split(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    return features.holdout_split(common.demand_daily(spark, root), horizon)


def sequence_windows(spark: SparkSession, root: str) -> DataFrame:
    return features.sequence_windows(panel(spark, root))


def sales_history(spark: SparkSession, root: str) -> DataFrame:
    return features.sales_history(common.raw(spark, root, "store_inventory"), common.raw(spark, root, "sku_catalog"), common.AS_OF)


def abc_xyz(spark: SparkSession, root: str) -> DataFrame:
    return features.abc_xyz(sales_history(spark, root))


def promo_flags(spark: SparkSession, root: str) -> DataFrame:
    """Promotion, discount and holiday flag of every SKU and day with inventory, from the recorded calendars."""
    codes = common.raw(spark, root, "sku_catalog").select(F.col("id").alias("sku_id"), F.col("sku").alias("product_id"))
    days = panel(spark, root).select("product_id", "date").distinct().join(codes, "product_id")
    records = common.raw(spark, root, "external_records")
    return features.promo_flags(days, features.recorded_promotions(records), features.recorded_holidays(records))


def forecast_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Training rows of the demand model, one per SKU and day of sales."""
    return features.forecast_training_set(sales_history(spark, root), promo_flags(spark, root))


def forecast_feature_run(spark: SparkSession, root: str) -> DataFrame:
    """Features of each SKU as of the run."""
    from stocksight.plans.suppliers import supplier_features

    sales = sales_history(spark, root)
    records, day = common.raw(spark, root, "external_records"), F.lit(common.AS_OF)
    days = sales.select("sku_id").distinct().withColumn("date", day)
    flags = features.promo_flags(days, features.recorded_promotions(records), features.recorded_holidays(records)).drop("date")
    codes = common.raw(spark, root, "sku_catalog").select(F.col("id").alias("sku_id"), F.col("sku").alias("product_id"))
    return features.forecast_feature_run(
        sales, flags, supplier_features(spark, root), planning.primary_supplier(common.raw(spark, root, "sku_sourcing")),
        planning.distinct_positions(common.raw(spark, root, "stock_positions")).filter("is_active"), panel(spark, root).join(codes, "product_id"), common.AS_OF,
    )


def upcoming_signals(spark: SparkSession, root: str) -> DataFrame:
    """Promotions of the next 90 days and the year's public holidays."""
    records = common.raw(spark, root, "external_records")
    return features.upcoming_signals(features.recorded_promotions(records), features.recorded_holidays(records), common.AS_OF)


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    log = common.raw(spark, root, "stream_messages")
    ev = decode.events(log, "ops.inventory_events", "event_id")
    sig = decode.events(log, "ops.demand_signals", "signal_id").filter(F.col("warehouse_id").isNotNull())
    return features.point_in_time_join(ev, sig, ["sku_id", "warehouse_id"])


def chunk_documents(spark: SparkSession, root: str) -> DataFrame:
    from stocksight.operators import retrieval

    return retrieval.chunk_documents(common.raw(spark, root, "documents"))


def retrieve_top_k(spark: SparkSession, root: str) -> DataFrame:
    from stocksight.operators import retrieval

    return retrieval.retrieve_top_k(common.raw(spark, root, "embeddings"))
