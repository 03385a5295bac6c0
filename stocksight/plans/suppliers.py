"""Supplier monitoring queries: the six-hourly scoring run and master-data reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stocksight.operators import procurement, suppliers
from stocksight.plans import common


def _master(spark, root):
    return common.raw(spark, root, "supplier_master")


def supplier_performance(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.supplier_performance(_master(spark, root), common.raw(spark, root, "purchase_orders"), common.AS_OF)


def supplier_monitoring_run(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.supplier_risk_scores(supplier_performance(spark, root), _master(spark, root))


def supplier_external_risk(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.supplier_external_risk(_master(spark, root), common.raw(spark, root, "external_records"), common.AS_OF)


def supplier_isolation_outliers(spark: SparkSession, root: str) -> DataFrame:
    scored = supplier_monitoring_run(spark, root)
    factors = scored.select("supplier_id", *[f"factors.{f}" for f in suppliers.FACTORS])
    return suppliers.isolation_outliers(factors, "supplier_id", list(suppliers.FACTORS))


def supplier_anomalies(spark: SparkSession, root: str) -> DataFrame:
    scored = supplier_monitoring_run(spark, root)
    factors = scored.select("supplier_id", *[f"factors.{f}" for f in suppliers.FACTORS])
    outliers = suppliers.isolation_outliers(factors, "supplier_id", list(suppliers.FACTORS))
    return suppliers.supplier_anomalies(scored, outliers)


def supplier_risk_report(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.supplier_risk_report(supplier_monitoring_run(spark, root), supplier_anomalies(spark, root), common.AS_OF)


def supplier_features(spark: SparkSession, root: str) -> DataFrame:
    perf = supplier_performance(spark, root)
    return suppliers.supplier_features(suppliers.supplier_risk_scores(perf, _master(spark, root)), perf, common.AS_OF)


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.supplier_scorecard(_master(spark, root))


def supplier_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.supplier_watchlist(_master(spark, root))


def supplier_risk_drift(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.supplier_risk_drift(common.raw(spark, root, "purchase_orders"))


def search_suppliers(spark: SparkSession, root: str, text: str = "", level: str | None = None, sort_by: str = "name") -> DataFrame:
    return suppliers.search_suppliers(_master(spark, root), text, level, sort_by)


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.validate_records(_master(spark, root), common.raw(spark, root, "sku_catalog"))


def supplier_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers that could take over from high-risk ones, per SKU."""
    return suppliers.supplier_alternatives(common.raw(spark, root, "sku_sourcing"), _master(spark, root), common.raw(spark, root, "sku_catalog"))


def supplier_risk_history(spark: SparkSession, root: str) -> DataFrame:
    """Risk scores of all six-hourly runs since August 2024, from the data of their time."""
    first, last = dt.datetime(2024, 8, 1), dt.datetime.combine(common.AS_OF, dt.time())
    return suppliers.supplier_risk_history(_master(spark, root), common.raw(spark, root, "purchase_orders"), common.raw(spark, root, "external_records"), first, last)


def order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Expected arrival of each order under way."""
    return procurement.order_arrivals(common.raw(spark, root, "purchase_orders"), common.AS_OF)


def order_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    """Orders delivered on time and in full, per supplier and month."""
    return procurement.order_fulfilment(common.raw(spark, root, "purchase_orders"), common.raw(spark, root, "purchase_order_lines"), common.AS_OF)


def contract_renewals(spark: SparkSession, root: str) -> DataFrame:
    """Supplier contracts that end in the next 90 days."""
    return procurement.contract_renewals(common.raw(spark, root, "external_records"), common.raw(spark, root, "purchase_orders"), common.AS_OF)
