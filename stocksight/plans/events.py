"""Queries over the decoded event log: alerts, agent decisions and assistant intents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stocksight.operators import alerts
from stocksight.plans import common
from stocksight.streaming import decode


def _log(spark: SparkSession, root: str) -> DataFrame:
    return common.raw(spark, root, "stream_messages")


def inventory_event_rows(spark: SparkSession, root: str) -> DataFrame:
    return decode.events(_log(spark, root), "ops.inventory_events", "event_id")


def alert_rows(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_table(decode.events(_log(spark, root), "ops.risk_alerts", "alert_id"))


def decision_state(spark: SparkSession, root: str) -> DataFrame:
    return alerts.decision_state(decode.events(_log(spark, root), "ops.agent_decisions"))


def active_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.active_alerts(alert_rows(spark, root), dt.datetime.combine(common.AS_OF, dt.time()))


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_summary(alert_rows(spark, root))


def recent_alerts(spark: SparkSession, root: str, k: int = 100, alert_type: str | None = None) -> DataFrame:
    return alerts.recent_alerts(alert_rows(spark, root), k, alert_type)


def risk_event_score(spark: SparkSession, root: str) -> DataFrame:
    return alerts.risk_event_score(alert_rows(spark, root))


def risk_exposure(spark: SparkSession, root: str) -> DataFrame:
    return alerts.risk_exposure(alert_rows(spark, root))


def decision_summary(spark: SparkSession, root: str) -> DataFrame:
    return alerts.decision_summary(decision_state(spark, root))


def approval_rate(spark: SparkSession, root: str) -> DataFrame:
    return alerts.approval_rate(decision_state(spark, root))


def decision_stats(spark: SparkSession, root: str) -> DataFrame:
    return alerts.decision_stats(decision_state(spark, root), common.AS_OF)


def tag_intents(spark: SparkSession, root: str) -> DataFrame:
    return alerts.tag_intents(common.raw(spark, root, "conversations"))


def disruption_impact(spark: SparkSession, root: str) -> DataFrame:
    """SKUs that the open risk alerts disrupt."""
    rows = alerts.open_alerts(alert_rows(spark, root), dt.datetime.combine(common.AS_OF, dt.time()))
    tables = ("sku_sourcing", "supplier_master", "purchase_orders", "purchase_order_lines")
    return alerts.disruption_impact(rows, *(common.raw(spark, root, t) for t in tables))
