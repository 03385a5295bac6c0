"""Risk alerts, agent decisions and assistant intents from the decoded event log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksight.functions import div, r, utc_ts

SEVERITY_ORDER = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

# Intent keywords, first matching intent wins, in this order.
INTENT_KEYWORDS = (
    ("inventory", ("inventory", "stock", "sku")),
    ("supplier", ("supplier", "vendor", "partner")),
    ("risk", ("risk", "alert", "critical", "danger")),
    ("forecast", ("demand", "forecast", "sales", "order")),
    ("delivery", ("delay", "delivery", "shipping", "late", "transit")),
    ("market", ("market", "price", "commodity", "copper", "steel", "aluminum")),
)


def severity_rank(c: Column, with_low: bool = False) -> Column:
    order = SEVERITY_ORDER if with_low else SEVERITY_ORDER[:3]
    expr = None
    for i, s in enumerate(order):
        expr = F.when(c == s, i) if expr is None else expr.when(c == s, i)
    return expr.otherwise(len(order))


def alert_table(alerts: DataFrame) -> DataFrame:
    """Decoded alert payloads with typed times and the defaults for missing probability and impact."""
    return alerts.select(
        "alert_id",
        "alert_type",
        "severity",
        "title",
        "affected_entities",
        F.col("event_time").alias("raised_at"),
        F.try_to_timestamp(F.col("expires_at")).alias("expires_at"),
        F.coalesce(F.col("probability"), F.lit(1.0)).alias("probability"),
        F.coalesce(F.col("impact_score"), F.lit(50.0)).alias("impact_score"),
    )


def open_alerts(alerts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Alerts raised before ``as_of`` that haven't expired by then."""
    t = utc_ts(as_of)
    return alerts.filter((F.col("expires_at").isNull() | (F.col("expires_at") > t)) & (F.col("raised_at") < t))


def active_alerts(alerts: DataFrame, as_of: dt.datetime, k: int = 30) -> DataFrame:
    top = open_alerts(alerts, as_of).orderBy(severity_rank(F.col("severity")), F.desc("raised_at"), "alert_id").limit(k)
    return top.select("alert_id", "alert_type", "severity", "title", "raised_at", "expires_at")


def alert_summary(alerts: DataFrame) -> DataFrame:
    agg = alerts.groupBy("severity").agg(F.count(F.lit(1)).alias("count"))
    return agg.orderBy(severity_rank(F.col("severity"), with_low=True), F.asc_nulls_last("severity"))


def recent_alerts(alerts: DataFrame, k: int = 100, alert_type: str | None = None) -> DataFrame:
    if alert_type is not None:
        alerts = alerts.filter(F.col("alert_type") == alert_type)
    top = alerts.orderBy(F.desc_nulls_last("raised_at"), F.desc("alert_id")).limit(k)
    return top.select("alert_id", "alert_type", "severity", "title", "raised_at")


def risk_event_score(alerts: DataFrame) -> DataFrame:
    score = F.col("probability") * F.least(F.col("impact_score") / F.lit(1_000_000.0), F.lit(10.0))
    return alerts.select("alert_id", "probability", "impact_score", r(score).alias("risk_score"))


def risk_exposure(alerts: DataFrame) -> DataFrame:
    """Exposure per affected entity, plus an all-alerts row; an entity listed twice on an alert counts once."""
    impact = F.col("probability") * F.col("impact_score")
    per_entity = (
        alerts.select("alert_id", "severity", impact.alias("_x"), F.explode("affected_entities").alias("e"))
        .select("alert_id", "severity", "_x", F.col("e")["type"].alias("entity_type"), F.col("e")["id"].alias("entity_id"))
        .dropDuplicates(["alert_id", "entity_type", "entity_id"])
    )

    def agg(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
            F.count_if(F.col("severity") == "HIGH").alias("high"),
            F.sum("_x").alias("expected_impact"),
        )

    ents = agg(per_entity, ["entity_type", "entity_id"])
    total = agg(alerts.select("alert_id", "severity", impact.alias("_x")), []).select(
        F.lit(None).cast("string").alias("entity_type"), F.lit(None).cast("string").alias("entity_id"), "*"
    )
    return ents.unionByName(total).orderBy(F.asc_nulls_first("entity_type"), F.asc_nulls_first("entity_id"))


def latest_decisions(messages: DataFrame) -> DataFrame:
    """Per decision_id, its ``last`` message by payload time, then partition and offset, and the number of ``messages``."""
    fields = ("agent_name", "decision_type", "status", "approved_by", "confidence", "requires_approval")
    order = F.struct(F.col("event_time").isNotNull().alias("timed"), "event_time", "partition", "offset")
    rows = messages.filter(F.col("decision_id").isNotNull()).select("decision_id", F.struct(order.alias("order"), *fields).alias("last"))
    return rows.groupBy("decision_id").agg(F.max_by("last", "last.order").alias("last"), F.count("*").alias("messages"))


def merge_decisions(states: DataFrame) -> DataFrame:
    """One state per decision from those of several sets of messages."""
    return states.groupBy("decision_id").agg(F.max_by("last", "last.order").alias("last"), F.sum("messages").alias("messages"))


def decision_columns(latest: DataFrame) -> DataFrame:
    """The state table as reports read it: one column per field, and whether the decision still awaits approval."""
    fields = ("agent_name", "decision_type", "status", "approved_by", "confidence", "requires_approval")
    return latest.select(
        "decision_id", *(F.col(f"last.{f}") for f in fields), (F.col("last.status") == "pending").alias("pending"), F.col("last.order.event_time").alias("updated_at"), "messages"
    )


def decision_state(decisions: DataFrame) -> DataFrame:
    """Latest state per decision from its message with the latest payload time."""
    return decision_columns(latest_decisions(decisions))


def decision_summary(state: DataFrame) -> DataFrame:
    agg = state.groupBy("agent_name", "decision_type").agg(F.count(F.lit(1)).alias("count"))
    return agg.orderBy(F.desc("count"), "agent_name", "decision_type")


def approval_rate(state: DataFrame) -> DataFrame:
    agg = state.groupBy("agent_name").agg(
        F.count_if(F.col("status") == "approved").alias("approved"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )
    rate = F.coalesce(div(F.col("approved").cast("double"), F.col("approved") + F.col("rejected")), F.lit(0.0))
    return agg.withColumn("approval_rate", rate).orderBy("agent_name")


def decision_stats(state: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    lo = utc_ts(as_of - dt.timedelta(days=days))
    hi = utc_ts(as_of)
    aggs = [
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.count_if(F.col("status") == "approved").alias("approved"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_if(F.col("status") == "executed").alias("executed"),
        F.avg("confidence").alias("mean_confidence"),
        F.count_if((F.col("updated_at") >= lo) & (F.col("updated_at") < hi)).alias("last_7d"),
    ]
    # rollup(agent, type) is the grouping sets (agent, type), (agent) and (): one Expand, one aggregate.
    out = state.rollup("agent_name", "decision_type").agg(*aggs)
    return out.orderBy(F.asc_nulls_last("agent_name"), F.asc_nulls_last("decision_type"))


def intent_of(text: Column) -> Column:
    low = F.lower(text)
    expr = None
    for intent, words in INTENT_KEYWORDS:
        cond = None
        for w in words:
            c = F.contains(low, F.lit(w))
            cond = c if cond is None else (cond | c)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, intent) if expr is None else expr.when(cond, intent)
    return expr.otherwise("help")


def tag_intents(conversations: DataFrame) -> DataFrame:
    user = conversations.filter(F.col("role") == "user")
    return user.select("conv_id", "turn", intent_of(F.col("text")).alias("intent"))


def disruption_impact(alerts: DataFrame, sourcing: DataFrame, master: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The SKUs that each of ``alerts`` disrupts, by name or through a supplier that it names.

    Per alert and SKU: whether it is ``named``, how many of its suppliers are
    hit, how many others are active, and the quantity on open orders with any
    supplier that is hit.
    """
    entities = alerts.select("alert_id", "severity", F.explode("affected_entities").alias("e"))
    entities = entities.select("alert_id", "severity", F.col("e")["type"].alias("type"), F.col("e")["id"].alias("id")).filter("id is not null").distinct()
    hit = entities.filter("type = 'supplier'").select("alert_id", "severity", F.col("id").alias("supplier_id"))
    offers = sourcing.select("sku_id", "supplier_id").distinct()
    named = entities.filter("type = 'sku'").select("alert_id", "severity", F.col("id").alias("sku_id"), F.lit(1).alias("named"))
    supplied = hit.join(offers, "supplier_id").select("alert_id", "severity", "sku_id", F.lit(0).alias("named"))
    disrupted = named.unionByName(supplied).groupBy("alert_id", "severity", "sku_id").agg((F.max("named") == 1).alias("named"))
    active = master.filter("is_active").select(F.col("id").alias("supplier_id"), F.lit(True).alias("_active"))
    left = offers.join(active, "supplier_id", "left").join(disrupted.select("alert_id", "sku_id"), "sku_id")
    left = left.join(hit.select("alert_id", "supplier_id", F.lit(True).alias("_hit")), ["alert_id", "supplier_id"], "left")
    counts = left.groupBy("alert_id", "sku_id").agg(F.count("_hit").alias("suppliers_hit"), F.count_if(F.col("_hit").isNull() & F.col("_active")).alias("suppliers_left"))
    placed = orders.dropDuplicates(["id"]).filter(F.col("status").isin("APPROVED", "SENT")).select(F.col("id").alias("po_id"), "supplier_id")
    waiting = lines.dropDuplicates(["line_id"]).join(placed, "po_id").groupBy("supplier_id", "sku_id").agg(F.sum("quantity").alias("quantity"))
    at_stake = hit.join(waiting, "supplier_id").groupBy("alert_id", "sku_id").agg(F.sum("quantity").alias("open_quantity"))
    keys = ["alert_id", "sku_id"]
    return disrupted.join(counts, keys, "left").join(at_stake, keys, "left").na.fill(0, ["suppliers_hit", "suppliers_left", "open_quantity"]).select(
        "alert_id", "severity", "sku_id", "named", "suppliers_hit", "suppliers_left", "open_quantity"
    )
