"""Scheduled jobs that write tables: market run, daily forecast, rebalancing, supplier monitoring and master data.

Each job reads the raw tables under ``root`` and its state tables under ``out``
(the live price snapshot, stored forecasts, purchase orders, stock positions,
supplier master) as they stood before the run, and writes them as the state
after it. So a failed run leaves the previous state intact, and running a job
again for the same time gives the same rows. To the alerts, each run adds its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.functions import utc_ts
from stocksight.operators import forecasting, market, planning, procurement, suppliers
from stocksight.plans import analytics, common, streams
from stocksight.plans import forecast as forecast_plans
from stocksight.plans import planning as planning_plans
from stocksight.plans import suppliers as supplier_plans
from stocksight.plans.market import _parsed
from stocksight.sources.state import read_entries, read_state, write_state
from stocksight.streaming import monitoring


def _run_id(day: dt.date, step: str = "") -> str:
    return day.strftime("%Y%m%d") + (f"-{step}" if step else "")


# ---------------------------------------------------------------- market run


def run_market(spark: SparkSession, root: str, out: str, as_of: dt.date = common.AS_OF) -> dict[str, str]:
    """Upsert the live price snapshot, derive signals, append market alerts once per day, write the digest."""
    catalog = common.raw(spark, root, "commodity_catalog")
    fresh = market.live_prices(_parsed(spark, root), catalog)
    current = read_state(spark, out, "live_commodity_prices", before=as_of)
    live = fresh if current is None else market.upsert(current, fresh, ["date", "commodity_name"])
    paths = {"live_commodity_prices": write_state(live, out, "live_commodity_prices", as_of)}
    live = spark.read.parquet(paths["live_commodity_prices"])
    signals = market.price_signals(catalog, live, as_of)
    paths["price_signals"] = f"{out.rstrip('/')}/price_signals/run_date={as_of.isoformat()}"
    # The signals as one JSON object keyed by commodity (the catalogue is fixed, so this is one small row).
    fields = F.struct(*[c for c in signals.columns if c != "commodity"])
    keyed = signals.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("commodity", fields)))).alias("json"))
    keyed.write.mode("overwrite").text(paths["price_signals"])
    paths["alerts"] = write_state(market.market_alerts(signals, as_of), out, "alerts", as_of, "market")
    digest = market.market_digest(signals, as_of)
    paths["market_digest"] = f"{out.rstrip('/')}/market_digest/run_date={as_of.isoformat()}"
    digest.write.mode("overwrite").parquet(paths["market_digest"])
    return paths


# ---------------------------------------------------------------- daily forecast


def run_forecast(spark: SparkSession, root: str, out: str, run_at: dt.datetime | None = None) -> dict[str, str]:
    """Stage the history by run date, replace the forecasts created that day, and record a forecast-update event."""
    run_at = run_at or dt.datetime.combine(common.AS_OF, dt.time(2, 0))
    run_date = run_at.date()
    base = f"{out.rstrip('/')}"
    history = forecast_plans.history(spark, root)
    staged = f"{base}/staging/sales_history/year={run_date.year}/month={run_date.month:02d}/day={run_date.day:02d}"
    history.write.mode("overwrite").parquet(staged)
    new_rows = forecast_plans.demand_forecast_run(spark, root, run_at)
    stored = read_state(spark, out, "demand_forecasts", common.raw(spark, root, "demand_forecasts"), before=run_at)
    table = forecasting.replace_run(stored, new_rows, run_date)
    paths = {"staged_history": staged, "demand_forecasts": write_state(table, out, "demand_forecasts", run_at)}
    event = new_rows.agg(F.count_distinct("sku_id").cast("int").alias("n_skus")).select(
        F.lit("ops.forecast_updates").alias("topic"),
        F.lit("forecast_update").alias("key"),
        F.to_json(
            F.struct(
                F.lit(forecast_plans.MODEL_VERSION).alias("model_version"),
                "n_skus",
                F.lit(paths["demand_forecasts"]).alias("s3_uri"),
                F.lit(run_at.strftime("%Y-%m-%dT%H:%M:%S+00:00")).alias("timestamp"),
            )
        ).alias("value"),
    )
    paths["forecast_update_event"] = f"{base}/outbox/ops.forecast_updates/run={_run_id(run_date)}"
    event.write.mode("overwrite").parquet(paths["forecast_update_event"])
    return paths


# ---------------------------------------------------------------- rebalancing


def run_rebalancing(spark: SparkSession, root: str, out: str, as_of: dt.date = common.AS_OF) -> dict[str, str]:
    """Needs, safety-stock updates, transfers, draft orders and budget approval, each staged; state tables versioned."""
    rid = _run_id(as_of)
    base = out.rstrip("/")
    positions = read_state(spark, out, "stock_positions", common.raw(spark, root, "stock_positions"), before=as_of)

    def raw(name: str) -> DataFrame:
        return common.raw(spark, root, name)

    needs = planning.reorder_needs(positions, raw("sku_catalog"), raw("demand_forecasts"), raw("sku_sourcing"), raw("supplier_master"), as_of)
    stage = f"{base}/staging/rebalancing/run={rid}"
    needs.write.mode("overwrite").parquet(f"{stage}/reorder_needs")
    needs = spark.read.parquet(f"{stage}/reorder_needs")
    safety = planning.optimal_safety_stock(
        positions, raw("store_inventory"), raw("sku_catalog"), raw("sku_sourcing"), raw("purchase_orders"),
        planning_plans.STATS_START, planning_plans.STATS_END,
    )
    safety.write.mode("overwrite").parquet(f"{stage}/safety_stock")
    safety = spark.read.parquet(f"{stage}/safety_stock")
    updated = planning.apply_safety_stock(positions, safety)
    paths = {"stock_positions": write_state(updated, out, "stock_positions", as_of)}
    transfers = planning.transfer_orders(needs, positions)
    transfers.write.mode("overwrite").parquet(f"{stage}/transfers")
    transfers = spark.read.parquet(f"{stage}/transfers")
    drafts = planning.replenishment_orders(needs, transfers, as_of)
    approval = planning.budget_approval(drafts)
    approval.write.mode("overwrite").parquet(f"{stage}/budget_approval")
    approval = spark.read.parquet(f"{stage}/budget_approval")
    orders = read_state(spark, out, "purchase_orders", raw("purchase_orders"), before=as_of)
    new_po = drafts.join(approval.select("po_number", "final_status"), "po_number").select(
        F.col("po_number").alias("id"),
        "po_number",
        "supplier_id",
        F.col("final_status").alias("status"),
        "total_amount",
        "currency",
        F.lit(as_of.isoformat() + " 00:00:00").cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("promised_delivery_date"),
        F.lit(None).cast("timestamp_ntz").alias("actual_delivery_date"),
    )
    # Numbers that an earlier run has used are not ordered again.
    fresh = new_po.join(orders.select("po_number"), "po_number", "left_anti").select(*orders.columns)
    paths["purchase_orders"] = write_state(orders.unionByName(fresh), out, "purchase_orders", as_of)
    summary = planning.rebalancing_summary(needs, safety, transfers, drafts, as_of)
    paths["rebalancing_summary"] = f"{stage}/summary"
    summary.write.mode("overwrite").parquet(paths["rebalancing_summary"])
    breach = approval.filter("budget_breach").limit(1).select(
        F.lit("BUDGET").alias("type"), F.lit("HIGH").alias("severity"),
        F.format_string("Budget breach: utilisation %.2f", "utilisation").alias("title"),
        F.lit("Draft orders exceed the procurement budget; auto-approval withheld").alias("description"),
        F.lit("Procurement").alias("category"), F.lit(False).alias("read"), F.lit(False).alias("resolved"),
        F.lit(as_of.isoformat() + " 00:00:00").cast("timestamp_ntz").alias("created_at"),
    )
    paths["alerts"] = write_state(breach, out, "alerts", as_of, "rebalancing")
    return paths


# ---------------------------------------------------------------- supplier monitoring


def run_supplier_monitoring(spark: SparkSession, root: str, out: str, run_at: dt.datetime | None = None) -> dict[str, str]:
    """Score suppliers, stage a dated snapshot, append history, refresh the master, export features, alert."""
    run_at = run_at or dt.datetime.combine(common.AS_OF, dt.time(0, 0))
    rid = run_at.strftime("%Y%m%d%H")
    base = out.rstrip("/")
    master = read_state(spark, out, "supplier_master", common.raw(spark, root, "supplier_master"), before=run_at)
    perf = suppliers.supplier_performance(master, common.raw(spark, root, "purchase_orders"), run_at.date())
    scored = suppliers.supplier_risk_scores(perf, master)
    snap = f"{base}/staging/supplier_scores/year={run_at.year}/month={run_at.month:02d}/day={run_at.day:02d}/hour={run_at.hour:02d}"
    scored.write.mode("overwrite").parquet(snap)
    scored = spark.read.parquet(snap)
    paths = {"scores": snap, "supplier_master": write_state(suppliers.refresh_master(master, scored), out, "supplier_master", run_at)}
    features = suppliers.supplier_features(scored, perf, run_at.date())
    paths["features"] = f"{base}/feature_store/supplier_features/run={rid}"
    features.write.mode("overwrite").parquet(paths["features"])
    factors = scored.select("supplier_id", *[f"factors.{f}" for f in suppliers.FACTORS])
    anomalies = suppliers.supplier_anomalies(scored, suppliers.isolation_outliers(factors, "supplier_id", list(suppliers.FACTORS)))
    paths["history"] = write_state(suppliers.risk_history_rows(scored, anomalies, run_at), out, "supplier_risk_history", run_at)
    report = suppliers.supplier_risk_report(scored, anomalies, run_at.date())
    paths["report"] = f"{base}/staging/supplier_report/run={rid}"
    report.write.mode("overwrite").parquet(paths["report"])
    alert = suppliers.risk_alert(spark.read.parquet(paths["report"]))
    paths["alerts"] = write_state(alert, out, "alerts", run_at, "suppliers")
    return paths


# ---------------------------------------------------------------- registry and master data


def run_model_promotion(spark: SparkSession, root: str, out: str, as_of: dt.date = common.AS_OF) -> dict[str, str]:
    """Write the stage of each model version to the registry; versions that are no longer reported keep theirs, archived."""
    stages = forecast_plans.promote_models(spark, root)
    known = read_state(spark, out, "model_registry", before=as_of)
    return {"model_registry": write_state(forecasting.update_registry(known, stages), out, "model_registry", as_of)}


def run_master_checks(spark: SparkSession, root: str, out: str, as_of: dt.date = common.AS_OF) -> dict[str, str]:
    """Write supplier and SKU rows that break a field rule to the quarantine table, whole and with the rules they break."""
    master, products = common.raw(spark, root, "supplier_master"), common.raw(spark, root, "sku_catalog")
    rejects = suppliers.quarantined_records(master, products)
    return {"quarantine": write_state(rejects, out, "quarantine", as_of)}


# ---------------------------------------------------------------- warnings and features


def run_warnings(spark: SparkSession, root: str, out: str, as_of: dt.date = common.AS_OF) -> dict[str, str]:
    """Alert once for each SKU that will run out, each order that will come late, and each spike or drop in demand of the day before."""
    outlook = planning_plans.stockout_outlook(spark, root, as_of)
    paths = {"stockout_outlook": write_state(outlook, out, "stockout_outlook", as_of)}
    outlook = spark.read.parquet(paths["stockout_outlook"])
    arrivals = procurement.order_arrivals(common.raw(spark, root, "purchase_orders"), as_of)
    start, end = utc_ts(as_of - dt.timedelta(days=1)), utc_ts(as_of)
    sensed = streams.demand_sensing(spark, root).filter((F.col("window_start") >= start) & (F.col("window_start") < end))
    for job, alerts in {
        "stockouts": planning.stockout_alerts(outlook, as_of),
        "arrivals": procurement.delay_alerts(arrivals, as_of),
        "sensing": monitoring.demand_spike_alerts(sensed),
    }.items():
        paths[job] = write_state(alerts, out, "alerts", as_of, job)
    return paths


def run_features(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the demand model's features and training table, and the suppliers' risk history, under the run date."""
    tables = {
        "demand_features": analytics.forecast_feature_run(spark, root),
        "training_set": analytics.forecast_training_set(spark, root),
        "risk_history_backfill": supplier_plans.supplier_risk_history(spark, root),
    }
    return {name: write_state(rows, out, name, common.AS_OF) for name, rows in tables.items()}


__all__ = ["read_entries", "read_state", "run_features", "run_forecast", "run_market", "run_master_checks", "run_model_promotion", "run_rebalancing", "run_supplier_monitoring", "run_warnings"]
