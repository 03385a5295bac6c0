"""Assistant briefings: short (topic, metric, value) facts per area, from the report aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksight.functions import r


def _facts(topic: str, one_row: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("string").alias("value")) for k, v in metrics.items()])
    return one_row.select(F.lit(topic).alias("topic"), F.explode(cells).alias("c")).select("topic", "c.metric", "c.value")


def topic_briefings(orders: DataFrame, demand: DataFrame, inv: DataFrame, suppliers: DataFrame, signals: DataFrame) -> DataFrame:
    """Inventory, supplier, risk, demand, delivery and market facts as rows of text values.

    Each area is one aggregate over its own table; the risk score combines the
    separate aggregates instead of joining fact tables to each other.
    """
    low = F.col("stock_status") == "Low"
    inv_row = inv.agg(
        F.count_distinct("product_id").alias("skus"),
        F.sum(F.col("inventory_level") * F.col("price")).alias("value"),
        F.count_if(low).alias("low"),
        F.count_if(F.col("stock_status") == "Excess").alias("excess"),
        F.count_if(F.col("stock_status") == "Optimal").alias("optimal"),
        (F.lit(100.0) * F.avg(low.cast("double"))).alias("low_pct"),
    )
    inventory = _facts("inventory", inv_row, {
        "skus": F.col("skus"), "inventory_value": r("value"), "low_rows": F.col("low"), "excess_rows": F.col("excess"),
        "optimal_rows": F.col("optimal"), "low_pct": F.floor("low_pct"),
    })
    top5 = suppliers.orderBy(F.desc_nulls_last("supplier_overall_score"), "supplier_id").limit(5)
    sup_row = suppliers.agg(F.count_if(F.col("supplier_overall_score") < 35).alias("below_35")).crossJoin(
        top5.agg(F.concat_ws(", ", F.collect_list(F.concat(F.lit("Supplier "), F.col("supplier_id").cast("string")))).alias("top5"))
    )
    supplier = _facts("suppliers", sup_row, {"top_5": F.col("top5"), "below_35": F.col("below_35")})
    late_row = orders.agg(
        (F.lit(100.0) * F.avg("late_delivery_risk")).alias("late_pct"),
        F.avg("actual_delay_days").alias("delay"),
        F.count(F.lit(1)).alias("lines"),
    )
    risk_row = late_row.crossJoin(sup_row.select("below_35")).crossJoin(inv_row.select("low_pct"))
    score = F.lit(0.4) * F.col("late_pct") + F.lit(0.35) * F.col("below_35") + F.lit(0.25) * F.col("low_pct")
    risk = _facts("risk", risk_row, {
        "risk_score": F.floor(score), "late_pct": r("late_pct", 1), "low_stock_pct": r("low_pct", 1),
        "critical_suppliers": F.col("below_35"),
    })
    per_cat = demand.groupBy("category_name").agg(F.sum("order_item_quantity").alias("q"))
    dem_row = per_cat.agg(
        F.sum("q").alias("units"),
        F.min_by("category_name", F.struct((-F.col("q")).alias("k"), "category_name")).alias("top"),
    ).crossJoin(late_row.select("lines"))
    demand_f = _facts("demand", dem_row, {"demand_units": F.col("units"), "order_lines": F.col("lines"), "top_category": F.col("top")})
    modes = orders.groupBy("shipping_mode").agg((F.lit(100.0) * F.avg("late_delivery_risk")).alias("lp"))
    best = modes.agg(F.min_by("shipping_mode", F.struct("lp", "shipping_mode")).alias("best"))
    del_row = late_row.crossJoin(best)
    delivery = _facts("delivery", del_row, {"late_pct": r("late_pct", 1), "avg_delay_days": r("delay", 1), "best_mode": F.col("best")})
    mk = signals.agg(
        F.concat_ws("; ", F.sort_array(F.collect_list(F.format_string("%s %.2f", "commodity", "current_price")))).alias("prices"),
        F.concat_ws(", ", F.sort_array(F.collect_list(F.when(F.col("signal").isin("BUY", "STRONG BUY"), F.col("commodity"))))).alias("buy"),
    )
    market = _facts("market", mk, {"prices": F.col("prices"), "buy_list": F.col("buy")})
    out = inventory
    for part in (supplier, risk, demand_f, delivery, market):
        out = out.unionByName(part)
    return out
