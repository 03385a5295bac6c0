"""Dashboard and report queries over the star tables.

Each function takes the fact or dimension DataFrames it reads and returns
the report. Sorted reports carry a key tie-break; top-k reports are written
as ``orderBy().limit()``, which Spark runs as a distributed top-k
(``TakeOrderedAndProject``) rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksight.functions import div, global_index, r

STATUS_LOW, STATUS_EXCESS, STATUS_OPTIMAL = "Low", "Excess", "Optimal"


def _status_counts() -> list[Column]:
    return [
        F.count_if(F.col("stock_status") == STATUS_LOW).alias("low"),
        F.count_if(F.col("stock_status") == STATUS_EXCESS).alias("excess"),
        F.count_if(F.col("stock_status") == STATUS_OPTIMAL).alias("optimal"),
    ]


def _health() -> Column:
    ss = F.col("safety_stock")
    return F.when(ss.isNotNull() & (ss != 0), F.col("inventory_level") / ss)


def _pct_mean(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lit(100.0) * F.avg(c)


# ---------------------------------------------------------------- executive and demand


def executive_kpis(orders: DataFrame, demand: DataFrame, inv: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One-row executive dashboard; one aggregate per table, joined as one-row frames."""
    inv_row = inv.agg(
        F.coalesce(F.sum(F.col("inventory_level") * F.col("price")), F.lit(0.0)).alias("inventory_value"),
        F.count_distinct("product_id").alias("distinct_skus"),
    )
    order_row = orders.agg(
        F.count(F.lit(1)).alias("order_lines"),
        r(_pct_mean((F.col("delivery_status") == "Shipping on time").cast("int"))).alias("on_time_pct"),
        r(_pct_mean("late_delivery_risk")).alias("late_pct"),
        r(_pct_mean("order_item_profit_ratio")).alias("avg_profit_ratio_pct"),
    )
    per_cat = demand.groupBy("category_name").agg(F.sum("order_item_quantity").alias("q"))
    demand_row = per_cat.agg(
        F.min_by("category_name", F.struct((-F.col("q")).alias("nq"), F.col("category_name"))).alias("top_category"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("demand_units"),
    )
    sup_row = suppliers.agg(
        F.count(F.lit(1)).alias("supplier_count"),
        r(F.avg("supplier_overall_score")).alias("avg_supplier_score"),
    )
    one = inv_row.crossJoin(order_row).crossJoin(demand_row).crossJoin(sup_row)
    return one.select(
        "inventory_value",
        "order_lines",
        "on_time_pct",
        "late_pct",
        "supplier_count",
        "avg_supplier_score",
        "top_category",
        "demand_units",
        "distinct_skus",
        "avg_profit_ratio_pct",
    )


def daily_totals(demand: DataFrame) -> DataFrame:
    return demand.groupBy("order_date_only").agg(F.sum("order_item_quantity").cast("bigint").alias("quantity"))


def demand_trend(demand: DataFrame, limit: int = 90) -> DataFrame:
    """Quantity per date, the earliest ``limit`` dates."""
    return daily_totals(demand).orderBy("order_date_only").limit(limit)


def demand_series(demand: DataFrame, category: str | None = None, region: str | None = None, limit: int = 60) -> DataFrame:
    """``demand_trend`` with optional exact-match filters (pushed below the aggregate)."""
    if category is not None:
        demand = demand.filter(F.col("category_name") == category)
    if region is not None:
        demand = demand.filter(F.col("order_region") == region)
    return daily_totals(demand).orderBy("order_date_only").limit(limit)


def top_categories(orders: DataFrame, k: int = 10) -> DataFrame:
    agg = orders.groupBy("category_name").agg(
        F.sum("order_item_quantity").cast("bigint").alias("quantity"), F.sum("sales").alias("sales")
    )
    return agg.orderBy(F.desc("quantity"), F.asc_nulls_last("category_name")).limit(k)


def regional_demand(orders: DataFrame) -> DataFrame:
    agg = orders.groupBy("order_region").agg(
        F.sum("order_item_quantity").cast("bigint").alias("quantity"),
        r(_pct_mean("late_delivery_risk")).alias("late_pct"),
    )
    return agg.orderBy(F.desc("quantity"), F.asc_nulls_last("order_region"))


def dimension_values(demand: DataFrame, dim: str = "category_name") -> DataFrame:
    if dim not in ("category_name", "order_region"):
        raise ValueError(f"dim must be category_name or order_region, not {dim}")
    return demand.select(F.col(dim).alias("value")).filter(F.col("value").isNotNull()).distinct().orderBy("value")


def top_series(demand: DataFrame, k: int = 5) -> DataFrame:
    agg = demand.groupBy("category_name", "order_region").agg(F.count(F.lit(1)).alias("n_days"))
    return agg.orderBy(F.desc("n_days"), "category_name", "order_region").limit(k)


def demand_ranking(demand: DataFrame, dim: str = "category_name", k: int | None = None) -> DataFrame:
    """Quantity per value of ``dim``, ranked; by default the top 10 categories or all regions."""
    if k is None and dim == "category_name":
        k = 10
    agg = demand.groupBy(F.col(dim).alias("value")).agg(F.sum("order_item_quantity").cast("bigint").alias("quantity"))
    ranked = global_index(agg, [F.desc("quantity"), F.asc("value")], "rank").withColumn("rank", F.col("rank").cast("int"))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.select("value", "quantity", "rank").orderBy("rank")


# ---------------------------------------------------------------- inventory and warehouse


def inventory_summary(inv: DataFrame) -> DataFrame:
    return inv.agg(
        F.count_distinct("product_id").alias("skus"),
        F.coalesce(F.sum("inventory_level"), F.lit(0)).cast("bigint").alias("total_units"),
        *_status_counts(),
        r(F.avg("safety_stock")).alias("avg_safety_stock"),
        F.coalesce(F.sum(F.col("inventory_level") * F.col("price")), F.lit(0.0)).alias("inventory_value"),
    )


def stock_status_distribution(inv: DataFrame) -> DataFrame:
    agg = inv.groupBy("stock_status").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("inventory_level").cast("bigint").alias("units")
    )
    return agg.orderBy(F.desc("rows"), "stock_status")


def category_revenue(inv: DataFrame) -> DataFrame:
    agg = inv.groupBy("category").agg(
        F.coalesce(F.sum(F.col("units_sold") * F.col("price")), F.lit(0.0)).alias("revenue"),
        F.count_distinct("product_id").alias("products"),
    )
    return agg.orderBy(F.desc("revenue"), "category")


def low_stock_items(inv: DataFrame, k: int = 20) -> DataFrame:
    keys = ["product_id", "category", "region"]
    agg = (
        inv.filter(F.col("stock_status") == STATUS_LOW)
        .groupBy(*keys)
        .agg(
            F.avg("inventory_level").alias("_lvl"),
            r(F.avg("safety_stock")).alias("avg_safety_stock"),
            r(F.avg("units_sold")).alias("avg_sold"),
            F.count(F.lit(1)).alias("low_days"),
        )
        .withColumn("avg_level", r("_lvl"))
    )
    top = agg.orderBy("avg_level", *keys).limit(k)
    return top.select(*keys, "avg_level", "avg_safety_stock", "avg_sold", "low_days")


def seasonality_trend(inv: DataFrame) -> DataFrame:
    return inv.groupBy("seasonality").agg(
        r(F.avg("units_sold")).alias("avg_sold"),
        r(F.avg("inventory_level")).alias("avg_level"),
        r(F.avg("demand_forecast")).alias("avg_forecast"),
    ).orderBy("seasonality")


def occupancy_by_region(inv: DataFrame) -> DataFrame:
    return inv.groupBy("region", "store_id").agg(
        r(F.avg("inventory_level")).alias("avg_level"),
        r(F.avg("safety_stock")).alias("avg_safety_stock"),
        F.count_distinct("product_id").alias("products"),
        *_status_counts(),
    ).orderBy("region", "store_id")


def stock_by_store(inv: DataFrame) -> DataFrame:
    return inv.groupBy("store_id").agg(
        F.count_distinct("product_id").alias("skus"),
        F.sum("inventory_level").cast("bigint").alias("total_level"),
        r(F.avg("inventory_level"), 0).alias("avg_level"),
        r(F.avg(_health())).alias("health"),
        *_status_counts(),
    ).orderBy("store_id")


def warehouse_kpis(inv: DataFrame) -> DataFrame:
    return inv.agg(
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("skus"),
        F.count(F.lit(1)).alias("rows"),
        *_status_counts(),
        r(F.avg(_health())).alias("avg_health"),
    )


def transfer_suggestion(inv: DataFrame) -> DataFrame:
    """Source = (store, region) with the most Excess rows; destination = the most Low rows."""
    groups = inv.groupBy("store_id", "region").agg(
        F.count_if(F.col("stock_status") == STATUS_EXCESS).alias("ex"),
        F.count_if(F.col("stock_status") == STATUS_LOW).alias("lo"),
    )
    pick = groups.agg(
        F.min_by(F.struct("store_id", "region", "ex"), F.struct((-F.col("ex")).alias("k"), "store_id", "region")).alias("s"),
        F.min_by(F.struct("store_id", "region", "lo"), F.struct((-F.col("lo")).alias("k"), "store_id", "region")).alias("d"),
    )
    return pick.select(
        F.col("s.store_id").alias("source_store"),
        F.col("s.region").alias("source_region"),
        F.col("s.ex").alias("excess_rows"),
        F.col("d.store_id").alias("destination_store"),
        F.col("d.region").alias("destination_region"),
        F.col("d.lo").alias("low_rows"),
    )


def stock_grid(inv: DataFrame, limit: int = 200) -> DataFrame:
    out = inv.select(
        "store_id", "product_id", "date", "inventory_level", "safety_stock", "stock_status", r(_health()).alias("health")
    )
    return out.orderBy("store_id", "product_id", "date").limit(limit)


def top_product_history(inv: DataFrame) -> DataFrame:
    """History of the product with the most rows; the pick is a one-row aggregate, then a semi join."""
    counts = inv.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.agg(F.min_by("product_id", F.struct((-F.col("n")).alias("k"), "product_id")).alias("product_id"))
    hist = inv.join(F.broadcast(top), "product_id", "left_semi")
    return hist.select("product_id", "date", "store_id", "inventory_level", "units_sold").orderBy("date", "store_id")


# ---------------------------------------------------------------- logistics and procurement


def shipping_summary(orders: DataFrame) -> DataFrame:
    agg = orders.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        r(F.avg("days_for_shipping_real")).alias("avg_real_days"),
        r(F.avg("days_for_shipment_scheduled")).alias("avg_scheduled_days"),
        r(F.avg("actual_delay_days")).alias("avg_delay_days"),
        F.count_if(F.col("late_delivery_risk") == 1).alias("late"),
    )
    agg = agg.withColumn("late_pct", r(div(F.lit(100.0) * F.col("late"), F.col("lines")), 1))
    return agg.orderBy(F.desc("lines"), "shipping_mode")


def regional_performance(orders: DataFrame, k: int = 15) -> DataFrame:
    agg = orders.groupBy("order_region", "order_country").agg(
        F.count(F.lit(1)).alias("lines"),
        r(F.avg("actual_delay_days")).alias("avg_delay_days"),
        r(_pct_mean("late_delivery_risk"), 1).alias("late_pct"),
    )
    return agg.orderBy(F.desc("lines"), F.asc_nulls_last("order_region"), F.asc_nulls_last("order_country")).limit(k)


def delay_distribution(orders: DataFrame, lo: int = -5, hi: int = 10) -> DataFrame:
    d = F.col("actual_delay_days")
    return (
        orders.filter(d.between(lo, hi))
        .groupBy(d.alias("delay_days"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy("delay_days")
    )


def logistics_kpis(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.count(F.lit(1)).alias("lines"),
        r(F.avg("actual_delay_days")).alias("avg_delay_days"),
        r(_pct_mean("late_delivery_risk")).alias("late_pct"),
        r(F.avg("days_for_shipping_real")).alias("avg_real_days"),
        r(F.avg("days_for_shipment_scheduled")).alias("avg_scheduled_days"),
        F.count_distinct("order_region").alias("regions"),
        F.count_distinct("order_country").alias("countries"),
    )


def delay_variance_by_mode(orders: DataFrame) -> DataFrame:
    return orders.groupBy("shipping_mode").agg(F.avg("delay_variance").alias("avg_delay_variance")).orderBy("shipping_mode")


def delivery_analysis(orders: DataFrame) -> DataFrame:
    agg = orders.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        r(F.avg("actual_delay_days")).alias("avg_delay_days"),
        F.count_if(F.col("late_delivery_risk") == 1).alias("late"),
        r(F.avg("sales")).alias("avg_sales"),
    )
    agg = agg.withColumn("late_pct", r(div(F.lit(100.0) * F.col("late"), F.col("lines")), 1))
    return agg.select("shipping_mode", "lines", "avg_delay_days", "late", "late_pct", "avg_sales").orderBy(
        "late_pct", "shipping_mode"
    )


def spend_by_category(orders: DataFrame, k: int = 10) -> DataFrame:
    agg = orders.groupBy("category_name").agg(
        F.sum("sales").alias("_spend"),
        F.count(F.lit(1)).alias("lines"),
        r(_pct_mean("order_item_profit_ratio")).alias("avg_profit_pct"),
    )
    top = agg.orderBy(F.desc("_spend"), F.asc_nulls_last("category_name")).limit(k)
    return top.select("category_name", r("_spend").alias("spend"), "lines", "avg_profit_pct")


def monthly_spend(orders: DataFrame) -> DataFrame:
    """Spend per calendar month; years are pooled."""
    return (
        orders.filter(F.col("order_month").isNotNull())
        .groupBy("order_month", "order_quarter")
        .agg(
            r(F.sum("sales")).alias("spend"),
            r(F.sum("order_profit_per_order")).alias("profit"),
            F.count(F.lit(1)).alias("lines"),
        )
        .orderBy("order_month", "order_quarter")
    )


def delivery_status_share(orders: DataFrame) -> DataFrame:
    agg = orders.groupBy("delivery_status").agg(F.count(F.lit(1)).alias("count"))
    total = agg.agg(F.sum("count").alias("_total"))
    out = agg.crossJoin(F.broadcast(total)).withColumn("pct", r(div(F.lit(100.0) * F.col("count"), F.col("_total"))))
    return out.select("delivery_status", "count", "pct").orderBy(F.desc("count"), "delivery_status")


def procurement_kpis(spend: DataFrame, delivery: DataFrame) -> DataFrame:
    """Totals of the category spend and delivery reports; unweighted means across modes."""
    s = spend.agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("total_spend"))
    d = delivery.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total_lines"),
        r(F.avg(F.lit(100.0) - F.col("late_pct"))).alias("on_time_rate"),
        r(F.avg("avg_delay_days")).alias("avg_delay_days"),
    )
    return s.crossJoin(d).select("total_spend", "total_lines", "on_time_rate", "avg_delay_days")


# ---------------------------------------------------------------- suppliers and risk


def supplier_name(c: str = "supplier_id") -> Column:
    return F.concat(F.lit("Supplier "), F.col(c).cast("string"))


def supplier_ranking(suppliers: DataFrame, k: int | None = None) -> DataFrame:
    ranked = global_index(
        suppliers.select("supplier_id", "supplier_overall_score"),
        [F.desc_nulls_last("supplier_overall_score"), F.asc("supplier_id")],
        "rank",
    ).withColumn("rank", F.col("rank").cast("int"))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.select("rank", "supplier_id", "supplier_overall_score").orderBy("rank")


def supplier_band(score: Column) -> Column:
    return F.when(score >= 75, "Low Risk").when(score >= 50, "Medium Risk").otherwise("High Risk")


def supplier_risk_distribution(suppliers: DataFrame) -> DataFrame:
    return (
        suppliers.groupBy(supplier_band(F.col("supplier_overall_score")).alias("band"))
        .agg(F.count(F.lit(1)).alias("suppliers"), r(F.avg("supplier_overall_score")).alias("avg_score"))
        .orderBy("band")
    )


def supplier_score_breakdown(suppliers: DataFrame, k: int = 10) -> DataFrame:
    top = suppliers.orderBy(F.desc_nulls_last("supplier_overall_score"), "supplier_id").limit(k)
    return top.select(
        "supplier_id",
        supplier_name().alias("supplier_name"),
        "supplier_overall_score",
        "quality_score",
        ((F.lit(10) - F.col("delivery_time")) * F.lit(10)).cast("double").alias("delivery_score"),
        F.col("price_score").alias("price_competitiveness"),
        F.col("service_score").alias("relationship"),
        "flexibility_score",
        "financial_score",
    )


def critical_suppliers(suppliers: DataFrame, below: float = 35, k: int = 10) -> DataFrame:
    low = suppliers.filter(F.col("supplier_overall_score") < below)
    return (
        low.orderBy("supplier_overall_score", "supplier_id")
        .limit(k)
        .select("supplier_id", supplier_name().alias("supplier_name"), "supplier_overall_score")
    )


def supplier_risk_levels(suppliers: DataFrame) -> DataFrame:
    s = F.col("supplier_overall_score")
    level = F.when(s >= 75, "Low").when(s >= 50, "Medium").when(s >= 35, "High").otherwise("Critical")
    return suppliers.select("supplier_id", "supplier_overall_score", level.alias("risk_level")).orderBy("supplier_id")


def risk_overview(orders: DataFrame, suppliers: DataFrame, inv: DataFrame) -> DataFrame:
    """One 0-100 score from four separate aggregates (no fact-to-fact join)."""
    o = orders.agg(_pct_mean("late_delivery_risk").alias("_late"))
    regions = (
        orders.filter(F.col("order_region").isNotNull())
        .groupBy("order_region")
        .agg(_pct_mean("late_delivery_risk").alias("lp"))
        .agg(F.count_if(F.col("lp") > 50).alias("risky_regions"))
    )
    s = suppliers.agg(
        F.count_if(F.col("supplier_overall_score") < 35).alias("below_35"),
        F.count_if(F.col("supplier_overall_score") < 50).alias("below_50"),
        F.count(F.lit(1)).alias("_n"),
    )
    i = inv.agg(_pct_mean((F.col("stock_status") == STATUS_LOW).cast("int")).alias("_low"))
    one = o.crossJoin(regions).crossJoin(s).crossJoin(i)
    overall = (
        F.lit(40.0) * F.coalesce(F.col("_late"), F.lit(0.0)) / 100
        + F.lit(35.0) * F.coalesce(div(F.col("below_50").cast("double"), F.col("_n")), F.lit(0.0))
        + F.lit(25.0) * F.coalesce(F.col("_low"), F.lit(0.0)) / 100
    )
    return one.select(
        r("_late").alias("late_pct"),
        "below_35",
        "below_50",
        r("_low").alias("low_pct"),
        "risky_regions",
        r(overall, 1).alias("overall"),
    )


def risk_matrix(orders: DataFrame, suppliers: DataFrame, inv: DataFrame) -> DataFrame:
    score = F.col("supplier_overall_score")
    sup = suppliers.agg(
        r(_pct_mean(F.coalesce(score < 50, F.lit(False)).cast("int")), 1).alias("probability"),
        r(F.avg(F.when(score < 50, F.lit(100.0) - score)), 1).alias("impact"),
    ).select(F.lit("supplier").alias("risk"), "probability", "impact")
    dlv = orders.agg(
        r(_pct_mean("late_delivery_risk"), 1).alias("probability"),
        r(F.lit(10.0) * F.avg("actual_delay_days"), 1).alias("impact"),
    ).select(F.lit("delivery").alias("risk"), "probability", "impact")
    low = F.col("stock_status") == STATUS_LOW
    stock = inv.agg(
        r(_pct_mean(low.cast("int")), 1).alias("probability"),
        r(F.avg(F.when(low, F.lit(80.0)).otherwise(F.lit(20.0))), 1).alias("impact"),
    ).select(F.lit("inventory").alias("risk"), "probability", "impact")
    return sup.unionByName(dlv).unionByName(stock)


# ---------------------------------------------------------------- weather and drivers


def weather_impact(inv: DataFrame) -> DataFrame:
    return (
        inv.filter(F.col("weather_condition").isNotNull())
        .groupBy("weather_condition")
        .agg(
            r(F.avg("units_sold")).alias("avg_sold"),
            r(F.avg("inventory_level")).alias("avg_level"),
            r(F.avg("demand_forecast")).alias("avg_forecast"),
            r(F.avg("price")).alias("avg_price"),
            F.count(F.lit(1)).alias("rows"),
        )
        .orderBy(F.desc("avg_sold"), "weather_condition")
    )


def seasonal_weather_impact(inv: DataFrame) -> DataFrame:
    return (
        inv.filter(F.col("seasonality").isNotNull() & F.col("weather_condition").isNotNull())
        .groupBy("seasonality", "weather_condition")
        .agg(
            r(F.avg("units_sold")).alias("avg_sold"),
            r(F.avg("inventory_level")).alias("avg_level"),
            F.count(F.lit(1)).alias("rows"),
        )
        .orderBy("seasonality", "weather_condition")
    )


def category_weather_matrix(inv: DataFrame) -> DataFrame:
    return (
        inv.filter(F.col("category").isNotNull() & F.col("weather_condition").isNotNull())
        .groupBy("category", "weather_condition")
        .agg(r(F.avg("units_sold")).alias("avg_sold"), F.count(F.lit(1)).alias("rows"))
        .orderBy("category", "weather_condition")
    )


def demand_drivers(inv: DataFrame, k: int = 20) -> DataFrame:
    keys = ["category", "seasonality", "weather_condition"]
    agg = (
        inv.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.avg("units_sold").alias("_s"), F.count(F.lit(1)).alias("rows"))
        .withColumn("avg_sold", r("_s"))
    )
    return agg.orderBy(F.desc("avg_sold"), *keys).limit(k).select(*keys, "avg_sold", "rows")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    v = F.col(column).cast("string")
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(v.alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "value")
    )
