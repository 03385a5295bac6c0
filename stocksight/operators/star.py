"""Cleaning the raw exports into the star schema.

``fact_orders``, ``fact_inventory``, ``fact_demand_daily`` and the supplier,
product and customer dimensions. Every function is lazy; the only action is
the one-row constant-column check of ``fact_orders``, which decides the
output schema.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksight.functions import first_by_order, global_index, require_columns

# Personal or unused columns of the order export that the fact table leaves out.
ORDER_DROPPED_COLUMNS = (
    "customer_email",
    "customer_fname",
    "customer_lname",
    "customer_password",
    "customer_street",
    "customer_zipcode",
    "order_zipcode",
    "latitude",
    "longitude",
    "product_description",
    "product_image",
    "customer_id",
    "order_customer_id",
)

CUSTOMER_ATTRS = ("customer_segment", "customer_city", "customer_state", "customer_country")

# Supplier grading sheet headers, in sheet order, and their dimension names.
SHEET_RENAMES = (
    ("supplier", "supplier_id"),
    ("quality", "quality_score"),
    ("quantity", "quantity_score"),
    ("conditions_and_method_of_payment", "payment_terms_score"),
    ("serviceability_and_communicativeness_of_the_supplier", "service_score"),
    ("reputation_of_the_supplier_and_its_competence", "reputation_score"),
    ("flexibility", "flexibility_score"),
    ("financial_condition_of_the_supplier", "financial_score"),
    ("condition_of_the_suppliers_assets", "asset_condition_score"),
    ("business_results_and_number_of_employees", "business_results_score"),
    ("price", "price_score"),
    ("delivery_time", "delivery_time"),
    ("suppliers_location_and_traffic_connections", "location_score"),
)

ORDER_TS_FORMAT = "M/d/yyyy H:mm"

# Output columns of fact_orders, in table order.
FACT_ORDERS_COLUMNS = (
    "order_item_id", "order_id", "type", "days_for_shipping_real", "days_for_shipment_scheduled",
    "benefit_per_order", "sales_per_customer", "delivery_status", "late_delivery_risk", "category_id",
    "category_name", "customer_city", "customer_country", "customer_segment", "customer_state",
    "department_id", "department_name", "market", "order_city", "order_country", "order_customer_id",
    "order_date_dateorders", "order_item_cardprod_id", "order_item_discount", "order_item_discount_rate",
    "order_item_product_price", "order_item_profit_ratio", "order_item_quantity", "sales", "order_item_total",
    "order_profit_per_order", "order_region", "order_state", "order_status", "product_card_id",
    "product_category_id", "product_name", "product_price", "shipping_date_dateorders", "shipping_mode",
    "order_month", "order_quarter", "order_day_of_week", "order_is_weekend", "order_week_of_year",
    "actual_delay_days", "delay_variance", "order_date_only",
)

# Output columns of fact_inventory, in table order.
FACT_INVENTORY_COLUMNS = (
    "date", "store_id", "product_id", "category", "region", "inventory_level", "units_sold", "units_ordered",
    "demand_forecast", "price", "discount", "weather_condition", "holiday_promotion", "competitor_pricing",
    "seasonality", "date_month", "date_week", "date_day_of_week", "safety_stock", "reorder_point", "stock_status",
)


def snake_case(name: str) -> str:
    """Export header to column name: lower case, space and '/' to '_', no parentheses."""
    name = name.strip().lower().replace("(", "").replace(")", "")
    return re.sub(r"[ /]", "_", name)


def snake_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[snake_case(c) for c in df.columns])


def parse_timestamp_ntz(c: Column, fmt: str) -> Column:
    """Text to TIMESTAMP_NTZ; blank or unparsable text gives null."""
    text = F.trim(c)
    parsed = F.try_to_timestamp(F.when(text != "", text), F.lit(fmt))
    return parsed.cast("timestamp_ntz")


def constant_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Columns among ``cols`` holding exactly one distinct non-null value (one aggregate pass)."""
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return []
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"mn_{c}"), F.max(c).alias(f"mx_{c}"), F.count(c).alias(f"n_{c}")]
    row = df.agg(*aggs).first()
    return [c for c in cols if row[f"n_{c}"] > 0 and row[f"mn_{c}"] == row[f"mx_{c}"]]


def drop_constant_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*constant_columns(df, cols))


def distinct_orders(raw: DataFrame) -> DataFrame:
    """Order lines with rows exported twice counted once (copies share ``order_item_id``).

    A per-key ``row_number`` keeps whole rows; ``dropDuplicates`` would carry a
    ``first()`` buffer for each of the export's ~50 columns through a sort
    aggregate, which measured about twice as slow.
    """
    return first_by_order(raw, ["order_item_id"], [F.col("order_item_id")])


def dim_customers(raw: DataFrame) -> DataFrame:
    """Distinct customer attribute combinations numbered from 1 in first-seen order.

    First seen = smallest ``order_item_id`` carrying the combination. The
    combinations are reduced by a grouped ``min`` first, so only the small
    reduced table is sorted and numbered.
    """
    require_columns(raw, ["order_item_id", *CUSTOMER_ATTRS], "order export")
    firsts = raw.groupBy(*CUSTOMER_ATTRS).agg(F.min("order_item_id").alias("_first"))
    numbered = global_index(firsts, [F.col("_first")], "customer_id")
    return numbered.select("customer_id", *CUSTOMER_ATTRS)


def attach_customer_key(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join on the four attributes with nulls matching nulls."""
    cond = [orders[a].eqNullSafe(customers[a]) for a in CUSTOMER_ATTRS]
    keyed = orders.join(customers.withColumnRenamed("customer_id", "order_customer_id"), cond, "left")
    return keyed.drop(*[customers[a] for a in CUSTOMER_ATTRS])


def fact_orders(raw: DataFrame, drop_constant: bool = True, customer_key: bool = True) -> DataFrame:
    """Clean order export: one row per order item, calendar and delay measures, customer key.

    ``drop_constant`` runs the one-row check that drops ``product_status`` when
    it is constant; reports that never read it pass False and it is dropped
    outright. ``customer_key=False`` skips the customer dimension join for
    reports that do not read ``order_customer_id``.
    """
    require_columns(raw, ["order_item_id", "order_date_dateorders", "shipping_date_dateorders"], "order export")
    orders = distinct_orders(raw)
    dropped = [c for c in ORDER_DROPPED_COLUMNS if c in orders.columns]
    if drop_constant:
        dropped += constant_columns(orders, ["product_status"])
    elif "product_status" in orders.columns:
        dropped.append("product_status")
    out = orders.drop(*dropped)
    odt = parse_timestamp_ntz(F.col("order_date_dateorders"), ORDER_TS_FORMAT)
    sdt = parse_timestamp_ntz(F.col("shipping_date_dateorders"), ORDER_TS_FORMAT)
    out = out.withColumns({"order_date_dateorders": odt, "shipping_date_dateorders": sdt})
    o = F.col("order_date_dateorders")
    s = F.col("shipping_date_dateorders")
    seconds = F.timestamp_diff("SECOND", o, s)
    out = out.withColumns(
        {
            "order_month": F.month(o),
            "order_quarter": F.quarter(o),
            "order_day_of_week": F.weekday(o),
            "order_is_weekend": F.when(o.isNull(), None).otherwise(
                F.when(F.weekday(o) >= 5, F.lit(1)).otherwise(F.lit(0))
            ).cast("bigint"),
            "order_week_of_year": F.weekofyear(o),
            "actual_delay_days": F.floor(seconds / F.lit(86400)).cast("bigint"),
            "delay_variance": (F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")).cast("bigint"),
            "order_date_only": F.to_date(o),
        }
    )
    if customer_key:
        out = attach_customer_key(out, dim_customers(orders))
    extra = [c for c in out.columns if c not in FACT_ORDERS_COLUMNS]
    return out.select(*[c for c in FACT_ORDERS_COLUMNS if c in out.columns], *extra)


def daily_demand(orders: DataFrame) -> DataFrame:
    """Ordered quantity per (date, category, region); null keys left out, days without sales absent."""
    keys = ["order_date_only", "category_name", "order_region"]
    return (
        orders.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.sum("order_item_quantity").cast("bigint").alias("order_item_quantity"))
    )


def dim_products(orders: DataFrame) -> DataFrame:
    """Distinct (id, name, category, price) combinations seen on order lines."""
    return (
        orders.select(
            F.col("product_card_id").alias("product_id"), "product_name", "category_name", "product_price"
        ).distinct()
    )


def inventory_window(partition: Sequence[str] = ("product_id",)) -> Window:
    """Per-product order of the inventory snapshots, stores breaking date ties."""
    return Window.partitionBy(*partition).orderBy("date", "store_id")


def distinct_inventory(raw: DataFrame) -> DataFrame:
    """Inventory snapshots with exact repeats once (copies share date, store and product, so they are equal rows)."""
    return raw.distinct()


def fact_inventory(
    raw: DataFrame,
    window_rows: int = 14,
    z: float = 1.65,
    lead_days: int = 7,
    partition: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Daily snapshots with calendar fields, rolling safety stock, reorder point and status.

    The windows run per product in (date, store) order. The rows are
    hash-partitioned on ``product_id`` once, and the de-duplication and both
    window frames reuse that partitioning. A product's rows pass through one
    task as a stream that spills to disk.
    """
    require_columns(raw, ["date", "store_id", "product_id", "units_sold", "inventory_level"], "inventory")
    inv = distinct_inventory(raw.repartition(*partition))
    inv = inv.withColumn("date", F.to_date("date", "yyyy-MM-dd").cast("timestamp_ntz"))
    w = inventory_window(partition)
    rolling = w.rowsBetween(-(window_rows - 1), 0)
    expanding = w.rowsBetween(Window.unboundedPreceding, 0)
    inv = inv.withColumns(
        {
            "_m": F.avg("units_sold").over(rolling),
            "_sd": F.stddev_samp("units_sold").over(rolling),
            "_cm": F.avg("units_sold").over(expanding),
        }
    )
    level = F.col("inventory_level")
    inv = inv.withColumns(
        {
            "date_month": F.month("date"),
            "date_week": F.weekofyear("date"),
            "date_day_of_week": F.weekday("date"),
            "safety_stock": F.col("_m") + F.lit(z) * F.coalesce(F.col("_sd"), F.lit(0.0)),
            "reorder_point": F.lit(float(lead_days)) * F.col("_cm"),
        }
    )
    ss = F.col("safety_stock")
    inv = inv.withColumn(
        "stock_status",
        F.when(level < ss, "Low").when(level > F.lit(2) * ss, "Excess").otherwise("Optimal"),
    )
    extra = [c for c in inv.columns if c not in FACT_INVENTORY_COLUMNS and not c.startswith("_")]
    return inv.select(*[c for c in FACT_INVENTORY_COLUMNS if c in inv.columns], *extra)


def dim_suppliers(survey: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Renamed grading sheet with an overall score scaled 0-100, and the quarantined suppliers.

    Exact repeats count once; a supplier graded twice with different grades is
    quarantined. The min and max of the raw score are one aggregated row,
    broadcast to every supplier.
    """
    renamed = survey.select(*[F.col(a).alias(b) for a, b in SHEET_RENAMES]).distinct()
    counted = renamed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("supplier_id")))
    quarantined = counted.filter("_n > 1").drop("_n")
    kept = counted.filter("_n = 1").drop("_n")
    raw_score = (
        F.lit(0.25) * F.col("quality_score")
        + F.lit(0.20) * (F.lit(10) - F.col("delivery_time")) * F.lit(10)
        + F.lit(0.15) * F.col("price_score")
        + F.lit(0.15) * F.col("reputation_score")
        + F.lit(0.15) * F.col("financial_score")
        + F.lit(0.10) * F.col("flexibility_score")
    )
    kept = kept.withColumn("_raw", raw_score.cast("double"))
    bounds = kept.agg(F.min("_raw").alias("_lo"), F.max("_raw").alias("_hi"))
    scored = kept.crossJoin(F.broadcast(bounds)).withColumn(
        "supplier_overall_score",
        F.when(
            F.col("_hi") > F.col("_lo"),
            F.lit(100.0) * (F.col("_raw") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")),
        ),
    )
    return scored.drop("_raw", "_lo", "_hi"), quarantined
