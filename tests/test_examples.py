"""Worked examples of the formulas, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from stocksight.operators import features, star


def _inventory(spark, sold, levels=None):
    levels = levels or [100] * len(sold)
    rows = [
        Row(date=f"2025-01-0{i + 1}", store_id="S1", product_id="P1", category="C", region="R", inventory_level=lvl,
            units_sold=s, units_ordered=0, demand_forecast=0.0, price=1.0, discount=0, weather_condition="Sunny",
            holiday_promotion=0, competitor_pricing=1.0, seasonality="Winter")
        for i, (s, lvl) in enumerate(zip(sold, levels))
    ]
    return spark.createDataFrame(rows)


def test_safety_stock_and_reorder_point(spark):
    out = star.fact_inventory(_inventory(spark, [10, 20, 30])).orderBy("date").collect()
    assert [round(r.safety_stock, 4) for r in out] == [10.0, 26.6673, 36.5]
    assert [r.reorder_point for r in out] == [70.0, 105.0, 140.0]


def test_stock_status_thresholds(spark):
    df = spark.createDataFrame([(9,), (10,), (20,), (21,)], "inventory_level long").withColumn("safety_stock", F.lit(10.0))
    level, ss = F.col("inventory_level"), F.col("safety_stock")
    status = F.when(level < ss, "Low").when(level > 2 * ss, "Excess").otherwise("Optimal")
    assert [r[0] for r in df.select(status).collect()] == ["Low", "Optimal", "Optimal", "Excess"]


def test_null_units_are_skipped_in_safety_stock(spark):
    out = star.fact_inventory(_inventory(spark, [None, 10, None])).orderBy("date").collect()
    assert out[0].safety_stock is None and out[0].stock_status == "Optimal"
    assert out[1].safety_stock == 10.0 and out[2].safety_stock == 10.0


def test_delay_days_floor_elapsed_time(spark):
    raw = spark.createDataFrame(
        [Row(order_item_id=1, order_date_dateorders="1/31/2025 23:00", shipping_date_dateorders="2/1/2025 1:00",
             days_for_shipping_real=1, days_for_shipment_scheduled=2, customer_segment="A", customer_city="B",
             customer_state="C", customer_country="D", product_status=0),
         Row(order_item_id=2, order_date_dateorders="1/31/2025 23:00", shipping_date_dateorders="1/31/2025 20:00",
             days_for_shipping_real=0, days_for_shipment_scheduled=0, customer_segment="A", customer_city="B",
             customer_state="C", customer_country="D", product_status=0),
         Row(order_item_id=3, order_date_dateorders="1/31/2025 23:00", shipping_date_dateorders="not a date",
             days_for_shipping_real=0, days_for_shipment_scheduled=0, customer_segment="A", customer_city="B",
             customer_state="C", customer_country="D", product_status=0)]
    )
    out = {r.order_item_id: r for r in star.fact_orders(raw).collect()}
    assert out[1].actual_delay_days == 0 and out[2].actual_delay_days == -1 and out[3].actual_delay_days is None
    assert out[1].order_day_of_week == 4 and out[1].order_is_weekend == 0
    assert "product_status" not in star.fact_orders(raw).columns


def test_ema_example(spark):
    panel = spark.createDataFrame(
        [("S", "P", dt.date(2025, 1, d), float(v)) for d, v in zip(range(1, 5), (10, 20, 30, 40))],
        "store_id string, product_id string, date date, units_sold double",
    )
    out = features.ema_features(panel).orderBy("date").collect()
    assert out[0].ema_03 is None
    assert [round(r.ema_03, 6) for r in out[1:]] == [10.0, 13.0, 18.1]


def _planning_inputs(spark):
    positions = spark.createDataFrame(
        [("K1", "W1", True, 20.0, 10.0, 100.0, 25.0, 500.0), ("K1", "W2", True, 200.0, 0.0, 100.0, 70.0, 500.0)],
        "sku_id string, warehouse_id string, is_active boolean, quantity_on_hand double, quantity_in_transit double, "
        "reorder_point double, safety_stock double, max_stock_level double",
    )
    products = spark.createDataFrame([("K1", "P1", "n", "c", 4.0, True)], "id string, sku string, name string, category string, unit_cost double, is_active boolean")
    forecasts = spark.createDataFrame([], "sku_id string, date date, predicted double, lower_bound double, upper_bound double, model_version string, created_at timestamp")
    sourcing = spark.createDataFrame([("K1", "V1", True)], "sku_id string, supplier_id string, is_primary boolean")
    master = spark.createDataFrame([("V1", None)], "id string, lead_time_days int")
    return positions, products, forecasts, sourcing, master
