"""Queries whose results are worked out by hand on small rows that the tests make up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stocksight.operators import forecasting, procurement
from stocksight.streaming import monitoring


def test_price_benchmark_compares_the_same_item(spark):
    orders = [("p1", "s1", "APPROVED", "usd"), ("p2", "s2", "DELIVERED", "USD"), ("p3", "s1", "CANCELLED", "USD"), ("p4", "s3", "APPROVED", "EUR")]
    lines = [(1, "p1", "a", 2, "10"), (2, "p2", "a", 1, "20"), (3, "p2", "a", 3, "30"), (4, "p3", "a", 9, "1"), (5, "p4", "a", 1, "7"), (6, "p1", "b", 1, "5")]
    orders = spark.createDataFrame(orders + orders[:1], "id string, supplier_id string, status string, currency string")
    lines = spark.createDataFrame(
        [(*x[:4], Decimal(x[4])) for x in lines + lines[:1]],
        "line_id long, po_id string, sku_id string, quantity long, unit_price decimal(12,4)",
    )
    got = {r.line_id: (r.market_min, r.market_avg, r.market_max, r.percentile, r.savings) for r in procurement.price_benchmark(lines, orders).collect()}
    assert got == {
        1: (10, 20, 30, 0, 0), 2: (10, 20, 30, 50, 10), 3: (10, 20, 30, 100, 60),
        5: (7, 7, 7, 0, 0), 6: (5, 5, 5, 0, 0),
    }


def test_hub_events_reach_their_targets_once(spark):
    schema = "log_id long, kind string, user_id string, channels array<string>, target string, channel string, exclude_user string"
    rows = [
        (1, "connection", "ann", ["inventory", "inventory", None], None, None, None),
        (2, "connection", "ann", None, None, None, None),
        (3, "connection", "bo", ["all"], None, None, None),
        (4, "connection", "cy", [], None, None, None),
        (10, "event", None, None, "all", None, None),
        (11, "event", None, None, "all", None, "bo"),
        (12, "event", None, None, "channel", "inventory", None),
        (13, "event", "cy", None, "user", None, None),
        (14, "event", "nobody", None, "user", None, None),
        (15, "event", None, None, "channel", "unknown", None),
    ]
    log = spark.createDataFrame(rows + rows[4:6] + rows[:1], schema).withColumns({"connection_id": F.lit("c"), "event_type": F.lit("e")})
    reached = {}
    for r in monitoring.hub_deliveries(log).collect():
        reached.setdefault(r.event_id, []).append(r.connection_log_id)
    # A connection without valid channels gets everything, so it also gets what goes to an unknown channel.
    assert {event: sorted(to) for event, to in reached.items()} == {10: [1, 2, 3, 4], 11: [1, 2, 4], 12: [1, 2, 3, 4], 13: [4], 15: [2, 3, 4]}


def test_recent_runs_are_the_newest_per_experiment(spark):
    day = dt.datetime(2026, 5, 1)
    rows = [(f"{k:032d}"[::-1], "tree", "FINISHED", day + dt.timedelta(hours=k), day + dt.timedelta(hours=k, seconds=90), [("mape", 0.123456), ("r2", None)]) for k in range(5)]
    rows.append(("f" * 32, "linear", "RUNNING", day, None, []))
    runs = spark.createDataFrame(rows, "run_id string, experiment string, status string, start_time timestamp, end_time timestamp, metrics array<struct<name string, value double>>")
    got = forecasting.recent_runs(runs, k=2).collect()
    assert sorted((r.experiment, r.run_id, r.duration_s) for r in got) == [("linear", "f" * 8, None), ("tree", "30000000", pytest.approx(90)), ("tree", "40000000", pytest.approx(90))]
    assert next(r for r in got if r.experiment == "tree").metrics == {"mape": 0.1235, "r2": None}
