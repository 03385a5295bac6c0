"""The table-writing jobs: a second run of the same day gives the same tables, a later day goes on from them."""

import datetime as dt
import json
import os
import tempfile

from stocksight.operators import forecasting
from stocksight.plans import jobs
from stocksight.streaming import monitoring


def test_registry_and_quarantine(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="jobs-")
    for day in (1, 1, 2):
        jobs.run_model_promotion(spark, root, out, dt.date(2026, 7, day))
        jobs.run_master_checks(spark, root, out, dt.date(2026, 7, day))
    registry = jobs.read_state(spark, out, "model_registry").collect()
    assert len(registry) == len({r.model_version for r in registry}) > 0
    assert sum(r.stage == "Production" for r in registry) == 1
    assert jobs.read_state(spark, out, "quarantine").count() == 0


def test_models_no_longer_reported_leave_production(spark):
    schema = "model_version string, mape double, published_at timestamp, passed boolean, stage string"
    known = spark.createDataFrame([("v1", 9.0, None, True, "Production"), ("v0", 90.0, None, False, "None")], schema)
    stages = spark.createDataFrame([("v2", 8.0, None, True, "Production")], schema)
    assert {r.model_version: r.stage for r in forecasting.update_registry(known, stages).collect()} == {"v2": "Production", "v1": "Archived", "v0": "None"}


def test_flagged_windows_become_alerts(spark):
    sensed = spark.sql("SELECT 'K1' AS sku_id, TIMESTAMP '2026-06-30 10:15:00' AS window_start, 60.0D AS deviation_pct, flagged, 'spike' AS direction FROM VALUES (true), (false) t(flagged)")
    assert [(r["type"], r.severity, r.title) for r in monitoring.demand_spike_alerts(sensed).collect()] == [("DEMAND_SPIKE", "HIGH", "Demand spike: K1")]
