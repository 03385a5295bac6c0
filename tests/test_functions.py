"""Distributed numbering, running totals and exact quantiles against plain Python."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
import pytest
from pyspark.sql import functions as F

from stocksight.functions import global_index, running_total
from stocksight.operators.stats import exact_quantiles


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60))
def test_global_index_and_running_total(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(5)
    idx = global_index(df, [F.col("v"), F.col("id")], "n").orderBy("n").collect()
    want = sorted(enumerate(values), key=lambda t: (t[1], t[0]))
    assert [r.n for r in idx] == list(range(1, len(values) + 1))
    assert [r.id for r in idx] == [i for i, _ in want]
    cum = running_total(df, [F.col("v"), F.col("id")], "v", "c").orderBy("v", "id").collect()
    assert [r.c for r in cum] == list(np.cumsum([v for _, v in want]))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(size=101).round(3)
    rows = [("a", float(x)) for x in vals] + [("b", float(x)) for x in vals[:10]]
    df = spark.createDataFrame(rows, "g string, x double").repartition(4)
    got = {(r.g, r.p): r.q for r in exact_quantiles(df, "g", "x", (0.25, 0.5, 0.75)).collect()}
    for g, xs in (("a", vals), ("b", vals[:10])):
        for p in (0.25, 0.5, 0.75):
            assert abs(got[(g, p)] - np.quantile(xs, p)) < 1e-9


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_numbering_is_complete_when_the_sort_spans_many_partitions(spark, coalesce):
    rows = spark.range(1_000_000).selectExpr("xxhash64(id) AS v", "id % 7 AS x", "repeat('ab', 20) AS wide")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        numbered = global_index(rows, ["v"], "n").selectExpr("count(*)", "count(DISTINCT n)", "min(n)", "max(n)").first()
        summed = running_total(rows, ["v"], "x", "total").selectExpr("count(*)", "max(total)").first()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert tuple(numbered) == (1_000_000, 1_000_000, 1, 1_000_000)
    assert tuple(summed) == (1_000_000, sum(i % 7 for i in range(1_000_000)))


def test_as_of_join_independent_of_bucket_size(spark, data_root):
    import os

    from stocksight.operators import features
    from stocksight.plans import common
    from stocksight.streaming import decode

    log = common.raw(spark, os.path.join(data_root, "sf0.01"), "stream_messages")
    ev = decode.events(log, "ops.inventory_events", "event_id")
    sig = decode.events(log, "ops.demand_signals", "signal_id").filter(F.col("warehouse_id").isNotNull())
    keys = ["sku_id", "warehouse_id"]
    a = features.point_in_time_join(ev, sig, keys, bucket_seconds=3600).orderBy("event_id").collect()
    b = features.point_in_time_join(ev, sig, keys, bucket_seconds=10 * 365 * 86400).orderBy("event_id").collect()
    assert a == b and any(r.signal_value is not None for r in a)


def test_sorted_and_sketch_quantiles_agree_with_ties(spark):
    from stocksight.operators.stats import sorted_quantiles

    rng = np.random.default_rng(5)
    vals = np.concatenate([np.zeros(3000), rng.integers(0, 50, size=20000), rng.normal(size=5000)])
    df = spark.createDataFrame([("g", float(x)) for x in vals] + [("h", 1.0)], "g string, x double").repartition(6)
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    a = {(r.g, r.p): r.q for r in exact_quantiles(df, "g", "x", probs, accuracy=200).collect()}
    b = {(r.g, r.p): r.q for r in sorted_quantiles(df, "g", "x", probs).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert abs(a[k] - b[k]) < 1e-9
    for p in probs:
        assert abs(a[("g", p)] - np.quantile(vals, p)) < 1e-9
