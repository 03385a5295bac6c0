"""Learned operators checked by their laws: planted outliers, additive contributions, ordered quantiles, error bounds."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocksight.operators import models
from stocksight.plans.analytics import panel
from stocksight.plans import common


@pytest.fixture(scope="module")
def sf001_root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_quantiles_hold_on_a_later_week(spark, data_root):
    """About 80% of the demand of a week that the model hasn't seen lies in the band, and the middle beats last week's value."""
    demand = common.demand_daily(spark, os.path.join(data_root, "sf0.1")).cache()
    end = demand.agg(F.max("order_date_only")).first()[0] - dt.timedelta(days=7)
    keys = ["category_name", "order_region"]
    actual = demand.select(*keys, F.col("order_date_only").alias("date"), F.col("order_item_quantity").alias("y"))
    week_before = actual.select(*keys, F.date_add("date", 7).alias("date"), F.col("y").alias("naive"))
    found = models.quantile_forecast(demand.filter(F.col("order_date_only") <= F.lit(end)))
    rows = found.join(actual, [*keys, "date"]).join(week_before, [*keys, "date"], "left").na.fill(0, ["naive"]).toPandas()
    assert len(rows) > 300
    assert 0.72 < ((rows.y >= rows.p10) & (rows.y <= rows.p90)).mean() < 0.88
    assert (rows.y - rows.p50).abs().mean() <= (rows.y - rows.naive).abs().mean()


def test_quantile_regression_finds_known_lines(spark):
    pick = np.random.default_rng(2)
    x = pick.uniform(1, 9, 4000)
    y = 3 + x * pick.uniform(1, 2, 4000)  # at each x, quantile q lies at 3 + x * (1 + q)
    rows = spark.createDataFrame([([1.0, a], b) for a, b in zip(x.tolist(), y.tolist())], "x array<double>, y double")
    found = models.fit_quantiles(rows, (0.1, 0.5, 0.9), 30)
    assert np.abs(found @ [1.0, 5.0] - [8.5, 10.5, 12.5]).max() < 0.25
    assert np.abs(found @ [1.0, 9.0] - [12.9, 16.5, 20.1]).max() < 0.5


def test_short_series_repeat_their_last_value(spark):
    days = [("S", "P", dt.date(2026, 1, d), 99 + d) for d in range(1, 9)] + [("S", "Q", dt.date(2026, 1, 1) + dt.timedelta(days=d), d % 7) for d in range(60)]
    panel = spark.createDataFrame(days, "store_id string, product_id string, date date, units_sold long")
    found = models.sequence_forecast(panel).filter("product_id = 'P'").collect()
    assert [r.prediction for r in found] == [107.0] * 7


@pytest.fixture(scope="module")
def many_products(spark):
    """Made-up sales of 40 products, and a model trained on them."""
    first = dt.date(2026, 1, 1)
    days = [("S", f"P{p:02d}", first + dt.timedelta(days=d), (p * 7) % 40 * 10 + d % 7, 0, 9.0) for p in range(40) for d in range(60)]
    rows = spark.createDataFrame(days, "store_id string, product_id string, date date, units_sold long, holiday_promotion long, competitor_pricing double")
    frame = models.boosted_frame(rows).cache()
    return models.train_boosted(frame, first + dt.timedelta(days=50), max_iter=3), frame.filter(F.col("date") > F.lit(first + dt.timedelta(days=57)))


def test_split_tables_stay_small_with_many_products(many_products):
    model, rows = many_products
    assert model.stages[-1].getMaxBins() == models.BINS
    digits = [c for c in model.stages[-2].getInputCols() if c.startswith("product_idx")]
    assert model.transform(rows).select("product_id", *digits).distinct().select(*digits).distinct().count() == 40


def test_importance_names_a_category_once(spark, many_products):
    found = models.model_importance(many_products[0], spark, 99).toPandas()
    assert sorted(found.feature) == sorted(models.boosted_feature_names())
    assert found.importance.sum() == pytest.approx(1.0)


def test_features_are_made_without_joins(spark, sf001_root):
    plan = models.boosted_frame(panel(spark, sf001_root))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_contributions_of_many_products_add_up(spark, many_products):
    model, rows = many_products
    found = models.tree_contributions(spark, model, rows, f"{spark.conf.get('spark.checkpoint.dir')}/many-products").toPandas()
    sums = found.groupby(["store_id", "product_id", "date"]).agg(total=("contribution", "sum"), base=("base_value", "first"), raw=("raw_prediction", "first"), n=("feature", "nunique"))
    assert len(sums) == rows.count() and (sums.n == len(models.boosted_feature_names())).all()
    assert np.allclose(sums.total + sums.base, sums.raw)


def test_surrogate_copies_stay_in_their_task(spark, many_products):
    """The copies of a row are cut into several batches here, and are still fitted together."""
    model, rows = many_products
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "333")
    try:
        found = models.local_surrogate(model, rows, rows)
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "FlatMapGroups" not in plan.split("Generate explode")[0]
        assert sorted(r.product_id for r in found.collect()) == sorted(r.product_id for r in rows.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
