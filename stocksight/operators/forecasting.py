"""Demand forecasts: trend and seasonal projections, evaluation, ensembles and scenarios.

Per-SKU statistics come from one window per SKU over its daily history (one
row per day, bounded by the span); the horizon is generated with
``explode(sequence(...))`` on the per-SKU parameter rows, so no step joins a
forecast to all dates.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksight.functions import div, first_by_order, r

HISTORY_START = dt.date(2024, 7, 1)
MAPE_GATE = 15.0
UNKNOWN_MODEL_WEIGHT = 0.33


def sku_daily_history(store_inventory: DataFrame, products: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per SKU id and date: qty = sum of non-null units sold over stores (no row when all are null)."""
    inv = store_inventory.dropDuplicates(["date", "product_id", "store_id"]).withColumn("date", F.to_date("date", "yyyy-MM-dd"))
    inv = inv.filter(F.col("date").between(F.lit(start), F.lit(end)))
    codes = products.select(F.col("id").alias("sku_id"), F.col("sku").alias("product_id"))
    daily = inv.join(codes, "product_id").groupBy("sku_id", "date").agg(F.sum("units_sold").cast("double").alias("qty"))
    return daily.filter(F.col("qty").isNotNull())


def trend_parameters(history: DataFrame, base_rows: int = 30, recent_rows: int = 7) -> DataFrame:
    """Per SKU: base = mean of the last ``base_rows`` rows, slope = (mean of the last ``recent_rows`` - base) / 30."""
    w = Window.partitionBy("sku_id").orderBy(F.desc("date"))
    h = history.withColumn("_rn", F.row_number().over(w))
    p = h.groupBy("sku_id").agg(
        F.avg(F.when(F.col("_rn") <= base_rows, F.col("qty"))).alias("base"),
        F.avg(F.when(F.col("_rn") <= recent_rows, F.col("qty"))).alias("recent"),
    )
    return p.withColumn("slope", (F.col("recent") - F.col("base")) / F.lit(30.0))


def trend_forecast(params: DataFrame, first_day: dt.date, horizon: int = 90) -> DataFrame:
    """max(0, base + slope * h) on first_day + h, with 0.85 and 1.15 bands (unrounded)."""
    h = params.select("sku_id", "base", "slope", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h"))
    value = F.greatest(F.lit(0.0), F.col("base") + F.col("slope") * F.col("h"))
    return h.select(
        "sku_id",
        F.date_add(F.lit(first_day), F.col("h")).alias("date"),
        value.alias("predicted"),
        (F.lit(0.85) * value).alias("lower"),
        (F.lit(1.15) * value).alias("upper"),
    )


def stored_forecast_rows(forecast: DataFrame, model_version: str, created_at: dt.datetime) -> DataFrame:
    """The forecast in the stored table's shape: decimals to 2 places, model label and run time."""
    dec = "decimal(12,2)"
    return forecast.select(
        "sku_id",
        "date",
        r("predicted").cast(dec).alias("predicted"),
        r("lower").cast(dec).alias("lower_bound"),
        r("upper").cast(dec).alias("upper_bound"),
        F.lit(model_version).alias("model_version"),
        F.lit(created_at.strftime("%Y-%m-%dT%H:%M:%S") + "Z").cast("timestamp").alias("created_at"),
    )


def replace_run(stored: DataFrame, new_rows: DataFrame, run_date: dt.date) -> DataFrame:
    """The stored forecasts with those created on ``run_date`` replaced by ``new_rows``; other runs are kept."""
    keep = stored.filter(F.to_date("created_at") != F.lit(run_date))
    return keep.unionByName(new_rows.select(*stored.columns))


def backtest(history: DataFrame, cut: dt.date, first_day: dt.date, horizon: int) -> DataFrame:
    """Trend forecast from history up to ``cut`` paired with the actual daily quantity."""
    params = trend_parameters(history.filter(F.col("date") <= F.lit(cut)))
    fc = trend_forecast(params, first_day, horizon)
    actual = history.select("sku_id", "date", F.col("qty").alias("actual"))
    return fc.join(actual, ["sku_id", "date"])


def forecast_metrics(pairs: DataFrame, by: str = "sku_id") -> DataFrame:
    """MAE, RMSE, bias and three MAPE variants per key plus an overall row (key null)."""
    err = F.col("predicted") - F.col("actual")
    a = F.col("actual")
    out = pairs.rollup(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
        (F.lit(100.0) * F.avg(F.when(a > 0, F.abs(err) / a))).alias("mape_mask"),
        (F.lit(100.0) * F.avg(F.abs(err) / (F.abs(a) + F.lit(1e-8)))).alias("mape_epsilon"),
        (F.lit(100.0) * F.avg(F.abs(err) / F.when(a == 0, F.lit(1e-8)).otherwise(a))).alias("mape_replace"),
    )
    return out.orderBy(F.asc_nulls_last(by))


def forecast_vs_actual(pairs: DataFrame) -> DataFrame:
    a = F.col("actual")
    ape = F.when(a == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.abs(F.col("predicted") - a) / a)
    return pairs.select(
        "sku_id", "date", "predicted", "actual", ape.alias("abs_error_pct"),
        ((F.col("lower") <= a) & (a <= F.col("upper"))).alias("in_band"),
    )


def accuracy_breakdown(errors: DataFrame, products: DataFrame) -> DataFrame:
    """Accuracy overall, per category and per week (Monday) via grouping sets - one Expand, one aggregate."""
    cat = products.select(F.col("id").alias("sku_id"), "category")
    j = errors.join(cat, "sku_id", "left").withColumn("week", F.date_trunc("week", "date").cast("date"))
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
        F.avg(F.when(F.col("actual") > 0, F.col("abs_error_pct"))).alias("mape"),
        (F.lit(100.0) * F.avg(F.col("in_band").cast("double"))).alias("coverage"),
    ]
    out = j.groupingSets([[], ["category"], ["week"]], "category", "week").agg(*aggs)
    return out.select("category", "week", "n", "mae", "mape", "coverage").orderBy(
        F.asc_nulls_first("category"), F.asc_nulls_first("week")
    )


def seasonal_parameters(history: DataFrame, rows: int = 90) -> DataFrame:
    w = Window.partitionBy("sku_id").orderBy(F.desc("date"))
    h = history.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= rows)
    day = F.unix_date("date").cast("double")
    p = h.groupBy("sku_id").agg(
        F.avg("qty").alias("base"), F.regr_slope("qty", day).alias("_slope"), F.stddev_samp("qty").alias("_sigma")
    )
    return p.select(
        "sku_id",
        "base",
        F.when(F.col("base") == 0, F.lit(0.0)).otherwise(F.coalesce(F.col("_slope"), F.lit(0.0)) * F.lit(365.0) / F.col("base")).alias("trend"),
        F.coalesce(F.col("_sigma"), F.lit(0.0)).alias("sigma"),
    )


def seasonal_forecast(params: DataFrame, first_day: dt.date, horizon: int = 90) -> DataFrame:
    h = params.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("i"))
    d = F.date_add(F.lit(first_day), F.col("i"))
    h = h.withColumn("date", d)
    two_pi = 2 * math.pi
    weekly = F.lit(1.0) + F.lit(0.15) * F.sin(F.lit(two_pi) * F.weekday("date") / 7)
    monthly = F.lit(1.0) + F.lit(0.10) * F.sin(F.lit(two_pi) * F.month("date") / 12)
    trend_part = F.col("base") * F.col("trend") * F.col("i") / F.lit(365.0)
    pred = (F.col("base") + trend_part) * weekly * monthly
    h = h.withColumn("_p", pred)
    s = F.col("sigma")
    return h.select(
        "sku_id",
        "date",
        r("_p", 1).alias("predicted"),
        r(F.greatest(F.lit(0.0), F.col("_p") - F.lit(1.28) * s), 1).alias("lower_80"),
        r(F.col("_p") + F.lit(1.28) * s, 1).alias("upper_80"),
        r(F.greatest(F.lit(0.0), F.col("_p") - F.lit(1.96) * s), 1).alias("lower_95"),
        r(F.col("_p") + F.lit(1.96) * s, 1).alias("upper_95"),
        r(trend_part, 1).alias("trend_component"),
    )


def project_horizon(forecasts: DataFrame, first_day: dt.date, horizon: int = 30, drift: float = 0.01) -> DataFrame:
    """Per SKU, the mean prediction of the latest run extended with a daily drift and 12% bands."""
    latest = forecasts.agg(F.max(F.to_date("created_at")).alias("_d"))
    run = forecasts.join(F.broadcast(latest), F.to_date(forecasts["created_at"]) == F.col("_d"))
    m = run.groupBy("sku_id").agg(F.avg(F.col("predicted").cast("double")).alias("m"))
    h = m.select("sku_id", "m", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h"))
    p = F.greatest(F.lit(0.0), F.col("m") * (1 + F.lit(drift) * F.col("h")))
    h = h.withColumn("predicted", p)
    return h.select(
        "sku_id", F.date_add(F.lit(first_day), F.col("h")).alias("date"), "predicted",
        F.greatest(F.lit(0.0), F.lit(0.88) * F.col("predicted")).alias("lower"), (F.lit(1.12) * F.col("predicted")).alias("upper"),
    )


def latest_model_metrics(updates: DataFrame) -> DataFrame:
    """Per model version, the metrics of its message with the latest payload time (ties: larger offset)."""
    rows = updates.filter(F.col("model_version").isNotNull())
    latest = first_by_order(rows, ["model_version"], [F.desc_nulls_last("event_time"), F.desc("offset"), F.desc("partition")])
    return latest.select("model_version", F.col("metrics")["mape"].alias("mape"), F.col("event_time").alias("published_at"))


def ensemble_weights(metrics: DataFrame) -> DataFrame:
    """Normalised inverse MAPE when at least two models have a positive MAPE, else equal weights."""
    pos = metrics.filter(F.col("mape") > 0)
    stats = metrics.agg(
        F.count_if(F.col("mape") > 0).alias("_k"),
        F.count(F.lit(1)).alias("_all"),
        F.sum(F.when(F.col("mape") > 0, 1 / F.col("mape"))).alias("_inv"),
    )
    inv = pos.crossJoin(F.broadcast(stats)).filter(F.col("_k") >= 2).select(
        "model_version", "mape", ((1 / F.col("mape")) / F.col("_inv")).alias("weight")
    )
    equal = metrics.crossJoin(F.broadcast(stats)).filter(F.col("_k") < 2).select(
        "model_version", "mape", (F.lit(1.0) / F.col("_all")).alias("weight")
    )
    return inv.unionByName(equal).orderBy("model_version")


def latest_per_model(forecasts: DataFrame) -> DataFrame:
    """Each model version's row of its latest run per (SKU, date)."""
    return first_by_order(forecasts, ["model_version", "sku_id", "date"], [F.desc("created_at")])


def ensemble_forecast(forecasts: DataFrame, weights: DataFrame, unknown_weight: float = UNKNOWN_MODEL_WEIGHT) -> DataFrame:
    rows = latest_per_model(forecasts).join(weights.select("model_version", "weight"), "model_version", "left")
    w = F.coalesce(F.col("weight"), F.lit(unknown_weight))
    agg = rows.withColumn("_w", w).groupBy("sku_id", "date").agg(
        *[
            div(F.sum(F.col("_w") * F.col(c).cast("double")), F.sum("_w")).alias(o)
            for c, o in (("predicted", "predicted"), ("lower_bound", "lower_bound"), ("upper_bound", "upper_bound"))
        ],
        F.count_distinct("model_version").cast("int").alias("n_models"),
    )
    return agg.orderBy("sku_id", "date")


def compare_forecasts(forecasts: DataFrame, ensemble: DataFrame) -> DataFrame:
    """Per (SKU, date): every known model version's point forecast (0 when absent) and the ensemble."""
    rows = latest_per_model(forecasts)
    versions = forecasts.agg(F.sort_array(F.collect_set("model_version")).alias("_versions"))
    present = rows.groupBy("sku_id", "date").agg(
        F.map_from_entries(F.collect_list(F.struct("model_version", F.col("predicted").cast("double")))).alias("_m")
    )
    j = ensemble.select("sku_id", "date", F.col("predicted").alias("ensemble")).join(present, ["sku_id", "date"], "left")
    j = j.crossJoin(F.broadcast(versions))
    preds = F.map_from_arrays(
        F.col("_versions"), F.transform("_versions", lambda v: F.coalesce(F.col("_m")[v], F.lit(0.0)))
    )
    return j.select("sku_id", "date", preds.alias("predictions"), "ensemble").orderBy("sku_id", "date")


DEFAULT_SCENARIO = (("demand_shock", 100.0, 120.0), ("promotion_lift", 0.0, 10.0), ("supply_disruption", 0.0, 5.0))


def scenario_multiplier(parameters: Sequence[tuple[str, float, float]]) -> float:
    m = 1.0
    for kind, base, adjusted in parameters:
        delta = adjusted - base
        if kind in ("demand_shock", "promotion_lift"):
            m *= 1 + delta / 100
        elif kind == "supply_disruption":
            m *= 1 - delta / 100
        else:
            raise ValueError(f"unknown scenario kind {kind}")
    return m


def forecast_scenario(forecasts: DataFrame, parameters: Sequence[tuple[str, float, float]] = DEFAULT_SCENARIO) -> DataFrame:
    """Scale the latest stored forecasts by the what-if multiplier; per-SKU totals and deltas."""
    mult = scenario_multiplier(parameters)
    latest = first_by_order(forecasts, ["sku_id", "date"], [F.desc("created_at"), F.desc("model_version")])
    p = F.col("predicted").cast("double")
    rows = latest.select("sku_id", p.alias("base"), F.greatest(F.lit(0.0), p * F.lit(mult)).alias("scen"))
    agg = rows.groupBy("sku_id").agg(F.sum("base").alias("baseline_total"), F.sum("scen").alias("scenario_total"))
    return agg.select(
        "sku_id", "baseline_total", "scenario_total", (F.col("scenario_total") - F.col("baseline_total")).alias("delta_total"),
        div(F.lit(100.0) * (F.col("scenario_total") - F.col("baseline_total")), F.col("baseline_total")).alias("delta_pct"),
        F.lit(mult).alias("multiplier"),
    ).orderBy("sku_id")


def scenario_rows(forecasts: DataFrame, parameters: Sequence[tuple[str, float, float]] = DEFAULT_SCENARIO) -> DataFrame:
    """Per SKU and date: baseline and scenario forecast with scaled bounds (null where the baseline bound is 0)."""
    mult = F.lit(scenario_multiplier(parameters))
    latest = first_by_order(forecasts, ["sku_id", "date"], [F.desc("created_at"), F.desc("model_version")])

    def scaled(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.when(v != 0, F.greatest(F.lit(0.0), v * mult))

    return latest.select(
        "sku_id", "date", F.col("predicted").cast("double").alias("baseline"),
        F.greatest(F.lit(0.0), F.col("predicted").cast("double") * mult).alias("scenario"),
        scaled("lower_bound").alias("scenario_lower"), scaled("upper_bound").alias("scenario_upper"),
    )


def recommend_model(metrics: DataFrame) -> DataFrame:
    cand = metrics.filter(F.col("mape").isNotNull())
    return cand.agg(
        F.min_by("model_version", F.struct("mape", "model_version")).alias("model_version"),
        F.min("mape").alias("mape"),
        F.count(F.lit(1)).alias("n_candidates"),
    ).filter(F.col("n_candidates") > 0)


def promote_models(metrics: DataFrame, max_mape: float = MAPE_GATE) -> DataFrame:
    """Newest passing version is Production, other passing ones Archived, the rest None."""
    m = metrics.withColumn("passed", F.coalesce(F.col("mape") <= max_mape, F.lit(False)))
    best = m.filter("passed").agg(
        F.max_by("model_version", F.struct("published_at", "model_version")).alias("_prod")
    )
    j = m.crossJoin(F.broadcast(best))
    stage = F.when(~F.col("passed"), "None").when(F.col("model_version") == F.col("_prod"), "Production").otherwise("Archived")
    return j.select("model_version", "mape", "published_at", "passed", stage.alias("stage")).orderBy("model_version")


def update_registry(known: DataFrame | None, stages: DataFrame) -> DataFrame:
    """The model registry after a promotion run: new stages, and earlier versions that the run doesn't name.

    A version in production that is no longer reported is archived, so there is one production model at most.
    """
    if known is None:
        return stages
    gone = known.join(stages.select("model_version"), "model_version", "left_anti")
    stage = F.when(F.col("stage") == "Production", "Archived").otherwise(F.col("stage"))
    return stages.unionByName(gone.withColumn("stage", stage))


def series_trend_parameters(panel: DataFrame, keys: Sequence[str] = ("store_id", "product_id")) -> DataFrame:
    """Trend parameters per store x product series from its units sold (nulls skipped)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("date"))
    h = panel.filter(F.col("units_sold").isNotNull()).withColumn("_rn", F.row_number().over(w))
    p = h.groupBy(*keys).agg(
        F.avg(F.when(F.col("_rn") <= 30, F.col("units_sold"))).alias("base"),
        F.avg(F.when(F.col("_rn") <= 7, F.col("units_sold"))).alias("recent"),
        F.first("category").alias("category"),
    )
    return p.withColumn("slope", (F.col("recent") - F.col("base")) / F.lit(30.0))


def weather_factors(panel: DataFrame, weather: str) -> DataFrame:
    """Per category: mean units sold under ``weather`` relative to the category's overall mean."""
    agg = panel.groupBy("category").agg(
        F.avg("units_sold").alias("_all"), F.avg(F.when(F.col("weather_condition") == weather, F.col("units_sold"))).alias("_w")
    )
    return agg.select("category", F.coalesce(div(F.col("_w"), F.col("_all")), F.lit(1.0)).alias("weather_factor"))


def covariate_scenario(
    panel: DataFrame,
    first_day: dt.date,
    horizon: int = 30,
    discount: float | None = 10.0,
    weather: str | None = "Rainy",
    growth: float = 0.05,
    keys: Sequence[str] = ("store_id", "product_id"),
) -> DataFrame:
    """Baseline trend forecast per series and the forecast under changed covariates, with the delta.

    A discount switches the promotion on and scales demand by 1 + 0.008 x
    discount; a weather override scales it by the category's observed ratio
    of sales under that weather; growth scales it by 1 + growth.
    """
    params = series_trend_parameters(panel, keys)
    h = params.select(*keys, "category", "base", "slope", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h"))
    base = F.greatest(F.lit(0.0), F.col("base") + F.col("slope") * F.col("h"))
    factor = F.lit(1.0 + growth)
    if discount:
        factor = factor * F.lit(1.0 + 0.008 * discount)
    if weather:
        h = h.join(weather_factors(panel, weather), "category", "left")
        factor = factor * F.coalesce(F.col("weather_factor"), F.lit(1.0))
    h = h.withColumns({"baseline": base, "_f": factor})
    return h.select(
        *keys,
        F.date_add(F.lit(first_day), F.col("h")).alias("date"),
        "baseline",
        (F.col("baseline") * F.col("_f")).alias("scenario"),
        (F.col("baseline") * F.col("_f") - F.col("baseline")).alias("delta"),
        F.lit(bool(discount)).cast("int").alias("promo"),
        F.lit(weather).cast("string").alias("weather"),
        F.lit(growth).alias("growth"),
    ).orderBy(*keys, "date")


def recent_runs(runs: DataFrame, k: int = 20) -> DataFrame:
    """Newest ``k`` training runs per experiment, with short id, duration in whole seconds and metrics to 4 places.

    A run that hasn't ended has no duration. Of a metric's repeated names, the last counts.
    """
    newest = Window.partitionBy("experiment").orderBy(F.desc("start_time"), "run_id")
    micros = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time"))
    metrics = F.coalesce("metrics", F.array().cast("array<struct<name:string,value:double>>"))
    last = F.filter(metrics, lambda m, i: ~F.exists(F.slice(metrics, i + 2, F.size(metrics) + 1), lambda later: later["name"] == m["name"]))
    rounded = F.transform(last, lambda m: F.struct(m["name"].alias("key"), F.round(m["value"], 4).alias("value")))
    top = runs.dropDuplicates(["run_id"]).withColumn("rank", F.row_number().over(newest)).filter(F.col("rank") <= k)
    return top.select(
        "experiment", "rank", F.substring("run_id", 1, 8).alias("run_id"), "status", "start_time",
        F.bround(micros.cast("decimal(20,0)") / 1_000_000).cast("long").alias("duration_s"), F.map_from_entries(rounded).alias("metrics"),
    )
