"""Forecast queries: the daily trend-forecast job, its backtest and evaluation, ensembles and scenarios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stocksight.operators import forecasting
from stocksight.plans import common
from stocksight.streaming import decode

HISTORY_END = dt.date(2026, 6, 30)
BACKTEST_CUT = dt.date(2026, 5, 31)
BACKTEST_FIRST = dt.date(2026, 6, 1)
MODEL_VERSION = "trend-v1"


def history(spark: SparkSession, root: str, end: dt.date = HISTORY_END) -> DataFrame:
    return forecasting.sku_daily_history(
        common.raw(spark, root, "store_inventory"), common.raw(spark, root, "sku_catalog"), forecasting.HISTORY_START, end
    )


def demand_forecast_run(spark: SparkSession, root: str, run_at: dt.datetime | None = None) -> DataFrame:
    """The new forecast rows of the daily job (90 days from the day after the run date)."""
    run_at = run_at or dt.datetime.combine(common.AS_OF, dt.time(2, 0))
    params = forecasting.trend_parameters(history(spark, root))
    fc = forecasting.trend_forecast(params, common.AS_OF + dt.timedelta(days=1), 90)
    return forecasting.stored_forecast_rows(fc, MODEL_VERSION, run_at)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.backtest(history(spark, root), BACKTEST_CUT, BACKTEST_FIRST, 30)


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.forecast_metrics(forecast_backtest(spark, root))


def forecast_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.forecast_vs_actual(forecast_backtest(spark, root))


def accuracy_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.accuracy_breakdown(forecast_vs_actual(spark, root), common.raw(spark, root, "sku_catalog"))


def seasonal_forecast(spark: SparkSession, root: str) -> DataFrame:
    params = forecasting.seasonal_parameters(history(spark, root))
    return forecasting.seasonal_forecast(params, common.AS_OF + dt.timedelta(days=1), 90)


def project_horizon(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.project_horizon(common.raw(spark, root, "demand_forecasts"), common.AS_OF + dt.timedelta(days=1), 30)


def model_metrics(spark: SparkSession, root: str) -> DataFrame:
    updates = decode.events(common.raw(spark, root, "stream_messages"), "ops.forecast_updates")
    return forecasting.latest_model_metrics(updates)


def ensemble_weights(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.ensemble_weights(model_metrics(spark, root))


def ensemble_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.ensemble_forecast(common.raw(spark, root, "demand_forecasts"), ensemble_weights(spark, root))


def compare_forecasts(spark: SparkSession, root: str) -> DataFrame:
    fc = common.raw(spark, root, "demand_forecasts")
    return forecasting.compare_forecasts(fc, forecasting.ensemble_forecast(fc, ensemble_weights(spark, root)))


def forecast_scenario(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.forecast_scenario(common.raw(spark, root, "demand_forecasts"))


def recommend_model(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.recommend_model(model_metrics(spark, root))


def promote_models(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.promote_models(model_metrics(spark, root))


def covariate_scenario(spark: SparkSession, root: str) -> DataFrame:
    from stocksight.plans.analytics import panel

    return forecasting.covariate_scenario(panel(spark, root), common.AS_OF + dt.timedelta(days=1))


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.recent_runs(common.raw(spark, root, "training_runs"))
