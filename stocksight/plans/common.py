"""Shared inputs of the named queries: the star tables derived from a raw root folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stocksight.operators import star
from stocksight.sources.tables import read_table

# The business date the jobs run for; the raw tables end the day before.
AS_OF = dt.date(2026, 7, 1)


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """The full fact table, as the star-schema load writes it."""
    return star.fact_orders(raw(spark, root, "order_lines"))


def orders(spark: SparkSession, root: str) -> DataFrame:
    """fact_orders for reports: the same rows and measures, without the customer key join."""
    return star.fact_orders(raw(spark, root, "order_lines"), drop_constant=False, customer_key=False)


def fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_inventory(raw(spark, root, "store_inventory"))


def demand_daily(spark: SparkSession, root: str) -> DataFrame:
    return star.daily_demand(orders(spark, root))


def dim_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_suppliers(raw(spark, root, "supplier_survey"))[0]
