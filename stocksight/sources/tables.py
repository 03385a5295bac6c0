"""Reading raw tables by name from a root folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "order_lines",
    "store_inventory",
    "supplier_survey",
    "commodity_catalog",
    "quote_payloads",
    "supplier_master",
    "sku_catalog",
    "stock_positions",
    "sku_sourcing",
    "purchase_orders",
    "demand_forecasts",
    "purchase_order_lines",
    "external_records",
    "training_runs",
    "hub_log",
    "stream_messages",
    "documents",
    "embeddings",
    "conversations",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table. Parquet keeps column pruning and filter pushdown to the scan."""
    return spark.read.parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, schema=None, encoding: str = "ISO-8859-1") -> DataFrame:
    """A headed CSV export; the order export is Latin-1."""
    reader = spark.read.option("header", True).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
