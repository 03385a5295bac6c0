"""Column helpers shared by the operators.

All of them build JVM-side expressions, so the plans stay inside whole-stage
code generation. Divisions go through ``try_divide`` because the sessions run
with ANSI mode on, where ``x / 0`` raises.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksight.session import checkpoint_dir

__all__ = [
    "col_or",
    "div",
    "global_index",
    "md5_prefix_int",
    "or_default",
    "r",
    "require_columns",
    "utc_day",
    "utc_ts",
    "first_by_order",
    "running_total",
]


def r(c: Column | str, digits: int = 2) -> Column:
    """Round half up to ``digits`` decimals, as SQL ``round`` does."""
    return F.round(F.col(c) if isinstance(c, str) else c, digits)


def div(a: Column, b: Column) -> Column:
    """``a / b``, null when ``b`` is zero or null."""
    return F.try_divide(a, b)


def col_or(c: Column | str, default) -> Column:
    """``c`` with nulls replaced by ``default``."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(default))


def or_default(c: Column | str, default) -> Column:
    """Python's ``x or default``: nulls and zeros both become ``default``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | (c == 0), F.lit(default)).otherwise(c)


def utc_ts(value: str | _dt.date | _dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC date or date-time, independent of the session zone."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%dT%H:%M:%S")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + "T00:00:00"
    else:
        text = value if "T" in value else value + "T00:00:00"
    return F.lit(text + "Z").cast("timestamp")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant (TIMESTAMP), whatever the session zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def md5_prefix_int(text: Column, digits: int = 7) -> Column:
    """The first ``digits`` hex digits of ``md5(text)`` as an integer."""
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("long")


def require_columns(df: DataFrame, names: Sequence[str], what: str = "input") -> None:
    """Fail while building the plan when a required column is absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; has {df.columns}")


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order``.

    Planned as a window with a ``row_number() = 1`` filter, which Spark runs
    as a per-group limit (``WindowGroupLimit``) before the final sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _sorted_once(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` sorted and tagged with partition and row ids, written to the checkpoint folder.

    Rows and per-partition totals must come from the same copy: planned twice,
    the sort may cut its partitions elsewhere.
    """
    checkpoint_dir(df.sparkSession)
    return df.orderBy(*order).withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}).checkpoint()


def global_index(df: DataFrame, order: Sequence[Column | str], name: str = "index", start: int = 1) -> DataFrame:
    """Number all rows ``start, start + 1, ...`` in ``order`` without one-task windows.

    ``order`` must be a total order. The rows are range-partitioned by the sort;
    each partition's rows get their position inside the partition from
    ``monotonically_increasing_id`` (whose upper bits are the partition index),
    and a per-partition count - one row per partition, so its size is bounded
    by the partition count - gives each partition its offset.
    """
    tagged = _sorted_once(df, order)
    tagged = tagged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_off")
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("long")
    )
    return out.drop("_pid", "_mid", "_pos", "_off")


def running_total(df: DataFrame, order: Sequence[Column | str], value: str, name: str = "running") -> DataFrame:
    """Cumulative sum of ``value`` over all rows in ``order`` (a total order), without one-task windows.

    Same scheme as ``global_index``: range-partitioned sort, a running sum
    inside each partition (one task per partition), and the totals of the
    earlier partitions - one row per partition - added as an offset.
    """
    tagged = _sorted_once(df, order)
    inner = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    tagged = tagged.withColumn("_rt_cum", F.sum(value).over(inner))
    totals = tagged.groupBy("_pid").agg(F.sum(value).alias("_rt_t"))
    offsets = totals.withColumn(
        "_rt_off",
        F.coalesce(F.sum("_rt_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_rt_off")
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_rt_off") + F.col("_rt_cum"))
    return out.drop("_pid", "_mid", "_rt_cum", "_rt_off")
