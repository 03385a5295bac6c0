"""Forecast features and training sets over daily panels.

A panel is one row per series and date. Row-based features (lags, rolling
statistics, EMAs, splits, windows) use one window specification per series
ordered by date, so they share one exchange; ``keep`` names other columns of
the panel that stay, so that operators can follow one another without a join. A series is one store x product
or one category x region and is bounded by the calendar span (one row per
day), so a per-series window or ``applyInPandas`` group has a proven size
bound however large the table grows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.functions import div, global_index, running_total

SERIES = ("store_id", "product_id")
LAGS = (1, 7, 14, 21, 28, 30, 60, 90)
ROLL_WINDOWS = (7, 14, 30, 60)
EMA_ALPHAS = (0.1, 0.3, 0.5)
MOMENTUM_DAYS = (7, 14, 30, 90)


def inventory_panel(store_inventory: DataFrame) -> DataFrame:
    """Store x product daily panel: exact repeats once, ``date`` as DATE."""
    return store_inventory.dropDuplicates(["date", "product_id", "store_id"]).withColumn(
        "date", F.to_date("date", "yyyy-MM-dd")
    )


def series_window(keys: Sequence[str] = SERIES, order: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def calendar_features(panel: DataFrame, keys: Sequence[str] = SERIES, keep: Sequence[str] = ()) -> DataFrame:
    d = F.col("date")
    wd = F.weekday(d)
    m = F.month(d)
    month_end = (d == F.last_day(d)).cast("int")
    two_pi = 2 * math.pi
    return panel.select(
        *keys,
        "date",
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        wd.alias("weekday"),
        m.alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        (wd >= 5).cast("int").alias("is_weekend"),
        (F.dayofmonth(d) == 1).cast("int").alias("is_month_start"),
        month_end.alias("is_month_end"),
        ((month_end == 1) & (m % 3 == 0)).cast("int").alias("is_quarter_end"),
        F.sin(F.lit(two_pi) * wd / 7).alias("dow_sin"),
        F.cos(F.lit(two_pi) * wd / 7).alias("dow_cos"),
        F.sin(F.lit(two_pi) * m / 12).alias("month_sin"),
        F.cos(F.lit(two_pi) * m / 12).alias("month_cos"),
        *keep,
    )


def lag_features(
    panel: DataFrame, lags: Sequence[int] = LAGS, keys: Sequence[str] = SERIES, drop_without: int = 7, keep: Sequence[str] = ()
) -> DataFrame:
    """Row lags of units sold; rows lacking the ``drop_without`` lag row are dropped after all lags."""
    w = series_window(keys)
    out = panel.select(
        *keys,
        "date",
        "units_sold",
        *[F.lag("units_sold", k).over(w).alias(f"lag_{k}") for k in lags],
        *keep,
        F.row_number().over(w).alias("_rn"),
    )
    return out.filter(F.col("_rn") > drop_without).drop("_rn")


def rolling_features(
    panel: DataFrame, windows: Sequence[int] = ROLL_WINDOWS, keys: Sequence[str] = SERIES, keep: Sequence[str] = ()
) -> DataFrame:
    """Mean, sample deviation (null as 0), min and max of the n rows before the current one."""
    w = series_window(keys)
    cols = []
    for n in windows:
        fr = w.rowsBetween(-n, -1)
        x = F.col("units_sold").cast("double")
        cols += [
            F.avg(x).over(fr).alias(f"roll_mean_{n}"),
            F.coalesce(F.stddev_samp(x).over(fr), F.lit(0.0)).alias(f"roll_std_{n}"),
            F.min(x).over(fr).alias(f"roll_min_{n}"),
            F.max(x).over(fr).alias(f"roll_max_{n}"),
        ]
    return panel.select(*keys, "date", *cols, *keep)


def ema_features(
    panel: DataFrame, alphas: Sequence[float] = EMA_ALPHAS, keys: Sequence[str] = SERIES, keep: Sequence[str] = ()
) -> DataFrame:
    """EMAs of earlier units sold: e_1 = null, e_2 = x_1, e_t = (1 - a) e_(t-1) + a x_(t-1).

    The recursion runs per series in ``applyInArrow``; a series holds one row
    per day of the span, so each group is small.
    """
    names = ["ema_" + f"{a:.1f}".replace(".", "") for a in alphas]
    rest = [*keys, "date", *keep]

    def run(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        prev = series["_units"].to_pandas().ffill().shift(1)
        out = series.select(rest)
        for a, name in zip(alphas, names):
            ema = prev.ewm(alpha=a, adjust=False, ignore_na=True).mean().where(prev.notna())
            out = out.append_column(name, pa.array(ema, pa.float64(), from_pandas=True))
        return out

    rows = panel.select(*rest, F.col("units_sold").cast("double").alias("_units"))
    schema = T.StructType([*(rows.schema[c] for c in rest), *(T.StructField(n, T.DoubleType()) for n in names)])
    return rows.groupBy(*keys).applyInArrow(run, schema).select(*keys, "date", *names, *keep)


def yoy_change(panel: DataFrame, keys: Sequence[str] = SERIES, lag_rows: int = 365) -> DataFrame:
    w = series_window(keys)
    q = F.col("units_sold")
    q365 = F.lag("units_sold", lag_rows).over(w)
    return panel.select(*keys, "date", div((q - q365).cast("double"), q365 + 1).alias("yoy"))


def covariate_features(panel: DataFrame, keys: Sequence[str] = SERIES, keep: Sequence[str] = ()) -> DataFrame:
    promo = F.coalesce(F.col("holiday_promotion"), F.lit(0)).cast("bigint")
    holiday = F.lit(0).cast("bigint")
    weather = F.lit(5.0)
    units = F.col("units_sold")
    return panel.select(
        *keys,
        "date",
        promo.alias("promo"),
        holiday.alias("holiday"),
        weather.alias("weather_index"),
        F.coalesce(F.col("competitor_pricing"), F.lit(100.0)).alias("competitor_price"),
        (promo * F.dayofmonth("date")).cast("bigint").alias("promo_x_dom"),
        (weather * holiday).cast("double").alias("weather_x_holiday"),
        F.when(units.isNotNull(), F.log1p(F.greatest(units, F.lit(0)).cast("double"))).alias("log_target"),
        *keep,
    )


def inverse_log_target(c: Column) -> Column:
    return F.expm1(c)


def demand_momentum(panel: DataFrame, keys: Sequence[str] = SERIES, days: Sequence[int] = MOMENTUM_DAYS) -> DataFrame:
    """Trailing calendar-day means (missing days absent), short-term trend and seasonality ratios."""
    dn = F.unix_date("date")
    w = Window.partitionBy(*keys).orderBy(dn)
    cols = {f"avg_{n}": F.avg("units_sold").over(w.rangeBetween(-(n - 1), 0)) for n in days}
    out = panel.select(*keys, "date", *[v.alias(k) for k, v in cols.items()])
    return out.withColumns(
        {"trend": F.col("avg_7") / (F.col("avg_30") + F.lit(1e-8)), "seasonality": F.col("avg_30") / (F.col("avg_90") + F.lit(1e-8))}
    )


DEMAND_SERIES = ("category_name", "order_region")


def eligible_series(demand: DataFrame, min_rows: int = 60, keys: Sequence[str] = DEMAND_SERIES) -> DataFrame:
    counts = demand.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= min_rows)
    return demand.join(counts, list(keys)).select("order_date_only", *keys, "order_item_quantity", "n_rows")


def time_index(demand: DataFrame, keys: Sequence[str] = DEMAND_SERIES, date: str = "order_date_only") -> DataFrame:
    first = demand.agg(F.min(date).alias("_d0"))
    w = series_window(keys, date)
    out = demand.crossJoin(F.broadcast(first))
    return out.select(
        date, *keys, (F.row_number().over(w) - 1).cast("bigint").alias("row_index"),
        F.datediff(F.col(date), F.col("_d0")).cast("bigint").alias("day_index"),
    )


def label_codes(df: DataFrame, col: str, name: str) -> DataFrame:
    """0-based codes of the distinct non-null values of ``col`` in binary sort order."""
    vals = df.select(col).filter(F.col(col).isNotNull()).distinct()
    return global_index(vals, [F.col(col)], name, start=0).withColumn(name, F.col(name).cast("int"))


def label_encode(demand: DataFrame, cols: Sequence[tuple[str, str]] = (("category_name", "category_code"), ("order_region", "region_code"))) -> DataFrame:
    out = demand
    for c, name in cols:
        out = out.join(label_codes(demand, c, name), c, "left")
    return out.select("order_date_only", *[c for c, _ in cols], *[n for _, n in cols])


def share_floor(n: Column, share: float) -> Column:
    """floor(n * share) in exact decimal arithmetic (0.7 * 730 is 511, not 510.999...)."""
    return F.floor(n.cast("decimal(20,0)") * F.lit(Decimal(str(share))))


def _position(keys: Sequence[str]) -> dict[str, Column]:
    w = series_window(keys)
    return {"_i": F.row_number().over(w) - 1, "_n": F.count(F.lit(1)).over(Window.partitionBy(*keys))}


def minmax_scale(panel: DataFrame, keys: Sequence[str] = SERIES, fit_share: float = 0.7) -> DataFrame:
    """Scale units sold with min and max of the first ``fit_share`` of each series; later rows may leave 0..1."""
    p = panel.select(*keys, "date", "units_sold").withColumns(_position(keys))
    fit = F.col("_i") < share_floor(F.col("_n"), fit_share)
    x = F.col("units_sold")
    whole = Window.partitionBy(*keys)
    p = p.withColumns(
        {"fit_min": F.min(F.when(fit, x)).over(whole).cast("double"), "fit_max": F.max(F.when(fit, x)).over(whole).cast("double")}
    )
    scaled = F.when(F.col("fit_max") != F.col("fit_min"), (x - F.col("fit_min")) / (F.col("fit_max") - F.col("fit_min")))
    return p.select(*keys, "date", "units_sold", "fit_min", "fit_max", scaled.alias("scaled"))


def minmax_inverse(scaled: Column, lo: Column, hi: Column) -> Column:
    return lo + scaled * (hi - lo)


def standard_scale(panel: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    whole = Window.partitionBy(*keys)
    x = F.col("units_sold")
    p = panel.select(*keys, "date", "units_sold").withColumns(
        {"mean": F.avg(x).over(whole), "std": F.stddev_pop(x).over(whole)}
    )
    return p.withColumn("z", (x - F.col("mean")) / (F.col("std") + F.lit(1e-8)))


def standard_inverse(z: Column, mean: Column, std: Column) -> Column:
    return z * (std + F.lit(1e-8)) + mean


def chronological_split(panel: DataFrame, keys: Sequence[str] = SERIES, cuts: tuple[float, float] = (0.70, 0.85)) -> DataFrame:
    p = panel.select(*keys, "date").withColumns(_position(keys))
    i, n = F.col("_i"), F.col("_n")
    split = F.when(i < share_floor(n, cuts[0]), "train").when(i < share_floor(n, cuts[1]), "validation").otherwise("test")
    return p.select(*keys, "date", split.alias("split"))


def holdout_split(demand: DataFrame, horizon: int = 7, date: str = "order_date_only", keys: Sequence[str] = DEMAND_SERIES) -> DataFrame:
    last = demand.agg(F.max(date).alias("_max"))
    j = demand.crossJoin(F.broadcast(last))
    return j.select(date, *keys, (F.col(date) <= F.date_sub(F.col("_max"), horizon)).alias("is_train"))


def sequence_windows(panel: DataFrame, lookback: int = 14, horizon: int = 1, keys: Sequence[str] = SERIES) -> DataFrame:
    """Stride-1 (history, target) windows per series; nulls in units sold count as 0."""
    w = series_window(keys)
    x = F.coalesce(F.col("units_sold"), F.lit(0)).cast("double")
    p = panel.select(*keys, "date", x.alias("x"))
    p = p.select(
        *keys,
        F.col("date").alias("end_date"),
        F.collect_list("x").over(w.rowsBetween(-(lookback - 1), 0)).alias("history"),
        F.collect_list("x").over(w.rowsBetween(1, horizon)).alias("target"),
    )
    return p.filter((F.size("history") == lookback) & (F.size("target") == horizon))


def sales_history(store_inventory: DataFrame, products: DataFrame, as_of: dt.date, days: int = 730) -> DataFrame:
    """Valid daily sales of the ``days`` before ``as_of`` joined to the SKU catalogue."""
    inv = inventory_panel(store_inventory).filter(
        F.col("date").between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of)) & F.col("units_sold").isNotNull()
    )
    prods = products.select(F.col("id").alias("sku_id"), F.col("sku").alias("product_id"), F.col("category").alias("_cat"))
    j = inv.join(prods, "product_id")
    return j.select(
        "sku_id",
        F.col("_cat").alias("category"),
        F.col("store_id").alias("warehouse_id"),
        "date",
        "units_sold",
        (F.col("units_sold") * F.col("price")).alias("revenue"),
        "price",
        F.col("holiday_promotion").alias("promo"),
    )


def abc_xyz(sales: DataFrame, a_share: float = 0.80, b_share: float = 0.95, x_cv: float = 0.5, y_cv: float = 1.0) -> DataFrame:
    """Value class from the cumulative share of revenue, variability class from the daily CV, and the 3x3 counts."""
    value = sales.groupBy("sku_id").agg(F.sum("revenue").alias("value"))
    daily = sales.groupBy("sku_id", "date").agg(F.sum("units_sold").alias("q"))
    cv = daily.groupBy("sku_id").agg(div(F.stddev_pop("q"), F.avg("q")).alias("cv"))
    total = value.agg(F.sum("value").alias("_total"))
    cum = running_total(value, [F.desc("value"), F.asc("sku_id")], "value", "_cum")
    j = cum.crossJoin(F.broadcast(total)).join(cv, "sku_id", "left")
    share = div(F.col("_cum"), F.col("_total"))
    j = j.withColumn("cum_share", share)
    abc = F.when(F.col("cum_share") <= a_share, "A").when(F.col("cum_share") <= b_share, "B").otherwise("C")
    xyz = F.when(F.col("cv") <= x_cv, "X").when(F.col("cv") <= y_cv, "Y").otherwise("Z")
    j = j.withColumns({"abc": abc, "xyz": xyz})
    cells = j.groupBy("abc", "xyz").agg(F.count(F.lit(1)).alias("matrix_count"))
    return j.join(cells, ["abc", "xyz"]).select("sku_id", "value", "cum_share", "abc", "cv", "xyz", "matrix_count")


def recorded_promotions(records: DataFrame) -> DataFrame:
    """Promotions among landed ``records``: sku_id, promo_type, start_date, end_date (the day after the last; null while open-ended), discount_pct."""
    rows = records.filter((F.col("kind") == "promotion") & F.col("sku_id").isNotNull() & F.col("start_date").isNotNull())
    return rows.dropDuplicates(["record_id"]).select(
        "sku_id", F.col("name").alias("promo_type"), "start_date", "end_date", F.col("value").alias("discount_pct")
    )


def recorded_holidays(records: DataFrame) -> DataFrame:
    """Public holidays among landed ``records``: holiday_date, name, country_code."""
    rows = records.filter((F.col("kind") == "holiday") & F.col("start_date").isNotNull()).dropDuplicates(["record_id"])
    return rows.select(F.col("start_date").alias("holiday_date"), "name", "country_code")


def promo_flags(days: DataFrame, promos: DataFrame, holidays: DataFrame, bucket_days: int = 32) -> DataFrame:
    """Per row of ``days`` (sku_id, date): whether a promotion runs, its discount, and whether the day is a holiday anywhere.

    Of promotions that overlap, the largest discount counts; one without a
    recorded discount counts as 0. Both sides are cut into buckets of
    ``bucket_days``, and promotions only meet the days of their SKU and
    bucket, so the days of a SKU with very many rows spread over tasks.
    """
    days = days.select("sku_id", "date").distinct()
    last = days.agg(F.max("date").alias("_last"))
    bucket = F.floor(F.unix_date("date") / bucket_days)
    running = promos.join(F.broadcast(last)).withColumn("_end", F.coalesce(F.least("end_date", F.date_add("_last", 1)), F.date_add("_last", 1)))
    running = running.filter(F.col("start_date") < F.col("_end"))
    first, final = (F.floor(F.unix_date(c) / bucket_days) for c in (F.col("start_date"), F.date_sub("_end", 1)))
    running = running.select(F.col("sku_id").alias("_sku"), "start_date", "_end", F.coalesce("discount_pct", F.lit(0.0)).alias("discount_pct"), F.explode(F.sequence(first, final)).alias("_of"))
    during = (F.col("sku_id") == F.col("_sku")) & (F.col("_bucket") == F.col("_of")) & (F.col("date") >= F.col("start_date")) & (F.col("date") < F.col("_end"))
    found = days.withColumn("_bucket", bucket).join(running, during, "left").groupBy("sku_id", "date").agg(F.max("discount_pct").alias("_discount"))
    free = holidays.select(F.col("holiday_date").alias("date"), F.lit(1).alias("_holiday")).distinct()
    return found.join(free, "date", "left").select(
        "sku_id",
        "date",
        F.col("_discount").isNotNull().cast("int").alias("promo_flag"),
        F.coalesce("_discount", F.lit(0.0)).alias("discount"),
        F.coalesce("_holiday", F.lit(0)).alias("holiday_flag"),
    )


def upcoming_signals(promos: DataFrame, holidays: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Promotions that run within [as_of, as_of + days), open-ended ones included and empty ranges not, and that year's holidays.

    Columns: signal, sku_id, country_code, name, start_date, end_date (exclusive) and discount_pct.
    """
    lo, hi = F.lit(as_of), F.lit(as_of + dt.timedelta(days=days))
    end = F.coalesce("end_date", hi)
    running = promos.filter((F.col("start_date") < hi) & (end > lo) & (F.col("start_date") < end))
    planned = running.select(
        F.lit("promotion").alias("signal"), "sku_id", F.lit(None).cast("string").alias("country_code"), F.col("promo_type").alias("name"),
        "start_date", "end_date", "discount_pct",
    )
    free = holidays.filter(F.year("holiday_date") == as_of.year).select(
        F.lit("holiday").alias("signal"), F.lit(None).cast("string").alias("sku_id"), "country_code", "name",
        F.col("holiday_date").alias("start_date"), F.date_add("holiday_date", 1).alias("end_date"), F.lit(None).cast("double").alias("discount_pct"),
    )
    return planned.unionByName(free)


def _momentum(averages: dict[int, Column]) -> dict[str, Column]:
    return {
        **{f"sales_{n}d_avg": c for n, c in averages.items()},
        "trend_7_30": averages[7] / (averages[30] + F.lit(1e-8)),
        "seasonality_index": averages[30] / (averages[90] + F.lit(1e-8)),
    }


def forecast_training_set(sales: DataFrame, flags: DataFrame, validation_days: int = 90) -> DataFrame:
    """One row per SKU and day of ``sales``: what was known before that day, the day's calendar, and its split.

    Means are over the rows of the days before, so neither the day's own sales nor later ones enter.
    """
    daily = sales.groupBy("sku_id", "date").agg(F.first("category").alias("category"), F.sum("units_sold").alias("units_sold"))
    span = daily.agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    before = Window.partitionBy("sku_id").orderBy(F.unix_date("date"))
    averages = {n: F.avg("units_sold").over(before.rangeBetween(-n, -1)) for n in MOMENTUM_DAYS}
    rows = daily.join(F.broadcast(span)).join(flags, ["sku_id", "date"], "left")
    early = F.datediff("_last", "date") >= validation_days
    return rows.select(
        "sku_id", "date", "category", F.datediff("date", "_first").alias("time_idx"), "units_sold", *(c.alias(k) for k, c in _momentum(averages).items()),
        F.weekday("date").alias("day_of_week"), F.weekofyear("date").alias("week_of_year"),
        F.coalesce("holiday_flag", F.lit(0)).alias("is_holiday"), F.coalesce("promo_flag", F.lit(0)).alias("promo_flag"),
        F.coalesce("discount", F.lit(0.0)).alias("promo_discount_pct"), F.when(early, "training").otherwise("validation").alias("split"),
    )


def forecast_feature_run(
    sales: DataFrame, flags: DataFrame, supplier_features: DataFrame, primary: DataFrame, positions: DataFrame, panel: DataFrame, as_of: dt.date
) -> DataFrame:
    """Features of each SKU in ``sales`` as of a run: recent sales, the day's calendar, its supplier and its stock.

    ``flags`` are the promotion flags of the day, ``primary`` gives each SKU's supplier, ``panel`` its daily
    inventory by ``sku_id``. Nothing recorded on or after ``as_of`` enters.
    """
    day = F.lit(as_of)
    daily = sales.groupBy("sku_id", "date").agg(F.sum("units_sold").alias("_sold"))
    recent = {n: (F.col("date") >= F.date_sub(day, n)) & (F.col("date") < day) for n in MOMENTUM_DAYS}
    means = daily.groupBy("sku_id").agg(*(F.avg(F.when(recent[n], F.col("_sold"))).alias(f"_{n}") for n in MOMENTUM_DAYS))
    stock = positions.groupBy("sku_id").agg(F.sum("quantity_on_hand").alias("_stock"))
    month = panel.filter(recent[30]).groupBy("sku_id").agg(
        F.try_divide(F.sum("units_sold").cast("double"), F.avg("inventory_level")).alias("turnover_rate"),
        F.avg((F.col("inventory_level") == 0).cast("double")).alias("stockout_frequency"),
    )
    rows = means.join(flags, "sku_id", "left").join(primary.join(supplier_features, "supplier_id"), "sku_id", "left").join(stock, "sku_id", "left").join(month, "sku_id", "left")
    return rows.select(
        "sku_id", F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz").alias("event_timestamp"),
        *(c.alias(k) for k, c in _momentum({n: F.col(f"_{n}") for n in MOMENTUM_DAYS}).items()),
        F.weekday(day).alias("day_of_week"), F.weekofyear(day).alias("week_of_year"), (F.weekday(day) >= 5).cast("int").alias("is_weekend"),
        F.coalesce("holiday_flag", F.lit(0)).alias("is_holiday"), F.coalesce("promo_flag", F.lit(0)).alias("promo_flag"),
        F.coalesce("discount", F.lit(0.0)).alias("promo_discount_pct"), "risk_score", "otif_rate", F.col("lead_time_avg"),
        F.try_divide("_stock", "_30").alias("days_of_supply"), "turnover_rate", "stockout_frequency",
    )


def point_in_time_join(
    events: DataFrame, signals: DataFrame, keys: Sequence[str], ts: str = "event_time", bucket_seconds: int = 86_400
) -> DataFrame:
    """As-of join: each event gets the latest signal of its keys at or before its time (ties: larger signal id).

    Events and signals are unioned and cut into time buckets per key. Inside a
    (key, bucket) the last signal seen is carried forward in time order
    (signals before events at equal times). An event with no earlier signal in
    its bucket takes the last signal of the key's earlier buckets, found by a
    window over one summary row per (key, bucket), so no window holds more
    than one bucket of one key however hot the key is, and no event is paired
    with all earlier signals.
    """
    sig_type = "struct<signal_value:double,signal_time:timestamp,_sid:string>"
    bucket = F.floor(F.unix_seconds("_t") / F.lit(bucket_seconds))
    ev = events.filter(F.col(ts).isNotNull()).select(
        *keys, F.col(ts).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_sid"),
        F.col("event_id"), F.col("quantity"), F.lit(None).cast(sig_type).alias("_sig"),
    )
    sg = signals.filter(F.col(ts).isNotNull()).select(
        *keys, F.col(ts).alias("_t"), F.lit(0).alias("_kind"), F.col("signal_id").alias("_sid"),
        F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("double").alias("quantity"),
        F.struct(F.col("value").alias("signal_value"), F.col(ts).alias("signal_time"), F.col("signal_id").alias("_sid")).alias("_sig"),
    )
    u = ev.unionByName(sg).withColumn("_b", bucket)
    inside = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind", F.col("_sid").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    evs = u.withColumn("_in", F.last("_sig", ignorenulls=True).over(inside)).filter(F.col("_kind") == 1)
    per_bucket = sg.withColumn("_b", bucket).groupBy(*keys, "_b").agg(
        F.max_by("_sig", F.struct("_t", "_sid")).alias("_bl"), F.lit(0).alias("_isev")
    )
    marks = evs.select(*keys, "_b").distinct().select(
        *keys, "_b", F.lit(None).cast(sig_type).alias("_bl"), F.lit(1).alias("_isev")
    )
    # At equal buckets the event mark sorts first, so the frame ending one row before it sees earlier buckets only.
    prior_w = Window.partitionBy(*keys).orderBy(F.col("_b"), F.col("_isev").desc()).rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        marks.unionByName(per_bucket)
        .withColumn("_prior", F.last("_bl", ignorenulls=True).over(prior_w))
        .filter(F.col("_isev") == 1)
        .select(*keys, "_b", "_prior")
    )
    out = evs.join(prior, [*keys, "_b"], "left").withColumn("_last", F.coalesce(F.col("_in"), F.col("_prior")))
    res = out.select(
        "event_id", *keys, F.col("_t").alias("event_time"), "quantity",
        F.col("_last.signal_value").alias("signal_value"), F.col("_last.signal_time").alias("signal_time"),
    )
    no_time = events.filter(F.col(ts).isNull()).select(
        "event_id", *keys, F.col(ts).alias("event_time"), "quantity",
        F.lit(None).cast("double").alias("signal_value"), F.lit(None).cast("timestamp").alias("signal_time"),
    )
    return res.unionByName(no_time)
