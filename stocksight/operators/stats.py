"""Descriptive statistics, correlations, histograms, outliers, drift and table profiles.

All statistics use every row. Exact quantiles come from a sketch that
brackets each order statistic and a second pass over the bracket (falling
back to one distributed sort), never from collecting a group's values into
one task.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksight.functions import div, global_index, r

INVENTORY_MEASURES = (
    "inventory_level",
    "units_sold",
    "units_ordered",
    "demand_forecast",
    "price",
    "discount",
    "competitor_pricing",
    "safety_stock",
    "reorder_point",
)

IMPORTANCE_FEATURES = (
    "price",
    "discount",
    "competitor_pricing",
    "demand_forecast",
    "inventory_level",
    "safety_stock",
    "reorder_point",
    "units_ordered",
)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(cols))


def pearson(x: str, y: str) -> Column:
    """Pearson r from the sample covariance; null when either column is constant (no ANSI error)."""
    return div(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def melt(df: DataFrame, cols: Sequence[str], name: str = "measure", value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Wide to long: one row per (row, column) with the value as double."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(*keep, F.explode(pairs).alias("_kv")).select(*keep, f"_kv.{name}", f"_kv.{value}")


def correlation_matrix(df: DataFrame, cols: Sequence[str] = INVENTORY_MEASURES) -> DataFrame:
    """All ordered pairs of ``cols`` (x = y included) over complete rows, r to 4 decimals.

    One aggregate pass of plain sums (count, sums, sums of products, min and
    max), which stays inside generated code and merges partially before the
    shuffle. Its result is one row of sufficient statistics (a fixed number of
    values, whatever the row count); r for each pair follows from the centred
    sums. A column whose min equals its max is constant and gets a null r,
    decided exactly rather than from a variance rounding leaves above zero.
    """
    rows = complete_rows(df, cols)
    pairs = list(itertools.combinations_with_replacement(cols, 2))
    x = {c: F.col(c).cast("double") for c in cols}
    stats_row = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(x[c]).alias(f"s__{c}") for c in cols],
        *[F.sum(x[a] * x[b]).alias(f"p__{a}__{b}") for a, b in pairs],
        *[(F.min(c) == F.max(c)).alias(f"k__{c}") for c in cols],
    ).first()
    n = stats_row["_n"]

    def centred(a: str, b: str) -> float:
        key = f"p__{a}__{b}" if (a, b) in pairs else f"p__{b}__{a}"
        return stats_row[key] - stats_row[f"s__{a}"] * stats_row[f"s__{b}"] / n

    out = []
    for a, b in itertools.product(cols, cols):
        value = None
        if n and n > 1 and not (stats_row[f"k__{a}"] or stats_row[f"k__{b}"]):
            den = (centred(a, a) * centred(b, b)) ** 0.5
            if den > 0:
                value = max(-1.0, min(1.0, centred(a, b) / den))
        out.append((a, b, value))
    spark = df.sparkSession
    return spark.createDataFrame(out, "x string, y string, r double").select("x", "y", r("r", 4).alias("r"))


def exact_quantiles(
    long: DataFrame, group: str, value: str, probs: Sequence[float], accuracy: int = 10_000, with_stats: bool = False
) -> DataFrame:
    """Linearly interpolated quantiles (position p * (n - 1)) of ``value`` per ``group``, exact.

    Two passes over the data and no sort of it: a mergeable sketch
    (``percentile_approx``, rank error about n / ``accuracy``) brackets each
    needed order statistic; a second pass, one aggregate, counts the values
    below each bracket and the values inside it per distinct value, and the
    order statistic is read off the running count of the few distinct values
    in the bracket. The per-target result (groups x probabilities rows) is
    written once with ``checkpoint()`` and checked: if a bracket missed its
    order statistic, the answer comes from one global sort instead
    (``sorted_quantiles``). ``with_stats`` adds count, mean, sample deviation,
    minimum and maximum per group from the sketch pass.
    """
    from stocksight.session import checkpoint_dir

    vals = long.select(group, value).filter(F.col(value).isNotNull())
    margin = 4.0 / accuracy
    grid = sorted({min(1.0, max(0.0, q)) for p in probs for q in (p - margin, p + margin)})
    pick = {q: i for i, q in enumerate(grid)}
    sketch = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, grid, accuracy).alias("_a"),
        F.avg(value).alias("_mean"),
        F.stddev_samp(value).alias("_std"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    bounds = F.array(
        *[
            F.struct(
                F.lit(float(p)).alias("p"),
                F.col("_a")[pick[min(1.0, max(0.0, p - margin))]].alias("lo"),
                F.col("_a")[pick[min(1.0, max(0.0, p + margin))]].alias("hi"),
            )
            for p in probs
        ]
    )
    targets = sketch.select("*", F.explode(bounds).alias("t")).select("*", "t.p", "t.lo", "t.hi").drop("t", "_a")
    pos = F.col("p") * (F.col("_n") - 1)
    targets = targets.withColumns(
        {"_klo": F.floor(pos).cast("long"), "_khi": F.ceil(pos).cast("long"), "_f": pos - F.floor(pos)}
    )
    v = F.col(value)
    j = vals.join(targets.select(group, "p", "lo", "hi"), group)
    inside_v = F.when((v >= F.col("lo")) & (v <= F.col("hi")), v)
    counted = j.groupBy(group, "p", inside_v.alias("_v")).agg(
        F.count_if(v < F.col("lo")).alias("_below"), F.count(F.lit(1)).alias("_c")
    )
    below = counted.groupBy(group, "p").agg(F.sum("_below").alias("_below"))
    inside = counted.filter(F.col("_v").isNotNull())
    run = Window.partitionBy(group, "p").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cum", F.sum("_c").over(run)).drop("_below")
    t = targets.join(below, [group, "p"])
    cand = inside.join(t.select(group, "p", "_below", "_klo", "_khi"), [group, "p"])
    # The k-th value (0-based) is the first distinct value whose running count passes k.
    total = F.col("_below") + F.col("_cum")
    got = cand.groupBy(group, "p").agg(
        F.min(F.when(total > F.col("_klo"), F.col("_v"))).alias("_vlo"),
        F.min(F.when(total > F.col("_khi"), F.col("_v"))).alias("_vhi"),
        F.max("_cum").alias("_inside"),
    )
    res = t.join(got, [group, "p"], "left")
    ok = (F.col("_below") <= F.col("_klo")) & (F.col("_below") + F.coalesce(F.col("_inside"), F.lit(0)) > F.col("_khi"))
    q = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_f")
    keep = [group, "p", q.alias("q")]
    if with_stats:
        keep += [F.col("_n").alias("count"), F.col("_mean").alias("mean"), F.col("_std").alias("std"),
                 F.col("_min").alias("min"), F.col("_max").alias("max")]
    checkpoint_dir(long.sparkSession)
    res = res.select(*keep, ok.alias("_ok")).checkpoint(eager=True)
    if res.filter(~F.col("_ok")).limit(1).count() > 0:
        exact = sorted_quantiles(long, group, value, probs)
        return res.drop("q", "_ok").join(exact, [group, "p"]) if with_stats else exact
    return res.drop("_ok")


def sorted_quantiles(long: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles from one global sort with per-group offsets (the fallback of ``exact_quantiles``)."""
    vals = long.select(group, value).filter(F.col(value).isNotNull())
    ranked = global_index(vals, [F.col(group), F.col(value)], "_qidx", start=0)
    starts = ranked.groupBy(group).agg(F.min("_qidx").alias("_s"), F.count(F.lit(1)).alias("_n"))
    local = ranked.join(starts.select(group, "_s"), group).select(
        group, value, (F.col("_qidx") - F.col("_s")).alias("_i")
    )
    targets = starts.select(
        group, F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"), "_n"
    ).withColumn("_pos", F.col("p") * (F.col("_n") - 1))
    targets = targets.withColumns(
        {"_lo": F.floor("_pos").cast("long"), "_hi": F.ceil("_pos").cast("long"), "_f": F.col("_pos") - F.floor("_pos")}
    )
    lo = local.withColumnRenamed("_i", "_lo").withColumnRenamed(value, "_vlo")
    hi = local.withColumnRenamed("_i", "_hi").withColumnRenamed(value, "_vhi")
    j = targets.join(lo, [group, "_lo"]).join(hi, [group, "_hi"])
    q = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_f")
    return j.select(group, "p", q.alias("q"))


def summary_stats(df: DataFrame, cols: Sequence[str] = INVENTORY_MEASURES) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per measure over complete rows."""
    rows = complete_rows(df, cols)
    long = melt(rows, cols)
    qs = exact_quantiles(long, "measure", "value", (0.25, 0.5, 0.75), with_stats=True)
    wide = qs.groupBy("measure", "count", "mean", "std", "min", "max").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q"))
    wide = wide.toDF("measure", "count", "mean", "std", "min", "max", "q25", "q50", "q75")
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("measure"))
    return wide.select(
        "measure", "count", r("mean").alias("mean"), r("std").alias("std"), r("min").alias("min"),
        r("q25").alias("q25"), r("q50").alias("q50"), r("q75").alias("q75"), r("max").alias("max"),
    ).orderBy(order)


def histogram(df: DataFrame, column: str = "units_sold", bins: int = 20) -> DataFrame:
    """Equal-width right-closed bins (the first also holds the minimum), empty bins kept, with summary statistics."""
    vals = df.select(F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    med = exact_quantiles(vals.withColumn("_one", F.lit(0)), "_one", "x", (0.5,), with_stats=True).select(
        F.col("q").alias("median"), F.col("min").alias("mn"), F.col("max").alias("mx"), F.col("mean"), F.col("std"), F.col("count").alias("n")
    )
    st = med.withColumn("w", (F.col("mx") - F.col("mn")) / F.lit(float(bins)))
    x, mn, w = F.col("x"), F.col("mn"), F.col("w")
    raw_idx = F.ceil((x - mn) / w)
    idx = F.least(F.lit(bins), F.greatest(F.lit(1), raw_idx))
    # Correct floating-point edge cases so each value lands in (lower, upper].
    fixed = (
        F.when(w == 0, F.lit(1))
        .when((idx > 1) & (x <= mn + (idx - 1) * w), idx - 1)
        .when((idx < bins) & (x > mn + idx * w), idx + 1)
        .otherwise(idx)
    )
    counts = vals.crossJoin(F.broadcast(st.select("mn", "w"))).groupBy(fixed.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    nb = F.when(F.col("w") == 0, F.lit(1)).otherwise(F.lit(bins))
    grid = st.select("*", F.explode(F.sequence(F.lit(1), nb)).alias("bin"))
    j = grid.join(counts, "bin", "left")
    lower = F.col("mn") + (F.col("bin") - 1) * F.col("w")
    upper = F.when(F.col("w") == 0, F.col("mx")).otherwise(F.col("mn") + F.col("bin") * F.col("w"))
    return j.select(
        F.col("bin").cast("int").alias("bin"),
        r(lower).alias("lower"),
        r(upper).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        r("mean").alias("mean"),
        r("median").alias("median"),
        r("std").alias("std"),
        r("mn").alias("min"),
        r("mx").alias("max"),
    ).orderBy("bin")


def zscore_outliers(
    df: DataFrame, column: str = "units_sold", z: float = 3.0, k: int = 20,
    keys: Sequence[str] = ("date", "store_id", "product_id"),
) -> DataFrame:
    """Rows beyond ``z`` population deviations, the ``k`` largest signed scores, with the true outlier count."""
    vals = df.select(*keys, F.col(column).cast("double").alias("value")).filter(F.col("value").isNotNull())
    st = vals.agg(F.avg("value").alias("_m"), F.stddev_pop("value").alias("_s"))
    scored = vals.crossJoin(F.broadcast(st)).withColumn("zscore", div(F.col("value") - F.col("_m"), F.col("_s")))
    out = scored.filter(F.abs("zscore") > z)
    cnt = out.agg(F.count(F.lit(1)).alias("outlier_count"))
    top = out.orderBy(F.desc("zscore"), *keys).limit(k)
    return top.crossJoin(cnt).select(*keys, "value", r("zscore", 3).alias("zscore"), "outlier_count").orderBy(
        F.desc("zscore"), *keys
    )


def correlation_importance(df: DataFrame, target: str = "units_sold", features: Sequence[str] = IMPORTANCE_FEATURES) -> DataFrame:
    rows = complete_rows(df, [target, *features])
    one = rows.agg(*[pearson(f, target).alias(f) for f in features])
    long = one.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("r")) for f in features])).alias("c")
    ).select("c.feature", "c.r")
    total = long.agg(F.sum(F.abs("r")).alias("_t"))
    j = long.crossJoin(total)
    a = F.abs(F.col("r"))
    strength = F.when(a > 0.5, "strong").when(a > 0.3, "moderate").otherwise("weak")
    out = j.select(
        "feature", "r", r(div(a, F.col("_t")), 4).alias("importance"), (F.col("r") > 0).alias("positive"), strength.alias("strength")
    )
    return out.orderBy(F.desc_nulls_last("importance"), "feature")


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: type and null count, with the table's rows, column count and duplicate rows on every row."""
    cols = df.columns
    nulls = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    one = nulls.crossJoin(distinct)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.col(f"_n{i}").alias("null_count"), F.lit(i).alias("_pos"))
            for i, c in enumerate(cols)
        ]
    )
    out = one.select(F.explode(cells).alias("c"), "_rows", "_distinct").select(
        "c.column_name", "c.data_type", "c.null_count",
        F.col("_rows").alias("rows"), F.lit(len(cols)).alias("columns"),
        (F.col("_rows") - F.col("_distinct")).alias("duplicate_rows"), "c._pos",
    )
    return out.orderBy("_pos").drop("_pos")


def population_stability(
    baseline: DataFrame, current: DataFrame, cols: Sequence[str], bins: int = 10, floor: float = 1e-4, threshold: float = 0.2
) -> DataFrame:
    """Population stability index per feature: equal-width bins over the baseline range, shares floored."""
    b = melt(baseline, cols, "feature").withColumn("period", F.lit("b"))
    c = melt(current, cols, "feature").withColumn("period", F.lit("c"))
    long = b.unionByName(c).filter(F.col("value").isNotNull())
    rng = b.filter(F.col("value").isNotNull()).groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    j = long.join(F.broadcast(rng), "feature")
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    idx = F.when(w <= 0, F.lit(1)).otherwise(F.floor((F.col("value") - F.col("lo")) / w) + 1)
    j = j.withColumn("bin", F.least(F.lit(bins), F.greatest(F.lit(1), idx)).cast("int"))
    counts = j.groupBy("feature", "period", "bin").agg(F.count(F.lit(1)).alias("n"))
    totals = j.groupBy("feature", "period").agg(F.count(F.lit(1)).alias("t"), F.avg("value").alias("mean"))
    grid = rng.select("feature", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    share = {}
    for p in ("b", "c"):
        cp = counts.filter(F.col("period") == p).drop("period")
        tp = totals.filter(F.col("period") == p).select("feature", "t")
        share[p] = (
            grid.join(cp, ["feature", "bin"], "left")
            .join(tp, "feature", "left")
            .select("feature", "bin", F.greatest(F.lit(floor), F.coalesce(div(F.col("n").cast("double"), F.col("t")), F.lit(0.0))).alias(p))
        )
    sh = share["b"].join(share["c"], ["feature", "bin"])
    psi = sh.groupBy("feature").agg(F.sum((F.col("c") - F.col("b")) * F.log(F.col("c") / F.col("b"))).alias("psi"))
    means = totals.groupBy("feature").pivot("period", ["b", "c"]).agg(F.first("mean")).toDF("feature", "baseline_mean", "current_mean")
    out = psi.join(means, "feature", "left").withColumn("drifted", F.col("psi") > threshold)
    share_drifted = out.agg((F.count_if("drifted") / F.lit(float(len(cols)))).alias("share_drifted"))
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("feature"))
    return out.crossJoin(share_drifted).select(
        "feature", "psi", "drifted", "baseline_mean", "current_mean", "share_drifted"
    ).orderBy(order)
