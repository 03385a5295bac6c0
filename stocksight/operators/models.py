"""Learned forecasts and their explanations, trained and applied with Spark.

* ``boosted``: one MLlib gradient-boosted tree regressor over calendar, lag,
  rolling, EMA and covariate features of every store x product series, with
  early stopping on the last fifth of the training dates.
* ``tree_contributions``: exact additive attribution of each boosted
  prediction (path attribution over every tree, Saabas 2014): the model's
  node tables are read back from its saved Parquet files with Spark; the node
  arrays are a model of bounded size (trees x 2^(depth+1) nodes) and are
  shipped to ``mapInPandas``, which walks all rows of a batch through a tree
  level by level with NumPy.
* ``local_surrogate``: per explained row, a weighted linear fit on hashed
  perturbations scored by the boosted model (Ribeiro et al. 2016), 500 for
  each explained row, fitted in the task that makes them.
* ``sequence_forecast``: a ridge autoregression on min-max scaled 14-row
  windows, trained with MLlib across all series and rolled forward with a
  SQL ``aggregate`` over the horizon.
* ``quantile_forecast``: linear quantile regression over all demand series with
  lags of at least 7 days, so every step of the coming week is a direct
  forecast; the last weeks of the history set how wide the band is.
"""

from __future__ import annotations

import datetime as dt
import functools
import math
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocksight.operators import features as feat
from stocksight.session import checkpoint_dir

CALENDAR_FEATURES = (
    "weekday", "month", "quarter", "day_of_month", "week_of_year", "is_weekend", "is_month_start",
    "is_month_end", "is_quarter_end", "dow_sin", "dow_cos", "month_sin", "month_cos",
)
COVARIATE_FEATURES = ("promo", "holiday", "weather_index", "competitor_price", "promo_x_dom", "weather_x_holiday")
MISSING = -1.0


def boosted_feature_names() -> list[str]:
    lags = [f"lag_{k}" for k in feat.LAGS]
    rolls = [f"roll_{s}_{n}" for n in feat.ROLL_WINDOWS for s in ("mean", "std", "min", "max")]
    emas = ["ema_01", "ema_03", "ema_05"]
    return [*CALENDAR_FEATURES, *lags, *rolls, *emas, *COVARIATE_FEATURES, "store_idx", "product_idx"]


def boosted_frame(panel: DataFrame) -> DataFrame:
    """Every panel row with its features; features missing at a series' start are a sentinel value.

    Each step keeps the columns of those before it, so the panel is dealt out by series
    and no wide tables are joined.
    """
    keys = list(feat.SERIES)
    numeric = [c for c in boosted_feature_names() if c not in ("store_idx", "product_idx")]
    j = feat.ema_features(panel, keep=["units_sold", "holiday_promotion", "competitor_pricing"])

    def added(df: DataFrame) -> list[str]:
        return [c for c in df.columns if c in numeric]

    j = feat.lag_features(j, drop_without=0, keep=[*added(j), "holiday_promotion", "competitor_pricing"])
    j = feat.rolling_features(j, keep=[*added(j), "units_sold", "holiday_promotion", "competitor_pricing"])
    j = feat.covariate_features(j, keep=[*added(j), "units_sold"])
    j = feat.calendar_features(j, keep=[*added(j), "units_sold"])
    return j.select(
        *keys, "date", F.col("units_sold").alias("actual"), *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in numeric]
    )


#: Bins of each feature. Tables of a tree's candidate splits have this width, whatever the number of stores and products.
BINS = 32


def category_stages(rows: DataFrame, column: str, name: str) -> tuple[list, list[str]]:
    """Pipeline stages that turn ``column`` into categorical features, and the names of these.

    Up to ``BINS - 2`` values are one feature, ``name``. More are numbered by their mean
    label, and the digits of that number are a feature each, so trees can still tell any
    two values apart, and the first digit groups those with like demand.
    """
    base = BINS - 2
    if rows.select(column).distinct().count() <= base:
        return [StringIndexer(inputCol=column, outputCol=name, handleInvalid="keep", stringOrderType="alphabetAsc")], [name]
    means = rows.filter(F.col(column).isNotNull()).groupBy(column).agg(F.avg("label").alias("_mean"))
    labels = [r[0] for r in means.orderBy("_mean", column).select(column).collect()]
    places = range(next(n for n in range(2, 99) if base**n > len(labels)) - 1, -1, -1)
    names = [f"{name}_{k}" for k in places]
    digits = ", ".join(f"string(floor({name} / {base**k}) % {base}) AS {n}_text" for k, n in zip(places, names))
    return [
        StringIndexerModel.from_labels(labels, inputCol=column, outputCol=name, handleInvalid="keep"),
        SQLTransformer(statement=f"SELECT *, {digits} FROM __THIS__"),
        StringIndexer(inputCols=[f"{n}_text" for n in names], outputCols=names, handleInvalid="keep", stringOrderType="alphabetAsc"),
    ], names


def model_columns(model: PipelineModel) -> list[str]:
    """The feature of each place in the model's vectors; the digits of a category belong to one feature."""
    categories = ("store_idx", "product_idx")
    return [next((n for n in categories if c.startswith(n)), c) for c in model.stages[-2].getInputCols()]


def train_boosted(
    frame: DataFrame,
    train_end: dt.date,
    max_iter: int = 1000,
    depth: int = 8,
    step: float = 0.05,
    validation_share: float = 0.2,
    seed: int = 42,
) -> PipelineModel:
    """Fit the indexers and the regressor on rows up to ``train_end``; the last dates are the early-stopping set.

    Training passes over its rows again and again, so their features are written once.
    """
    spark = frame.sparkSession
    train = frame.filter((F.col("date") <= F.lit(train_end)) & F.col("actual").isNotNull())
    path = f"{checkpoint_dir(spark).rstrip('/')}/boosted-rows-{uuid.uuid4().hex[:12]}"
    train.withColumn("label", F.col("actual").cast("double")).write.parquet(path)
    train = spark.read.parquet(path)
    dates = train.select("date").distinct()
    cut = dates.agg(F.percentile(F.unix_date("date").cast("double"), 1 - validation_share).alias("_cut"))
    train = train.crossJoin(F.broadcast(cut)).withColumn("is_val", F.unix_date("date") > F.col("_cut")).drop("_cut")
    # Each partition sends its own table of candidate splits for every level of every tree.
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(train.count() / 2_000_000))
    stores, store_names = category_stages(train, "store_id", "store_idx")
    products, product_names = category_stages(train, "product_id", "product_idx")
    stages = [
        *stores,
        *products,
        VectorAssembler(inputCols=[*boosted_feature_names()[:-2], *store_names, *product_names], outputCol="features"),
        GBTRegressor(
            featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=depth, stepSize=step, lossType="squared",
            validationIndicatorCol="is_val", maxBins=BINS, seed=seed,
        ),
    ]
    return Pipeline(stages=stages).fit(train.coalesce(parts))


def boosted_predictions(model: PipelineModel, frame: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    rows = frame.filter(F.col("date").between(F.lit(start), F.lit(end)))
    out = model.transform(rows)
    return out.select("store_id", "product_id", "date", "actual", F.greatest(F.lit(0.0), F.col("prediction")).alias("prediction"))


def model_importance(model: PipelineModel, spark: SparkSession, k: int = 20) -> DataFrame:
    """The regressor's normalised feature importances, ranked (ties by name)."""
    gbt = model.stages[-1]
    imp = gbt.featureImportances.toArray().tolist()
    sums = dict.fromkeys(boosted_feature_names(), 0.0)
    for name, v in zip(model_columns(model), imp):
        sums[name] += float(v)
    df = spark.createDataFrame(list(sums.items()), "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select("rank", "feature", "importance")


def _load_trees(spark: SparkSession, gbt: GBTRegressionModel, path: str):
    gbt.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold", "nodeData.split.numCategories",
    )
    by_tree: dict[int, list] = {}
    for row in nodes.collect():
        by_tree.setdefault(row["treeID"], []).append(row)
    trees = []
    for tid in sorted(by_tree):
        rows = sorted(by_tree[tid], key=lambda r: r["id"])
        size = rows[-1]["id"] + 1
        pred = np.zeros(size)
        left = -np.ones(size, dtype=int)
        right = -np.ones(size, dtype=int)
        feature = -np.ones(size, dtype=int)
        thr = np.zeros(size)
        cats: dict[int, np.ndarray] = {}
        for r in rows:
            i = r["id"]
            pred[i] = r["prediction"]
            left[i] = r["leftChild"]
            right[i] = r["rightChild"]
            if r["leftChild"] >= 0:
                feature[i] = r["featureIndex"]
                vals = r["leftCategoriesOrThreshold"] or []
                if r["numCategories"] is not None and r["numCategories"] >= 0:
                    cats[i] = np.array(vals)
                else:
                    thr[i] = vals[0]
        trees.append((pred, left, right, feature, thr, cats))
    return trees


def tree_contributions(
    spark: SparkSession, model: PipelineModel, rows: DataFrame, model_path: str, keys: Sequence[str] = ("store_id", "product_id", "date")
) -> DataFrame:
    """Long table of (row keys, feature, value, contribution, base_value): base + contributions = raw prediction."""
    gbt = model.stages[-1]
    weights = np.array(gbt.treeWeights)
    trees = _load_trees(spark, gbt, model_path)
    names = boosted_feature_names()
    base_value = float(sum(w * t[0][0] for w, t in zip(weights, trees)))
    scored = model.transform(rows)
    arr = scored.select(
        *keys, F.col("prediction").alias("raw_prediction"), vector_to_array("features").alias("x"), F.array(*names).alias("values")
    )
    nf = len(names)
    columns = model_columns(model)
    of_feature = np.array([[c == n for n in names] for c in columns], float)

    def attribute(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy()).reshape(-1, len(columns))
            contrib = np.zeros_like(x)
            idx = np.arange(len(x))
            for w, (pred, left, right, feature, thr, cats) in zip(weights, trees):
                cur = np.zeros(len(x), dtype=int)
                while True:
                    inner = left[cur] >= 0
                    if not inner.any():
                        break
                    f = np.where(inner, feature[cur], 0)
                    xv = x[idx, f]
                    go_left = xv <= thr[cur]
                    for node, cs in cats.items():
                        at = inner & (cur == node)
                        if at.any():
                            go_left[at] = np.isin(xv[at], cs)
                    nxt = np.where(go_left, left[cur], right[cur])
                    nxt = np.where(inner, nxt, cur)
                    delta = w * (pred[nxt] - pred[cur])
                    np.add.at(contrib, (idx[inner], f[inner]), delta[inner])
                    cur = nxt
            n = len(x)
            out = pdf[list(keys)].loc[pdf.index.repeat(nf)].reset_index(drop=True)
            out["feature"] = np.tile(names, n)
            out["value"] = np.concatenate(pdf["values"].to_numpy())
            out["contribution"] = (contrib @ of_feature).reshape(-1)
            out["base_value"] = base_value
            out["raw_prediction"] = np.repeat(pdf["raw_prediction"].to_numpy(), nf)
            yield out

    schema = "store_id string, product_id string, date date, feature string, value double, contribution double, base_value double, raw_prediction double"
    return arr.mapInPandas(attribute, schema)


def top_contributions(contribs: DataFrame, k: int = 15, keys: Sequence[str] = ("store_id", "product_id", "date")) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.desc(F.abs("contribution")), F.asc("feature"))
    top = contribs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    direction = F.when(F.col("contribution") > 0, "positive").when(F.col("contribution") < 0, "negative").otherwise("neutral")
    return top.select(*keys, "feature", "value", "contribution", "base_value", direction.alias("direction"))


def global_importance(contribs: DataFrame) -> DataFrame:
    agg = contribs.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs"))
    w = Window.orderBy(F.desc("mean_abs"), F.asc("feature"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


def contribution_waterfall(contribs: DataFrame, top_n: int = 10) -> DataFrame:
    """Steps from the base value through the ``top_n`` largest contributions of one row, then the remainder."""
    w = Window.orderBy(F.desc(F.abs("contribution")), F.asc("feature"))
    ranked = contribs.withColumn("_r", F.row_number().over(w))
    top = ranked.filter(F.col("_r") <= top_n).select(F.col("_r").cast("int").alias("step"), "feature", "contribution", "base_value")
    rest = ranked.filter(F.col("_r") > top_n).agg(F.sum("contribution").alias("contribution"), F.first("base_value").alias("base_value"))
    rest = rest.filter(F.col("contribution").isNotNull()).select(
        F.lit(top_n + 1).alias("step"), F.lit("other").alias("feature"), "contribution", "base_value"
    )
    steps = top.unionByName(rest)
    run = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("end", F.col("base_value") + F.sum("contribution").over(run))
    return steps.select("step", "feature", "contribution", (F.col("end") - F.col("contribution")).alias("start"), "end").orderBy("step")


def top_drivers(contribs: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Per product: the strongest positive and negative driver among impacts beyond +-``threshold`` (ties by name)."""
    impact = contribs.groupBy("product_id", "feature").agg(F.sum("contribution").alias("impact"))
    products = impact.select("product_id").distinct()
    pos = impact.filter(F.col("impact") > threshold)
    pos = pos.withColumn("_r", F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("impact"), F.asc("feature"))))
    pos = pos.filter("_r = 1").select("product_id", F.col("feature").alias("top_positive"), F.col("impact").alias("top_positive_impact"))
    neg = impact.filter(F.col("impact") < -threshold)
    neg = neg.withColumn("_r", F.row_number().over(Window.partitionBy("product_id").orderBy(F.asc("impact"), F.asc("feature"))))
    neg = neg.filter("_r = 1").select("product_id", F.col("feature").alias("top_negative"), F.col("impact").alias("top_negative_impact"))
    return products.join(pos, "product_id", "left").join(neg, "product_id", "left").orderBy("product_id")


def local_surrogate(
    model: PipelineModel,
    rows: DataFrame,
    background: DataFrame,
    samples: int = 500,
    k: int = 10,
    seed: int = 7,
    keys: Sequence[str] = ("store_id", "product_id", "date"),
) -> DataFrame:
    """Per explained row: intercept, weighted R^2 and the ``k`` strongest quartile conditions of a local linear fit.

    A condition names the background quartile the row's value falls in, for
    example ``12 < lag_7 <= 20``; its weight is the fitted effect of staying
    in that quartile.

    Each explained row gets ``samples`` perturbed copies; every feature of a
    copy keeps the row's value or takes the median of a quartile of the
    background (chosen by a hash of row, copy and feature). The copies are
    scored by the boosted model and fitted in the task that made them, so
    they never move between tasks.
    """
    names = [c for c in boosted_feature_names() if c not in ("store_idx", "product_idx")]
    nf = len(names)
    shares = [0.125, 0.375, 0.625, 0.875, 0.25, 0.5, 0.75]
    cuts = background.agg(*[F.percentile_approx(c, shares, 1000).alias(c) for c in names])

    def conditions(c: str) -> Column:
        e = [F.col(c)[k] for k in (4, 5, 6)]
        return F.array(
            F.format_string("%s <= %.4g", F.lit(c), e[0]),
            F.format_string("%.4g < %s <= %.4g", e[0], F.lit(c), e[1]),
            F.format_string("%.4g < %s <= %.4g", e[1], F.lit(c), e[2]),
            F.format_string("%s > %.4g", F.lit(c), e[2]),
        )

    found = cuts.select(*names, F.array(*map(conditions, names)).alias("_texts")).first()
    texts = found["_texts"]

    def quartile(v: Column, c: str) -> Column:
        e = found[c][4:]
        return F.when(v <= e[0], 0).when(v <= e[1], 1).when(v <= e[2], 2).otherwise(3)

    copy = F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("_s")
    tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
    rid = F.concat_ws("|", *[F.col(c).cast("string") for c in keys])
    copies = rows.repartition(tasks, *keys).select(*keys, rid.alias("_rid"), *names, copy)
    values, same = [], []
    for j, c in enumerate(names):
        h = F.abs(F.xxhash64("_rid", "_s", F.lit(j), F.lit(seed)))
        kept = (h % 2 == 0) | (F.col("_s") == 0)
        pick = ((h / 2).cast("long") % 4 + 1).cast("int")
        medians = found[c][:4]
        values.append(F.when(kept, F.col(c)).otherwise(F.element_at(F.array(*map(F.lit, medians)), pick)).alias(c))
        of_median = F.element_at(F.array(*(quartile(F.lit(m), c) for m in medians)), pick)
        same.append(F.shiftleft((kept | (of_median == quartile(F.col(c), c))).cast("long"), j))
    # One bit for each feature whose value is in the row's own quartile; the first copy, the row itself, also brings the quartiles.
    quartiles = F.when(F.col("_s") == 0, F.array(*(quartile(F.col(c), c) for c in names)))
    perturbed = copies.select(*keys, *values, functools.reduce(Column.bitwiseOR, same).alias("_same"), quartiles.alias("_quartiles"))
    scored = model.transform(perturbed).select(*keys, "prediction", "_same", "_quartiles")
    width = 0.75 * np.sqrt(nf)

    def fit(copies: pa.Table) -> pa.RecordBatch:
        n = len(copies) // samples
        y = copies["prediction"].to_numpy().reshape(n, samples)
        z = (copies["_same"].to_numpy()[:, None] >> np.arange(nf) & 1).astype(float).reshape(n, samples, nf)
        w = np.exp(-(nf - z.sum(axis=2)) / width**2)
        varying = z.min(axis=1) != z.max(axis=1)
        x = np.concatenate([np.ones((n, samples, 1)), z * varying[:, None]], axis=2)
        weighted = (x * w[:, :, None]).transpose(0, 2, 1)
        coef = np.linalg.solve(weighted @ x + 1e-3 * np.eye(nf + 1), weighted @ y[:, :, None])
        left = (w * (y - (x @ coef)[:, :, 0]) ** 2).sum(axis=1)
        mean = (w * y).sum(axis=1) / w.sum(axis=1)
        total = (w * (y - mean[:, None]) ** 2).sum(axis=1)
        score = np.where(total > 0, 1 - left / np.where(total > 0, total, 1), 0.0)
        effect = np.where(varying, coef[:, 1:, 0], 0.0)
        top = [[i for i in order if varying[r, i]] for r, order in enumerate(np.argsort(-np.abs(effect), axis=1, kind="stable")[:, :k])]
        firsts = copies.take(np.arange(n) * samples)
        own = firsts["_quartiles"].to_pylist()
        out = {c: firsts[c].combine_chunks() for c in keys} | {"intercept": coef[:, 0, 0], "score": score}
        out["conditions"] = pa.array([[texts[i][own[r][i]] for i in t] for r, t in enumerate(top)], pa.list_(pa.string()))
        out["weights"] = pa.array([effect[r, t].tolist() for r, t in enumerate(top)], pa.list_(pa.float64()))
        return pa.RecordBatch.from_pydict(out)

    def fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:  # the copies of a row follow one another, but may go on in the next batch
            table = pa.Table.from_batches([*waiting, batch])
            whole = len(table) // samples * samples
            if whole:
                yield fit(table.slice(0, whole))
            waiting = table.slice(whole).to_batches()

    schema = "store_id string, product_id string, date date, intercept double, score double, conditions array<string>, weights array<double>"
    return scored.mapInArrow(fits, schema)


# ---------------------------------------------------------------- sequence and quantile models


def sequence_forecast(panel: DataFrame, lookback: int = 14, horizon: int = 7, reg: float = 0.1) -> DataFrame:
    """Ridge autoregression on scaled windows, rolled ``horizon`` steps past each series' last date."""
    keys = list(feat.SERIES)
    scaled = feat.minmax_scale(panel)
    split = feat.chronological_split(panel)
    s = scaled.join(split, [*keys, "date"]).withColumn(
        "x", F.coalesce(F.col("scaled"), F.lit(0.0))
    )
    w = feat.series_window(keys)
    s = s.withColumn("hist", F.collect_list("x").over(w.rowsBetween(-lookback, -1)))
    train = s.filter((F.size("hist") == lookback) & (F.col("split") == "train") & F.col("scaled").isNotNull())
    lag_cols = [F.col("hist")[i].alias(f"h{i}") for i in range(lookback)]
    tr = train.select(*lag_cols, F.col("x").alias("label"))
    va = VectorAssembler(inputCols=[f"h{i}" for i in range(lookback)], outputCol="features")
    lr = LinearRegression(regParam=reg, elasticNetParam=0.0).fit(va.transform(tr))
    coef = [float(c) for c in lr.coefficients.toArray()]
    icpt = float(lr.intercept)
    tail = s.select(*keys, "date", "x").withColumn(
        "window", F.collect_list("x").over(w.rowsBetween(-(lookback - 1), 0))
    ).withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("date")))).filter("_rn = 1")
    tail = tail.join(scaled.select(*keys, "fit_min", "fit_max").distinct(), keys)
    known = panel.filter(F.col("units_sold").isNotNull()).groupBy(*keys).agg(F.max_by(F.col("units_sold").cast("double"), "date").alias("last_value"))
    tail = tail.join(known, keys, "left")
    coef_arr = F.array(*[F.lit(c) for c in coef])

    def step(acc, _):
        win = F.slice(acc, -lookback, lookback)
        nxt = F.lit(icpt) + F.aggregate(F.zip_with(win, coef_arr, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        return F.concat(acc, F.array(nxt))

    rolled = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), F.col("window"), step)
    tail = tail.withColumn("_path", F.slice(rolled, -horizon, horizon))
    ex = tail.select(*keys, "date", "fit_min", "fit_max", "last_value", "window", F.posexplode("_path").alias("i", "z"))
    rng = F.col("fit_max") - F.col("fit_min")
    # Without a full window, or a range to scale by, the last value is repeated.
    value = F.when((rng > 0) & (F.size("window") == lookback), F.col("fit_min") + F.col("z") * rng).otherwise(F.col("last_value"))
    pred = F.greatest(F.lit(0.0), F.coalesce(value, F.lit(0.0)))
    out = ex.select(
        *keys, F.date_add("date", (F.col("i") + 1).cast("int")).alias("date"), (F.col("i") + 1).cast("int").alias("step"), pred.alias("prediction")
    )
    return out.withColumns({"lower": F.lit(0.85) * F.col("prediction"), "upper": F.lit(1.15) * F.col("prediction")})


def sequence_test_errors(panel: DataFrame, lookback: int = 14, reg: float = 0.1) -> DataFrame:
    """One-step MAE of the autoregression and of repeating the last value on the test windows (unscaled units)."""
    keys = list(feat.SERIES)
    scaled = feat.minmax_scale(panel)
    split = feat.chronological_split(panel)
    s = scaled.join(split, [*keys, "date"]).withColumn("x", F.coalesce(F.col("scaled"), F.lit(0.0)))
    w = feat.series_window(keys)
    s = s.withColumn("hist", F.collect_list("x").over(w.rowsBetween(-lookback, -1))).filter(F.size("hist") == lookback)
    cols = [F.col("hist")[i].alias(f"h{i}") for i in range(lookback)]
    va = VectorAssembler(inputCols=[f"h{i}" for i in range(lookback)], outputCol="features")
    train = s.filter((F.col("split") == "train") & F.col("scaled").isNotNull())
    lr = LinearRegression(regParam=reg).fit(va.transform(train.select(*cols, F.col("x").alias("label"))))
    test = s.filter((F.col("split") == "test") & F.col("scaled").isNotNull()).select(*keys, "units_sold", "fit_min", "fit_max", *cols)
    pred = lr.transform(va.transform(test))
    rng = F.col("fit_max") - F.col("fit_min")

    def unscale(z):
        return F.greatest(F.lit(0.0), F.col("fit_min") + z * rng)

    return pred.agg(
        F.avg(F.abs(unscale(F.col("prediction")) - F.col("units_sold"))).alias("model_mae"),
        F.avg(F.abs(unscale(F.col(f"h{lookback - 1}")) - F.col("units_sold"))).alias("last_value_mae"),
    )


def _demand_frame(demand: DataFrame, keys: Sequence[str], lags: Sequence[int]) -> DataFrame:
    """Daily series on every calendar day (missing days are 0 units) with lags of at least 7 days."""
    span = demand.groupBy(*keys).agg(F.min("order_date_only").alias("_a"), F.max("order_date_only").alias("_b"))
    last = demand.agg(F.max("order_date_only").alias("_end"))
    days = span.crossJoin(F.broadcast(last)).select(
        *keys, F.explode(F.sequence(F.col("_a"), F.date_add("_end", 7))).alias("date")
    )
    y = demand.select(*keys, F.col("order_date_only").alias("date"), F.col("order_item_quantity").cast("double").alias("y"))
    j = days.join(y, [*keys, "date"], "left")
    w = Window.partitionBy(*keys).orderBy("date")
    filled = j.withColumn("y0", F.coalesce("y", F.lit(0.0)))
    cols = {f"l{k}": F.lag("y0", k).over(w) for k in lags}
    cols["m28"] = F.avg("y0").over(w.rowsBetween(-34, -7))
    return filled.withColumns(cols)


def fit_quantiles(rows: DataFrame, quantiles: Sequence[float], rounds: int = 15) -> np.ndarray:
    """Coefficients of linear quantile regressions of ``y`` on the array column ``x``, one row per quantile.

    The pinball loss is minimised by reweighted least squares. Each round takes
    one pass over ``rows`` that adds up the weighted moments, a table whose size
    depends on the number of features only.
    """
    taus = np.array(quantiles)
    width = rows.select(F.size("x")).first()[0]
    scale = np.array(rows.agg(*(F.max(F.abs(F.col("x")[k])) for k in range(width))).first(), float)
    scale[scale == 0] = 1.0
    fitted: np.ndarray | None = None

    def moments(batches):
        total = np.zeros((len(taus), width, width + 1))
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(len(batch), width) / scale
            y = batch.column("y").to_numpy()
            for k, tau in enumerate(taus):
                off = y - x @ fitted[k] if fitted is not None else np.ones(len(y))
                weight = np.where(off >= 0, tau, 1 - tau) / np.maximum(np.abs(off), 1e-3) if fitted is not None else off
                total[k] += (x * weight[:, None]).T @ np.column_stack([x, y])
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    for _ in range(rounds):
        sums = rows.mapInArrow(moments, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
        total = np.zeros(len(taus) * width * (width + 1))
        for place, value in sums:
            total[place] = value
        total = total.reshape(len(taus), width, width + 1)
        ridge = 1e-9 * np.trace(total[:, :, :-1], axis1=1, axis2=2)[:, None, None] * np.eye(width)
        fitted = np.linalg.solve(total[:, :, :-1] + ridge, total[:, :, -1:])[:, :, 0]
    return fitted / scale


def quantile_forecast(
    demand: DataFrame, horizon: int = 7, quantiles: Sequence[float] = (0.1, 0.5, 0.9), min_rows: int = 60, check_days: int = 56
) -> DataFrame:
    """Low, middle and high demand of each series on each of the next ``horizon`` days, should it sell on that day.

    One quantile regression for all series learns from the days with demand, up
    to ``check_days`` before the end. On the days since then, the share of demand
    below each quantile is set right by a shift in proportion to the series' level.
    """
    keys = list(feat.DEMAND_SERIES)
    eligible = feat.eligible_series(demand, min_rows).drop("n_rows")
    lags = (7, 14, 21, 28)
    frame = _demand_frame(eligible, keys, lags)
    level = eligible.groupBy(*keys).agg(F.avg(F.col("order_item_quantity").cast("double")).alias("level"))
    last = eligible.agg(F.max("order_date_only").alias("_end"))
    frame = frame.join(level, keys).crossJoin(F.broadcast(last)).withColumn("step", F.datediff("date", "_end"))
    weekdays = [(F.weekday("date") == k).cast("double") * F.col("level") for k in range(6)]
    season = [f(F.lit(2 * np.pi / 365.25) * F.dayofyear("date")) * F.col("level") for f in (F.sin, F.cos)]
    x = F.array(F.lit(1.0), "level", "m28", *(f"l{k}" for k in lags), *weekdays, *season)
    frame = frame.na.fill(0.0, subset=["m28", *(f"l{k}" for k in lags)]).select(*keys, "date", "step", "level", "y", x.alias("x"))
    checkpoint_dir(demand.sparkSession)
    frame = frame.checkpoint()
    seen = frame.filter((F.col("step") <= 0) & F.col("y").isNotNull())
    early = seen.filter(F.col("step") <= -check_days)
    models = fit_quantiles(early if not early.isEmpty() else seen, quantiles)

    def value(k: int) -> Column:
        return F.aggregate(F.zip_with("x", F.array(*(F.lit(float(c)) for c in models[k])), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)

    checked = seen.filter(F.col("step") > -check_days)
    shifts = checked.agg(*(F.percentile_approx((F.col("y") - value(k)) / F.col("level"), float(q), 10_000) for k, q in enumerate(quantiles))).first()
    values = [F.greatest(F.lit(0.0), value(k) + F.lit(float(shifts[k] or 0.0)) * F.col("level")) for k in range(len(quantiles))]
    out = frame.filter(F.col("step").between(1, horizon)).withColumn("_s", F.array_sort(F.array(*values)))
    return out.select(
        *keys, "date", F.col("step").cast("int").alias("step"),
        F.col("_s")[0].alias("p10"), F.col("_s")[1].alias("p50"), F.col("_s")[2].alias("p90"),
    ).orderBy(*keys, "step")
