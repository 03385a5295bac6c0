"""Event-time operators over the decoded log: rates, demand sensing, alert counters, fan-out and publishing.

Each operator takes a DataFrame and works on a static frame; the windowed
ones also run on a stream after ``withWatermark`` (see ``event_rates_stream``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksight.functions import div
from stocksight.streaming import decode

WINDOW = "5 minutes"
SLIDE = "1 minute"
#: Channels of the live-update hub.
CHANNELS = ("agent_activity", "alerts", "kpi_updates", "decisions", "inventory", "forecasting", "risk", "all")


def _ntz_to_utc(c: Column) -> Column:
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c.cast("timestamp_ntz"))
    return F.timestamp_micros(micros)


def event_rates(raw: DataFrame, window: str = WINDOW, slide: str = SLIDE, accuracy: int = 10_000) -> DataFrame:
    """Per topic and sliding window: messages, rate per second, undecodable share and value-size percentiles.

    Percentiles use ``percentile_approx`` with relative rank error 1/accuracy,
    a mergeable sketch, so the aggregate needs no per-window value list.
    """
    msgs = decode.classify(raw.dropDuplicates(decode.LOG_KEY))
    msgs = msgs.withColumn("_t", _ntz_to_utc(F.col("timestamp"))).filter(F.col("_t") > F.lit("1970-01-01T00:00:00Z").cast("timestamp"))
    return window_rates(msgs, window, slide, accuracy)


def window_rates(msgs: DataFrame, window: str = WINDOW, slide: str = SLIDE, accuracy: int = 10_000) -> DataFrame:
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("double")
    bad = F.col("status") != "ok"
    seconds = 300.0 if window == WINDOW else None
    agg = msgs.groupBy("topic", F.window("_t", window, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg(bad.cast("double")).alias("error_share"),
        F.percentile_approx(size, [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    span = F.lit(seconds) if seconds else (F.unix_seconds(F.col("w.end")) - F.unix_seconds(F.col("w.start"))).cast("double")
    return agg.select(
        "topic",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "messages",
        (F.col("messages") / span).alias("rate_per_s"),
        "error_share",
        F.col("_p")[0].cast("double").alias("p50"),
        F.col("_p")[1].cast("double").alias("p95"),
        F.col("_p")[2].cast("double").alias("p99"),
    )


def event_rates_stream(raw_stream: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """The same rates on a stream, with a watermark on log time bounding the window state."""
    msgs = decode.classify(raw_stream).withColumn("_t", _ntz_to_utc(F.col("timestamp")))
    msgs = msgs.filter(F.col("_t") > F.lit("1970-01-01T00:00:00Z").cast("timestamp")).withWatermark("_t", lateness)
    msgs = msgs.dropDuplicatesWithinWatermark(decode.LOG_KEY)
    return window_rates(msgs)


def demand_sensing(signals: DataFrame, window: str = "15 minutes", baseline_days: int = 30, threshold: float = 15.0) -> DataFrame:
    """Flag SKU windows whose demand deviates from the trailing baseline by more than ``threshold`` percent.

    Signals are summed into 15-minute windows per SKU first; the baseline is a
    range window over the SKU's earlier windows (window starts in the 30 days
    before), so the per-SKU window sees one row per 15 minutes, bounded by the
    span, whatever the signal volume.
    """
    s = signals.filter(F.col("event_time").isNotNull() & F.col("sku_id").isNotNull())
    per = s.groupBy("sku_id", F.window("event_time", window).alias("w")).agg(F.sum("value").alias("demand"))
    per = per.select("sku_id", F.col("w.start").alias("window_start"), "demand")
    return sense_windows(per, baseline_days, threshold)


def demand_spike_alerts(sensed: DataFrame) -> DataFrame:
    """Flagged windows as DEMAND_SPIKE alert rows."""
    return sensed.filter("flagged").select(
        F.lit("DEMAND_SPIKE").alias("type"),
        F.when(F.abs("deviation_pct") > 50, "HIGH").otherwise("MEDIUM").alias("severity"),
        F.format_string("Demand %s: %s", "direction", "sku_id").alias("title"),
        F.format_string("%.1f%% against the 30-day baseline in the window from %s", "deviation_pct", F.col("window_start").cast("string")).alias("description"),
        F.lit("Demand").alias("category"),
        F.lit(False).alias("read"),
        F.lit(False).alias("resolved"),
        F.col("window_start").cast("timestamp_ntz").alias("created_at"),
    )


def open_alert_counts(log: DataFrame) -> DataFrame:
    """Alerts per severity that the panel's ``log`` added and nobody has acknowledged: severity, added, acknowledged, unacknowledged.

    An acknowledgement counts once, for the alert it names, if that was added
    before; acknowledge_all counts for all alerts added before. Actions are
    taken in the order of their time, then log_id. So no count falls below zero,
    and it takes one grouped maximum instead of a counter that steps through the log.
    """
    rows = log.filter(F.col("kind") == "alert").dropDuplicates(["log_id"]).withColumn("_at", F.struct("occurred_at", "log_id"))
    added = rows.filter(F.col("action") == "add").select("alert_id", "severity", "_at")
    named = rows.filter((F.col("action") == "acknowledge") & F.col("alert_id").isNotNull()).groupBy("alert_id").agg(F.max("_at").alias("_named"))
    everything = rows.filter(F.col("action") == "acknowledge_all").agg(F.max("_at").alias("_all"))
    marked = added.join(named, "alert_id", "left").join(F.broadcast(everything))
    seen = F.coalesce(F.col("_named") > F.col("_at"), F.lit(False)) | F.coalesce(F.col("_all") > F.col("_at"), F.lit(False))
    counts = marked.groupBy("severity").agg(F.count("*").alias("added"), F.count_if(seen).alias("acknowledged"))
    return counts.withColumn("unacknowledged", F.col("added") - F.col("acknowledged")).orderBy("severity")


def hub_deliveries(log: DataFrame) -> DataFrame:
    """Each event of the live-update hub with every open connection that it reaches.

    ``log`` holds connections with the channels they subscribe to, and events
    that target all connections but one user's, a channel or one user. A
    connection that names no valid channel gets everything. Every connection
    also follows a channel of its user and one that all share, so each kind of
    target is the same join. Repeated rows count once.
    """
    everyone, own = F.lit("@everyone"), F.concat(F.lit("@user:"), F.col("user_id"))
    valid = F.array_intersect(F.coalesce("channels", F.array().cast("array<string>")), F.array(*map(F.lit, CHANNELS)))
    valid = F.when(F.size(valid) > 0, valid).otherwise(F.array(F.lit("all")))
    connected = log.filter(F.col("kind") == "connection").dropDuplicates(["log_id"]).select(
        F.col("log_id").alias("connection_log_id"), "connection_id", "user_id", F.explode(F.concat(valid, F.array(everyone), F.array_compact(F.array(own)))).alias("follows")
    )
    to_channel = F.when(F.col("channel") == "all", F.array("channel")).otherwise(F.array_compact(F.array(F.col("channel"), F.lit("all"))))
    to = F.when(F.col("target") == "all", F.array(everyone)).when(F.col("target") == "user", F.array(own)).when(F.col("target") == "channel", to_channel)
    excluded = F.when(F.col("target") == "all", F.col("exclude_user"))
    events = log.filter(F.col("kind") == "event").dropDuplicates(["log_id"])
    events = events.select(F.col("log_id").alias("event_id"), "event_type", excluded.alias("_excluded"), F.explode(to).alias("follows"))
    reached = events.join(connected, "follows").filter(~F.coalesce(F.col("user_id") == F.col("_excluded"), F.lit(False)))
    # A connection that follows both the event's channel and all gets the event once.
    return reached.select("event_id", "connection_log_id", "connection_id", "user_id", "event_type").dropDuplicates(["event_id", "connection_log_id"])


def po_event_messages(orders: DataFrame, topic: str = "ops.po_events") -> DataFrame:
    """One keyed purchase-order event per distinct order id, with its JSON value and headers."""
    po = orders.dropDuplicates(["id"])
    ts = F.col("created_at")
    iso = F.when(
        F.date_format(ts, "SSSSSS") == "000000", F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    ).otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    value = F.to_json(
        F.struct(
            F.col("id").alias("po_id"),
            "po_number",
            F.lower("status").alias("event_type"),
            F.struct("supplier_id", "total_amount", F.upper("currency").alias("currency")).alias("payload"),
            F.concat(iso, F.lit("+00:00")).alias("timestamp"),
        )
    )
    return po.select(
        F.lit(topic).alias("topic"),
        F.col("id").alias("key"),
        value.alias("value"),
        F.create_map(F.lit("event_type"), F.lower("status")).alias("headers"),
    )


def demand_windows_stream(raw_stream: DataFrame, out_path: str, checkpoint: str, lateness: str = "48 hours", available_now: bool = True):
    """Stream the 15-minute demand sums per SKU into a window table; signals up to ``lateness`` late still count.

    The log is de-duplicated by (topic, partition, offset) and signals by id
    in state; the windowed sums run in update mode under a watermark on the
    signal time, so window state is dropped once it can no longer change.
    Every micro-batch writes its updated windows under its batch id, and
    ``read_demand_windows`` keeps the latest value per window, so the table
    equals summing all signals at once.
    """
    deduped = raw_stream.dropDuplicates(decode.LOG_KEY)
    sig = decode.payload_fields(decode.decode(deduped), "ops.demand_signals").filter(
        F.col("signal_id").isNotNull() & F.col("event_time").isNotNull() & F.col("sku_id").isNotNull()
    )
    sig = sig.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["signal_id"])
    sums = sig.groupBy("sku_id", F.window("event_time", "15 minutes").alias("w")).agg(F.sum("value").alias("demand"))

    def write(df: DataFrame, batch_id: int) -> None:
        df.select("sku_id", F.col("w.start").alias("window_start"), "demand", F.lit(batch_id).alias("batch_id")).write.mode(
            "overwrite"
        ).parquet(f"{out_path.rstrip('/')}/batch={batch_id}")

    writer = sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 minutes")
    return writer.start()


def read_demand_windows(spark, out_path: str) -> DataFrame:
    """The window table: the latest written sum per (SKU, window)."""
    rows = spark.read.parquet(out_path)
    w = Window.partitionBy("sku_id", "window_start").orderBy(F.desc("batch_id"))
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("sku_id", "window_start", "demand")


def sense_windows(per: DataFrame, baseline_days: int = 30, threshold: float = 15.0) -> DataFrame:
    """Deviation of each SKU window from the trailing baseline of the SKU's earlier windows."""
    slots = baseline_days * 24 * 4
    w = Window.partitionBy("sku_id").orderBy(F.unix_seconds("window_start")).rangeBetween(-baseline_days * 86400, -1)
    per = per.withColumn("baseline", F.coalesce(F.sum("demand").over(w), F.lit(0.0)) / F.lit(float(slots)))
    per = per.withColumn("deviation_pct", div(F.lit(100.0) * (F.col("demand") - F.col("baseline")), F.col("baseline")))
    return per.select(
        "sku_id",
        "window_start",
        "demand",
        "baseline",
        "deviation_pct",
        F.coalesce(F.abs(F.col("deviation_pct")) > threshold, F.lit(False)).alias("flagged"),
        F.when(F.col("demand") > F.col("baseline"), "spike").otherwise("drop").alias("direction"),
    )


def event_rates_job(raw_stream: DataFrame, out_path: str, checkpoint: str, lateness: str = "10 minutes", available_now: bool = True):
    """Run ``event_rates_stream`` in update mode; each micro-batch writes its changed windows under its batch id."""
    rates = event_rates_stream(raw_stream, lateness)

    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch={batch_id}")

    writer = rates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_event_rates(spark, out_path: str) -> DataFrame:
    """The latest written rates per (topic, window)."""
    rows = spark.read.parquet(out_path)
    w = Window.partitionBy("topic", "window_start").orderBy(F.desc("batch_id"))
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id", "batch")
