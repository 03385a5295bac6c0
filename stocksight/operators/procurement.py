"""Purchase orders: spend, prices paid, expected arrivals, fulfilment and contracts that run out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.functions import div, global_index, running_total


def valid_usd_orders(orders: DataFrame) -> DataFrame:
    """Distinct purchase orders that were not cancelled and are in US dollars (any letter case)."""
    return orders.dropDuplicates(["id"]).filter((F.col("status") != "CANCELLED") & (F.upper("currency") == "USD"))


def spend_analytics(orders: DataFrame, master: DataFrame) -> DataFrame:
    """Spend by (supplier, month), (country, month) and (month) in one grouping-sets aggregate, with year-over-year change."""
    po = valid_usd_orders(orders).withColumn("month", F.trunc(F.col("created_at").cast("date"), "month"))
    po = po.join(master.select(F.col("id").alias("supplier_id"), "country"), "supplier_id", "left")
    agg = po.groupingSets(
        [["supplier_id", "month"], ["country", "month"], ["month"]], "supplier_id", "country", "month"
    ).agg(F.sum("total_amount").alias("spend"), F.count(F.lit(1)).alias("orders"), F.grouping_id().alias("_gid"))
    prev = agg.select(
        "_gid", F.col("supplier_id").alias("_s"), F.col("country").alias("_c"),
        F.add_months("month", 12).alias("_m"), F.col("spend").alias("_prev"),
    )
    cond = (
        (agg["_gid"] == prev["_gid"])
        & agg["supplier_id"].eqNullSafe(prev["_s"])
        & agg["country"].eqNullSafe(prev["_c"])
        & (agg["month"] == prev["_m"])
    )
    j = agg.join(prev, cond, "left")
    yoy = F.lit(100.0) * (div(F.col("spend").cast("double"), F.col("_prev").cast("double")) - F.lit(1.0))
    return j.select(
        "supplier_id",
        "country",
        "month",
        F.col("spend").cast("decimal(25,2)").alias("spend"),
        "orders",
        div(F.col("spend").cast("double"), F.col("orders")).alias("avg_order"),
        yoy.alias("yoy_pct"),
    ).orderBy(F.asc_nulls_first("supplier_id"), F.asc_nulls_first("country"), "month")


def price_benchmark(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each purchase-order line's unit price against all prices paid for the same item in the same currency.

    Lines of cancelled orders don't count. ``percentile`` is the percent rank of
    the price inside its market (ties share their lowest rank), taken from one
    global sort with per-market offsets, so no market is sorted inside one task.
    ``savings`` is what the line cost above the cheapest price.
    """
    placed = orders.dropDuplicates(["id"]).filter(F.col("status") != "CANCELLED")
    placed = placed.select(F.col("id").alias("po_id"), F.upper("currency").alias("currency"))
    priced = lines.dropDuplicates(["line_id"]).join(placed, "po_id").select("line_id", "sku_id", "currency", "quantity", "unit_price")
    keys = ["sku_id", "currency"]
    ranked = global_index(priced, [*[F.col(k) for k in keys], F.col("unit_price"), F.col("line_id")], "_g", start=0)
    market = ranked.groupBy(*keys).agg(
        F.min("unit_price").alias("market_min"), F.avg(F.col("unit_price").cast("double")).alias("market_avg"),
        F.max("unit_price").alias("market_max"), F.count(F.lit(1)).alias("_lines"), F.min("_g").alias("_start"),
    )
    ties = ranked.groupBy(*keys, "unit_price").agg(F.min("_g").alias("_first"))
    rank = F.col("_first") - F.col("_start")
    price = lambda c: F.col(c).cast("decimal(12,4)").alias(c)
    return ranked.join(market, keys).join(ties, [*keys, "unit_price"]).select(
        "line_id", *keys, price("unit_price"), price("market_min"), "market_avg", price("market_max"),
        F.when(F.col("_lines") > 1, F.lit(100.0) * rank / (F.col("_lines") - 1)).otherwise(F.lit(0.0)).alias("percentile"),
        ((F.col("unit_price") - F.col("market_min")) * F.col("quantity")).cast("double").alias("savings"),
    )


def order_arrivals(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """When each order under way will arrive: the median lead time of its supplier's past orders that took longer than it has so far.

    Past lead times and the ages of open orders are numbered in one global sort.
    The past orders after an age are the ones that took longer, so their median
    is found by its number, and no order is compared with its supplier's history.
    """
    now = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    unique = orders.dropDuplicates(["id"])
    micros = lambda start, end: F.timestamp_diff("MICROSECOND", start, end)
    past = unique.filter((F.col("status") == "RECEIVED") & (F.col("actual_delivery_date") < now) & F.col("created_at").isNotNull())
    past = past.select("supplier_id", micros(F.col("created_at"), F.col("actual_delivery_date")).alias("took"), F.lit(1).alias("known"), "id")
    sent = unique.filter(F.col("status") == "SENT")
    ages = sent.select("supplier_id", micros(F.col("created_at"), now).alias("took"), F.lit(0).alias("known"), "id")
    placed = running_total(past.unionByName(ages), ["supplier_id", "took", F.desc("known"), "id"], "known", "place")
    history = placed.filter("known = 1")
    ends = history.groupBy("supplier_id").agg(F.max("place").alias("end"))
    longer = F.col("end") - F.col("place")
    asked = placed.filter((F.col("known") == 0) & F.col("took").isNotNull()).join(ends, "supplier_id").filter(longer > 0)
    asked = asked.select("id", F.explode(F.array(F.col("place") + F.expr("(end - place + 1) div 2"), F.col("place") + F.expr("(end - place + 2) div 2"))).alias("place"))
    median = asked.join(history.select("place", F.col("took").alias("lead")), "place").groupBy("id").agg((F.avg("lead")).alias("_lead"))
    arrival = F.timestamp_add("MICROSECOND", F.round("_lead").cast("long"), F.col("created_at"))
    day = 86_400_000_000.0
    late = micros(F.col("promised_delivery_date"), F.coalesce(arrival, now)) > day
    return sent.join(median, "id", "left").select(
        F.col("id").alias("po_id"),
        "supplier_id",
        (F.col("_lead") / day).alias("expected_lead_days"),
        arrival.cast("date").alias("expected_date"),
        (micros(F.col("promised_delivery_date"), arrival) / day).alias("delay_days"),
        F.coalesce(late, F.lit(False)).alias("at_risk"),
    )


def delay_alerts(arrivals: DataFrame, as_of: dt.date) -> DataFrame:
    """One alert for each order that is expected more than a day late."""
    return arrivals.filter("at_risk").select(
        F.lit("DELIVERY_DELAY").alias("type"),
        F.lit("MEDIUM").alias("severity"),
        F.concat(F.lit("Late order: "), F.col("po_id")).alias("title"),
        F.coalesce(F.format_string("Expected %.1f days after the promised date", "delay_days"), F.lit("Past its promised date")).alias("description"),
        F.lit("Procurement").alias("category"),
        F.lit(False).alias("read"),
        F.lit(False).alias("resolved"),
        F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz").alias("created_at"),
    )


def order_fulfilment(orders: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Orders per supplier and month of delivery that came on time, in full, and both; and the share of the quantity received.

    An order is in full if each of its lines is; more than ordered on one line doesn't make up for another.
    """
    got = F.coalesce("received_quantity", F.lit(0))
    per_order = lines.dropDuplicates(["line_id"]).groupBy("po_id").agg(
        F.min((got >= F.col("quantity")).cast("int")).alias("_full"), F.sum(F.least(got, "quantity")).alias("_got"), F.sum("quantity").alias("_ordered")
    )
    received = orders.dropDuplicates(["id"]).filter((F.col("status") == "RECEIVED") & (F.col("actual_delivery_date") < F.lit(as_of).cast("timestamp_ntz")))
    rows = received.join(per_order, received["id"] == F.col("po_id"))
    on_time = F.coalesce(F.col("actual_delivery_date") <= F.col("promised_delivery_date"), F.lit(False))
    month = F.trunc(F.col("actual_delivery_date").cast("date"), "month").alias("month")
    found = rows.groupBy("supplier_id", month).agg(
        F.count("*").alias("orders"), F.count_if(on_time).alias("on_time"), F.count_if(F.col("_full") == 1).alias("in_full"),
        F.count_if(on_time & (F.col("_full") == 1)).alias("otif"), F.sum("_got").alias("_got"), F.sum("_ordered").alias("_ordered"),
    )
    share = lambda part, whole: div(F.lit(100.0) * F.col(part), F.col(whole))
    return found.withColumns({"otif_pct": share("otif", "orders"), "fill_rate_pct": share("_got", "_ordered")}).drop("_got", "_ordered")


def contract_renewals(records: DataFrame, orders: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Active contracts that end within ``days``, with the supplier's spend of the last year and whether a later contract takes over."""
    last = F.lit(as_of + dt.timedelta(days=days))
    active = records.filter((F.col("kind") == "contract") & (F.col("status") == "active")).dropDuplicates(["record_id"])
    ending = active.filter(F.col("end_date").between(F.lit(as_of), last))
    # The earliest start among the contracts that outlast the period tells whether any of them starts in time.
    later = active.filter(F.col("end_date") > last).groupBy("supplier_id").agg(F.min("start_date").alias("_next"))
    year_ago = F.add_months(F.lit(as_of), -12).cast("timestamp_ntz")
    recent = valid_usd_orders(orders).filter((F.col("created_at") >= year_ago) & (F.col("created_at") < F.lit(as_of).cast("timestamp_ntz")))
    spend = recent.groupBy("supplier_id").agg(F.sum("total_amount").alias("_spend"))
    return ending.join(later, "supplier_id", "left").join(spend, "supplier_id", "left").select(
        "record_id", "supplier_id", "end_date", F.datediff("end_date", F.lit(as_of)).alias("days_left"), "auto_renewal",
        F.col("value").alias("contract_value"), F.coalesce(F.col("_next") <= F.col("end_date"), F.lit(False)).alias("covered"),
        F.coalesce("_spend", F.lit(0)).cast("decimal(25,2)").alias("spend_12m"),
    )
