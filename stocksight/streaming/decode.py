"""Decoding the event log: keys, JSON payloads and headers, plus the dead letters.

Every transform here is a column expression or a stateless filter, so the
same function serves a static frame (the whole log at once) and a streaming
frame read with ``readStream``. De-duplication by (topic, partition, offset)
is left to the caller: a static frame uses ``dropDuplicates``, a stream keeps
it in state (see ``consume``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPICS = (
    "ops.inventory_events",
    "ops.demand_signals",
    "ops.supplier_events",
    "ops.risk_alerts",
    "ops.agent_decisions",
    "ops.po_events",
    "ops.forecast_updates",
)

LOG_KEY = ["topic", "partition", "offset"]

_S, _D, _B = T.StringType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Payload schema per topic; nested JSON fields are kept as JSON text.
PAYLOAD_SCHEMAS = {
    "ops.inventory_events": _schema(
        ("event_id", _S), ("event_type", _S), ("sku_id", _S), ("quantity", _D), ("warehouse_id", _S),
        ("reference_id", _S), ("metadata", _S), ("timestamp", _S),
    ),
    "ops.demand_signals": _schema(
        ("signal_id", _S), ("sku_id", _S), ("value", _D), ("source", _S), ("warehouse_id", _S),
        ("metadata", _S), ("timestamp", _S),
    ),
    "ops.supplier_events": _schema(
        ("event_id", _S), ("supplier_id", _S), ("event_type", _S), ("data", _S), ("severity", _S), ("timestamp", _S),
    ),
    "ops.risk_alerts": _schema(
        ("alert_id", _S), ("alert_type", _S), ("severity", _S), ("title", _S), ("message", _S),
        ("affected_entities", T.ArrayType(T.MapType(_S, _S))), ("probability", _D), ("impact_score", _D),
        ("recommended_action", _S), ("expires_at", _S), ("timestamp", _S),
    ),
    "ops.agent_decisions": _schema(
        ("decision_id", _S), ("agent_name", _S), ("decision_type", _S), ("input_context", _S), ("output", _S),
        ("confidence", _D), ("reasoning", _S), ("requires_approval", _B), ("approved_by", _S), ("status", _S),
        ("timestamp", _S),
    ),
    "ops.forecast_updates": _schema(
        ("model_version", _S), ("n_skus", T.IntegerType()), ("metrics", T.MapType(_S, _D)), ("s3_uri", _S),
        ("timestamp", _S),
    ),
    "ops.po_events": _schema(
        ("po_id", _S), ("po_number", _S), ("event_type", _S), ("payload", _S), ("timestamp", _S),
    ),
}


def utf8_text(c: Column) -> Column:
    return c.cast("string")


def value_is_utf8(c: Column | None = None) -> Column:
    return F.is_valid_utf8(utf8_text(F.col("value") if c is None else c))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is a complete JSON object (not an array, scalar or truncated body)."""
    return (F.substring(F.ltrim(text), 1, 1) == "{") & F.try_parse_json(text).isNotNull()


def header_map(headers: Column | None = None) -> Column:
    """Headers as a map of UTF-8 values; null values are left out and a repeated key keeps the later value."""
    headers = F.col("headers") if headers is None else headers
    kept = F.filter(headers, lambda h: h["value"].isNotNull())
    last = F.filter(
        kept,
        lambda h, i: ~F.exists(F.slice(kept, i + 2, F.greatest(F.size(kept), F.lit(1))), lambda g: g["key"] == h["key"]),
    )
    return F.map_from_entries(F.transform(last, lambda h: F.struct(h["key"].alias("key"), utf8_text(h["value"]).alias("value"))))


def epoch_ms(ts_ntz: Column) -> Column:
    """Epoch milliseconds of a UTC wall-clock TIMESTAMP_NTZ, null at or before 1970-01-01."""
    ms = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts_ntz.cast("timestamp_ntz"))
    return F.when(ms > 0, ms)


def classify(raw: DataFrame) -> DataFrame:
    """Add ``status``: ok, tombstone (null value), UnicodeDecodeError or JSONDecodeError."""
    value = F.col("value")
    text = utf8_text(value)
    status = (
        F.when(value.isNull(), "tombstone")
        .when(~F.is_valid_utf8(text), "UnicodeDecodeError")
        .when(~is_json_object(text), "JSONDecodeError")
        .otherwise("ok")
    )
    return raw.withColumn("status", status)


def decode(raw: DataFrame) -> DataFrame:
    """The decoded envelope of every good message: topic, partition, offset, key, payload, headers, timestamp_ms."""
    return (
        classify(raw)
        .filter(F.col("status") == "ok")
        .select(
            "topic",
            "partition",
            "offset",
            F.make_valid_utf8(utf8_text(F.col("key"))).alias("key"),
            utf8_text(F.col("value")).alias("payload"),
            header_map().alias("headers"),
            epoch_ms(F.col("timestamp")).alias("timestamp_ms"),
        )
    )


def dead_letters(raw: DataFrame, group_id: str = "stocksight-consumer") -> DataFrame:
    """Messages that cannot be decoded, in the dead-letter envelope."""
    bad = classify(raw).filter(F.col("status").isin("UnicodeDecodeError", "JSONDecodeError"))
    error = (
        F.when(F.col("status") == "UnicodeDecodeError", F.lit("value is not valid UTF-8"))
        .otherwise(F.lit("value is not a JSON object"))
    )
    return bad.select(
        F.concat(F.col("topic"), F.lit(".dlq")).alias("dlq_topic"),
        F.col("topic").alias("original_topic"),
        F.col("partition").alias("original_partition"),
        F.col("offset").alias("original_offset"),
        F.col("status").alias("error_type"),
        error.alias("error"),
        F.make_valid_utf8(utf8_text(F.col("value"))).alias("original_value"),
        F.lit(group_id).alias("group_id"),
        F.current_timestamp().alias("failed_at"),
    )


def payload_fields(decoded: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic with the payload's fields as columns and ``event_time`` parsed from its ISO timestamp."""
    schema = PAYLOAD_SCHEMAS[topic]
    rows = decoded.filter(F.col("topic") == topic).withColumn("_p", F.from_json("payload", schema))
    cols = [F.col(f"_p.{f.name}").alias(f.name) for f in schema.fields]
    out = rows.select("topic", "partition", "offset", "timestamp_ms", *cols)
    return out.withColumn("event_time", F.try_to_timestamp(F.col("timestamp")))


def decoded_log(raw: DataFrame) -> DataFrame:
    """The whole log decoded, redelivered messages (same topic, partition, offset) counted once."""
    return decode(raw.dropDuplicates(LOG_KEY))


def events(raw: DataFrame, topic: str, id_col: str | None = None) -> DataFrame:
    """Decoded payloads of one topic; with ``id_col``, distinct by that id keeping the first by offset."""
    from stocksight.functions import first_by_order

    rows = payload_fields(decoded_log(raw.filter(F.col("topic") == topic)), topic)
    if id_col is not None:
        rows = first_by_order(rows.filter(F.col(id_col).isNotNull()), [id_col], [F.asc("offset"), F.asc("partition")])
    return rows
