"""History search and message inspection in one common inspector format.

Each stored table is read through its read rule, filtered by a literal,
case-insensitive search term and cut to the newest ``limit`` rows.  The read
rule is applied only to the keys of the newest matching versions (see
:func:`current_matches`), the cuts are top-k (``orderBy().limit()``
plans as TakeOrderedAndProject: each task keeps only its own k best rows), so
no step sorts or shuffles a whole table, and the 1-based position is computed
over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.core import key_hash
from telemetra.functions.jsonrec import object_doc
from telemetra.functions.text import any_contains_ci, human_size, utf8_text
from telemetra.operators.dedup import latest_by_key
from telemetra.operators.tables import SESSION_NATURAL_KEY, WINDOW_NATURAL_KEY

INSPECTOR_COLUMNS = ("id", "topic", "event_type", "device_id", "timestamp", "size_bytes",
                     "size", "summary", "payload", "source")

# Topic and event type shown for each stored table.
TABLE_TOPICS = {
    "raw_archive": ("rawframes", "RawFrame"),
    "session_rows": ("session-features", "SessionFeature"),
    "result_rows": ("inference-results", "InferenceResult"),
    "alert_rows": ("inference-alerts", "InferenceAlert"),
    "env_windows": ("env-features", "EnvFeature"),
    "power_windows": ("power-features", "PowerFeature"),
}

# Default event type of a message by topic, when its content names none.
TOPIC_EVENT_TYPES = {
    "rawframes": "RawFrame",
    "rawframes-processed": "RawFrame",
    "session-features": "SessionFeature",
    "inference-results": "InferenceResult",
    "inference-alerts": "InferenceAlert",
    "env-features": "EnvFeature",
    "power-features": "PowerFeature",
}
DEFAULT_EVENT_TYPE = "EventEnvelope"


def clamp_limit(limit, low: int, high: int, default: int) -> int:
    """Parse a limit parameter: not a number gives ``default``; otherwise clamp to [low, high]."""
    try:
        value = int(str(limit).strip())
    except (TypeError, ValueError):
        return default
    return max(low, min(high, value))


def inspector(df: DataFrame, *, id: Column, topic: str, event_type: Column, device_id: Column,
              timestamp: Column, payload: Column, summary: Column, source: str) -> DataFrame:
    """Project rows to the inspector columns; size is the payload's UTF-8 length."""
    projected = df.select(
        id.alias("id"), F.lit(topic).alias("topic"), event_type.alias("event_type"),
        device_id.alias("device_id"), timestamp.alias("timestamp"), payload.alias("payload"),
        summary.alias("summary"),
    )
    size = F.coalesce(F.octet_length(F.col("payload")), F.lit(0)).cast("bigint")
    return projected.select(
        "id", "topic", "event_type", "device_id", "timestamp",
        size.alias("size_bytes"), human_size(size).alias("size"),
        "summary", "payload", F.lit(source).alias("source"),
    )


def current_matches(rows: DataFrame, key: list[str], order: list, time_col: str,
                    match: Column) -> DataFrame:
    """Rows that match the search and are what the table's read rule keeps for their key.

    The rule keeps the greatest ``order`` tuple per key, which starts with ``time_col``.  A key
    can only answer if a version of its newest time matches, and two times per key tell that; whole
    rows, payloads included, are compared for those keys alone.
    """
    times = rows.groupBy(*key).agg(
        F.max(time_col).alias("_newest"), F.max(F.when(match, F.col(time_col))).alias("_matching"),
        F.count_if(match).alias("_matches"))
    able = times.filter((F.col("_matches") > 0) & F.col("_newest").eqNullSafe(F.col("_matching")))
    newest_rows = rows.join(able.select(*key, "_newest"), on=key).filter(
        F.col(time_col).eqNullSafe(F.col("_newest"))).select(*rows.columns)
    return latest_by_key(newest_rows, key, order).filter(match)


def newest(df: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` newest rows by timestamp, ties by id ascending, with a 1-based position."""
    order = [F.col("timestamp").desc_nulls_last(), F.col("id").asc_nulls_first()]
    top = df.orderBy(*order).limit(limit)
    # At most ``limit`` rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint")
                      .alias("position"), *df.columns)


def _json_object(*cols: str) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def _string_field(doc: Column, name: str) -> Column:
    """A top-level field of a JSON object when it is a JSON string, else null."""
    value = F.try_variant_get(doc, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(doc, f"$.{name}",
                                                                            "string"))


def _json_object_doc(text: Column) -> Column:
    """The parsed variant of ``text`` when it is a JSON object, else null."""
    return object_doc(text)


def raw_history(raw: DataFrame, search: str, limit: int) -> DataFrame:
    """Stored raw rows (newest per event id; ties: greatest payload) matching id or payload."""
    match = any_contains_ci([F.col("event_id"), F.col("payload")], search)
    rows = current_matches(raw, ["event_id"], ["ts", "payload"], "ts", match)
    doc = _json_object_doc(F.col("payload"))
    etype = _string_field(doc, "event_type")
    dev = _string_field(doc, "device_id")
    shaped = inspector(
        rows, id=F.col("event_id"), topic="rawframes",
        event_type=F.when(etype != "", etype).otherwise(F.lit("RawFrame")),
        device_id=F.when(dev != "", dev).otherwise(F.coalesce(F.col("device_id"), F.lit(""))),
        timestamp=F.col("ts"), payload=F.col("payload"),
        summary=F.concat(F.lit("source="), F.coalesce(F.col("source"), F.lit(""))),
        source="table",
    )
    return newest(shaped, limit)


def _store_summary(event_type: str) -> Column:
    return F.lit(f"{event_type} from store")


def session_history(sessions: DataFrame, search: str, limit: int) -> DataFrame:
    match = any_contains_ci(
        [F.col(c) for c in ("event_id", "device_id", "session_id", "sensor_type")], search)
    rows = current_matches(sessions, list(SESSION_NATURAL_KEY), ["inserted_at", "event_id"], "inserted_at", match)
    topic, etype = TABLE_TOPICS["session_rows"]
    shaped = inspector(
        rows, id=F.col("event_id"), topic=topic, event_type=F.lit(etype),
        device_id=F.col("device_id"), timestamp=F.col("inserted_at"),
        payload=_json_object("device_id", "session_id", "sensor_type", "start_ts_ms",
                             "end_ts_ms", "count"),
        summary=_store_summary(etype), source="table",
    )
    return newest(shaped, limit)


def result_history(results: DataFrame, search: str, limit: int) -> DataFrame:
    match = any_contains_ci(
        [F.col(c) for c in ("event_id", "device_id", "session_id", "label", "model_version")],
        search)
    rows = current_matches(results, ["event_id"], ["created_at", "label"], "created_at", match)
    topic, etype = TABLE_TOPICS["result_rows"]
    shaped = inspector(
        rows, id=F.col("event_id"), topic=topic, event_type=F.lit(etype),
        device_id=F.col("device_id"), timestamp=F.col("created_at"),
        payload=_json_object("device_id", "session_id", "sensor_type", "model_version", "label",
                             "score", "start_ts_ms", "end_ts_ms"),
        summary=_store_summary(etype), source="table",
    )
    return newest(shaped, limit)


def alert_history(alerts: DataFrame, search: str, limit: int) -> DataFrame:
    match = any_contains_ci(
        [F.col(c) for c in ("device_id", "session_id", "label", "model_version")], search)
    alert_id = key_hash("device_id", "session_id", "sensor_type", "model_version")
    rows = current_matches(alerts, ["event_id"], ["created_at", "label"], "created_at", match)
    topic, etype = TABLE_TOPICS["alert_rows"]
    shaped = inspector(
        rows, id=key_hash("device_id", "session_id", "sensor_type", "model_version"),
        topic=topic, event_type=F.lit(etype),
        device_id=F.col("device_id"), timestamp=F.col("created_at"),
        payload=_json_object("device_id", "session_id", "sensor_type", "model_version", "label",
                             "score", "threshold", "start_ts_ms", "end_ts_ms"),
        summary=_store_summary(etype), source="table",
    )
    return newest(shaped, limit)


def window_history(windows: DataFrame, table: str, search: str, limit: int) -> DataFrame:
    match = any_contains_ci([F.col("device_id"), F.col("sensor_type")], search)
    rows = current_matches(windows, list(WINDOW_NATURAL_KEY), ["inserted_at", "count"], "inserted_at", match)
    topic, etype = TABLE_TOPICS[table]
    shaped = inspector(
        rows, id=key_hash(*WINDOW_NATURAL_KEY), topic=topic, event_type=F.lit(etype),
        device_id=F.col("device_id"), timestamp=F.col("inserted_at"),
        payload=_json_object("device_id", "sensor_type", "window_start_ms", "window_end_ms",
                             "count", "mean_value"),
        summary=_store_summary(etype), source="table",
    )
    return newest(shaped, limit)


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Every topic message in the inspector format, with id, type and device from its JSON."""
    text = F.coalesce(utf8_text(F.col("value")), F.lit(""))
    doc = _json_object_doc(text)
    key_text = utf8_text(F.col("msg_key"))
    default_type = F.lit(DEFAULT_EVENT_TYPE)
    for topic, etype in TOPIC_EVENT_TYPES.items():
        default_type = F.when(F.col("topic") == topic, F.lit(etype)).otherwise(default_type)
    ident = F.coalesce(
        _string_field(doc, "event_id"),
        F.when(key_text != "", key_text),
        F.concat_ws("-", F.col("topic"), F.col("partition").cast("string"),
                    F.col("offset").cast("string")),
    )
    size = F.coalesce(F.octet_length(F.col("value")), F.lit(0)).cast("bigint")
    return messages.select(
        "partition", "offset",
        ident.alias("id"),
        "topic",
        F.coalesce(_string_field(doc, "event_type"), default_type).alias("event_type"),
        F.coalesce(_string_field(doc, "device_id"), _string_field(doc, "deviceId"),
                   F.lit("")).alias("device_id"),
        F.col("msg_ts").alias("timestamp"),
        size.alias("size_bytes"),
        human_size(size).alias("size"),
        F.format_string("partition=%d offset=%d", F.col("partition"), F.col("offset"))
        .alias("summary"),
        text.alias("payload"),
        F.lit("topic").alias("source"),
    )


def live_snapshot(messages: DataFrame, topic: str, search: str, limit, buffer: int = 250
                  ) -> DataFrame:
    """The newest ``buffer`` messages, then filtered by topic and search, first ``limit`` shown."""
    n = clamp_limit(limit, 1, 100, 20)
    term = search.strip().lower()
    order = [F.col("msg_ts").desc_nulls_last(), F.col("topic").desc_nulls_last(),
             F.col("partition").desc_nulls_last(), F.col("offset").desc_nulls_last()]
    buffered = messages.orderBy(*order).limit(buffer)
    shown = inspect_messages(buffered)
    if topic != "all":
        shown = shown.filter(F.col("topic") == topic)
    haystack = F.lower(F.concat_ws(" ", "id", "topic", "event_type", "device_id", "summary",
                                   "payload"))
    if term:
        shown = shown.filter(F.contains(haystack, F.lit(term)))
    view_order = [F.col("timestamp").desc_nulls_last(), F.col("topic").desc_nulls_last(),
                  F.col("partition").desc_nulls_last(), F.col("offset").desc_nulls_last()]
    top = shown.orderBy(*view_order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*view_order)).cast("bigint").alias("position"),
        "partition", "offset", "id", "event_type", "device_id", "timestamp")
