"""Rows of the stored tables that belong to devices to be erased."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.core import computed_once
from telemetra.functions.jsonrec import get, is_string, object_doc
from telemetra.functions.text import strip
from telemetra.plans_support import broadcast_if_small


def _named_in_payload(name: str) -> Column:
    """A string field of a payload that is a JSON object, else null."""
    held = F.when(F.ltrim("payload").startswith("{"), F.col("payload"))
    return computed_once(object_doc(held), lambda doc: F.when(is_string(doc, name), get(doc, name, "string")))


def with_erasure(rows: DataFrame, devices: Sequence[str]) -> DataFrame:
    """Add ``erased``: whether a row with a ``device_id`` column belongs to one of the devices."""
    return rows.withColumn("erased", F.coalesce(F.col("device_id").isin(*devices), F.lit(False)))


def with_raw_erasure(raw: DataFrame, sessions: DataFrame, devices: Sequence[str]) -> DataFrame:
    """Add ``erased`` to stored raw rows, some of which name their device or session in the payload only.

    A row that names no device belongs to a device if its session does, as stored in ``sessions``.
    """
    theirs = sessions.where(F.col("device_id").isin(*devices) & (strip(F.col("session_id")) != "")).select(
        F.col("session_id").alias("session"), F.lit(True).alias("their_session")).distinct()
    named = raw.withColumn("device", F.coalesce("device_id", _named_in_payload("device_id"))).withColumn(
        "session", F.when(F.col("device").isNull(), F.coalesce("session_id", _named_in_payload("session_id"))))
    erased = F.coalesce(F.col("device").isin(*devices), F.col("their_session"), F.lit(False))
    return named.join(broadcast_if_small(theirs), "session", "left").select(*raw.columns, erased.alias("erased"))
