"""Device registry: current rows, upserts, deletes, listing and search.

The registry is versioned by ``updated_at``; the current row of an id is its
newest version, ties broken by the greatest (location, sensors, status) in
byte order.  Changes never rewrite the table read: they produce a new
registry that the caller writes to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.text import any_contains_ci, strip, strip_py
from telemetra.operators.dedup import latest_by_key
from telemetra.plans_support import global_rank

DEVICE_COLUMNS = ("id", "location", "sensors", "status", "updated_at")
REQUIRED_FIELDS_REASON = "ID and Location are required"


def current_devices(devices: DataFrame) -> DataFrame:
    """The newest version of each device id (ids compared exactly, not stripped)."""
    return latest_by_key(devices.select(*DEVICE_COLUMNS), ["id"],
                         ["updated_at", "location", "sensors", "status"])


def list_devices(devices: DataFrame) -> DataFrame:
    """Current devices ranked newest update first, then id ascending."""
    current = current_devices(devices)
    order = [F.col("updated_at").desc_nulls_last(), F.col("id").asc_nulls_first()]
    return global_rank(current, order)


def search_devices(devices: DataFrame, term: str) -> DataFrame:
    """Current devices whose id or location contains ``term``, ignoring case; not stripped."""
    current = current_devices(devices)
    return current.filter(any_contains_ci([F.col("id"), F.col("location")], term))


def count_online(devices: DataFrame) -> DataFrame:
    """One row: devices whose current status, lower-cased and not stripped, is ``online``."""
    current = current_devices(devices)
    return current.agg(
        F.count_distinct(F.when(F.lower(F.col("status")) == "online", F.col("id")))
        .alias("active_devices"))


def validate_edits(edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requested changes into accepted versions and rejects with a reason.

    Each field is stripped (null counting as blank).  A blank id or location is
    rejected; a blank status becomes ``Online``.
    """
    cleaned = edits.select(
        *[strip(F.coalesce(F.col(c), F.lit(""))).alias(c)
          for c in ("id", "location", "sensors", "status")],
        "edited_at",
    )
    valid = (F.col("id") != "") & (F.col("location") != "")
    accepted = cleaned.filter(valid).select(
        "id", "location", "sensors",
        F.when(F.col("status") == "", F.lit("Online")).otherwise(F.col("status")).alias("status"),
        F.col("edited_at").alias("updated_at"),
    )
    return accepted, _rejects(edits)


def _rejects(edits: DataFrame) -> DataFrame:
    sid = strip(F.coalesce(F.col("id"), F.lit("")))
    sloc = strip(F.coalesce(F.col("location"), F.lit("")))
    return edits.filter((sid == "") | (sloc == "")).withColumn(
        "reason", F.lit(REQUIRED_FIELDS_REASON))


def upsert_devices(devices: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply accepted edits as new whole-row versions; return (current registry, rejects).

    At equal ``updated_at`` an edit beats a stored version; otherwise the
    greatest (location, sensors, status) wins.
    """
    accepted, rejected = validate_edits(edits)
    stored = devices.select(*DEVICE_COLUMNS, F.lit(0).alias("_from_edit"))
    changes = accepted.select(*DEVICE_COLUMNS, F.lit(1).alias("_from_edit"))
    merged = latest_by_key(stored.unionByName(changes), ["id"],
                           ["updated_at", "_from_edit", "location", "sensors", "status"])
    return merged.select(*DEVICE_COLUMNS), rejected


def delete_devices(devices: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Every version of the listed ids removed; ids are stripped, and a blank id is an error."""
    wanted = [strip_py(i) for i in ids]
    if any(i == "" for i in wanted):
        raise ValueError("a device id to delete is blank")
    return devices.filter(~F.col("id").isin(wanted) | F.col("id").isNull())
