"""Bulk-load spooled event files: newline-delimited JSON envelopes from edge devices.

Closed spool files are read as a finite file stream, one file per micro-batch,
so the checkpoint records progress file by file: a stop after any committed
batch followed by a restart resumes with the next file, and per-batch output
folders make a replayed batch overwrite rather than repeat its rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.functions.core import computed_once
from telemetra.functions.jsonrec import object_doc, parse_record
from telemetra.functions.text import BASE64_PATTERN
from telemetra.operators.decode import json_envelope_fields
from telemetra.streaming.common import batch_path, query_name
from telemetra.streaming.jobs import JobRun

ENVELOPE_COLUMNS = [f.name for f in schemas.ENVELOPE.fields]


def read_spool_lines(lines: DataFrame) -> DataFrame:
    """Add to ``value, file`` rows the fields of each line's record, which is parsed once, and whether it is valid."""
    def read(doc: Column) -> Column:
        valid, reason, values = parse_record(doc, json_envelope_fields())
        return F.struct(valid.alias("_ok"), reason.alias("_why"), *values)

    record = computed_once(object_doc(F.col("value")), read)
    # Later filters refer to an exploded record and do not repeat it.
    return lines.select("file", "value", F.explode(F.array(record)).alias("_record")).select(
        "file", "value", "_record.*")


def split_spool_lines(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(envelopes, invalid lines with file and reason) from what ``read_spool_lines`` returns."""
    b64_ok = F.coalesce(F.col("payload_b64").rlike(BASE64_PATTERN), F.lit(False))
    good = staged.filter(F.col("_ok") & b64_ok).select(
        *[c for c in ENVELOPE_COLUMNS if c != "payload"],
        F.unbase64("payload_b64").alias("payload")).select(*ENVELOPE_COLUMNS)
    bad = staged.filter(~(F.col("_ok") & b64_ok)).select(
        "file", F.col("value").alias("line"),
        F.coalesce(F.col("_why"), F.lit("payload_b64 is not valid base64")).alias("reason"))
    return good, bad


def start_backlog_load(spark: SparkSession, spool_dir: str, out_root: str,
                       checkpoint: str, files_per_batch: int = 1,
                       trigger: dict | None = None) -> JobRun:
    """Stream the closed spool files into envelope rows and a table of invalid lines."""
    lines = (spark.readStream.option("maxFilesPerTrigger", files_per_batch)
             .text(spool_dir).select("value", F.col("_metadata.file_path").alias("file")))
    rows_dir = os.path.join(out_root, "envelopes")
    bad_dir = os.path.join(out_root, "invalid_lines")

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = read_spool_lines(batch).persist()
        good, bad = split_spool_lines(staged)
        good.write.mode("overwrite").parquet(batch_path(rows_dir, batch_id))
        bad.write.mode("overwrite").parquet(batch_path(bad_dir, batch_id))
        staged.unpersist()

    query = (lines.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(handle).trigger(**(trigger or {"availableNow": True}))
             .queryName(query_name("backlog_load")).start())
    return JobRun({"load": query}, {"envelopes": rows_dir, "invalid_lines": bad_dir})


def read_loaded(spark: SparkSession, out_dir: str) -> DataFrame:
    """Envelopes written by the loader."""
    return spark.read.schema(schemas.ENVELOPE).parquet(out_dir).select(*ENVELOPE_COLUMNS)
