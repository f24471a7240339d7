"""Frame payload expressions: unsigned-byte statistics and numeric readings.

Health sensors send samples as unsigned bytes; power and env sensors send one
reading as text or JSON.  Both are computed per frame, before any shuffle, so
payload bytes never cross the network: only the small statistics do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from telemetra.functions.core import computed_once
from telemetra.functions.jsonrec import whole_json
from telemetra.functions.text import strip, utf8_text

BYTE_STATS_TYPE = StructType([
    StructField(name, LongType(), False)
    for name in ("samples", "sample_sum", "sample_sq_sum", "peak", "nonzero")
])


def _segment_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    csum = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=csum[1:])
    return csum[ends] - csum[starts]


@arrow_udf(BYTE_STATS_TYPE)
def _byte_stats_arrow(payload: pa.Array) -> pa.Array:
    """Vectorised statistics over the contiguous Arrow byte buffer of a batch.

    The binary column arrives as one offsets buffer plus one data buffer, so a
    whole batch is summarised with a handful of numpy passes, with no per-row
    Python work.
    """
    if isinstance(payload, pa.ChunkedArray):
        payload = payload.combine_chunks()
    if pa.types.is_large_binary(payload.type):
        offset_type = np.int64
    else:
        offset_type = np.int32
    n_rows = len(payload)
    bufs = payload.buffers()
    offsets = np.frombuffer(bufs[1], dtype=offset_type)[payload.offset: payload.offset + n_rows + 1]
    offsets = offsets.astype(np.int64)
    if bufs[2] is None or len(offsets) == 0:
        data = np.zeros(0, dtype=np.uint8)
    else:
        data = np.frombuffer(bufs[2], dtype=np.uint8)
    base = offsets[0] if len(offsets) else 0
    values = data[base: offsets[-1]].astype(np.int64) if n_rows else np.zeros(0, np.int64)
    starts = offsets[:-1] - base
    ends = offsets[1:] - base
    lengths = ends - starts
    if payload.null_count:
        valid = np.asarray(payload.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
        lengths = np.where(valid, lengths, 0)
        ends = np.where(valid, ends, starts)
    sums = _segment_sums(values, starts, ends)
    squares = _segment_sums(values * values, starts, ends)
    nonzero = _segment_sums((values > 0).astype(np.int64), starts, ends)
    peak = np.zeros(n_rows, dtype=np.int64)
    filled = lengths > 0
    if filled.any():
        peak[filled] = np.maximum.reduceat(values, starts[filled])
        # reduceat runs to the next start; trailing bytes of a null row are excluded
        # because a null row has no bytes of its own in the Arrow layout.
    return pa.StructArray.from_arrays(
        [pa.array(lengths.astype(np.int64)), pa.array(sums), pa.array(squares),
         pa.array(peak), pa.array(nonzero)],
        names=["samples", "sample_sum", "sample_sq_sum", "peak", "nonzero"],
    )


def byte_stats(payload: Column) -> Column:
    """Struct of samples, sample_sum, sample_sq_sum, peak and nonzero; all 0 when empty."""
    from telemetra.runtime import ship_package

    ship_package()
    return _byte_stats_arrow(payload)


# A number as Java's Double.parseDouble reads it in its decimal form: optional sign,
# digits with an optional point, optional exponent, or NaN / Infinity.  Lower-case
# "inf" and "nan" are not numbers.
NUMBER_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"

# Object fields tried in order for a reading.
READING_FIELDS = ("value", "reading", "sensor_value", "v")


def _numeric(text: Column) -> Column:
    """The double value of numeric text, else null (inner JSON strings are stripped first)."""
    t = strip(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def reading_value(payload: Column) -> Column:
    """One numeric reading from a text or JSON payload, or null when it holds none.

    The payload is decoded as UTF-8 and stripped.  Text starting with ``{``, ``[``
    or ``"`` must be valid JSON: an object gives its first field among value,
    reading, sensor_value and v that holds a number or numeric string; an array
    its first element; a string its numeric content.  Any other text must itself
    be a number.
    """
    return computed_once(strip(utf8_text(payload)), _text_reading)


def _text_reading(text: Column) -> Column:
    first, last = F.substring(text, 1, 1), F.substring(text, -1, 1)
    # Parse only text that starts and ends like JSON; binary samples never reach the parser.
    closed = (((first == "{") & (last == "}")) | ((first == "[") & (last == "]"))
              | ((first == '"') & (last == '"') & (F.length(text) > 1)))

    def field(doc: Column, path: str) -> Column:
        return _numeric(F.try_variant_get(doc, path, "string"))

    def from_json(doc: Column) -> Column:
        from_object = F.coalesce(*[field(doc, f"$.{name}") for name in READING_FIELDS])
        return F.when(first == "{", from_object).when(first == "[", field(doc, "$[0]")).otherwise(field(doc, "$"))

    return F.when(closed, computed_once(whole_json(text), from_json)).when(
        ~first.isin("", "{", "[", '"'), _numeric(text))
