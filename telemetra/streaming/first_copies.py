"""Events of devices without a clock, each passed on once however late its copies come."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


class FirstCopy(StatefulProcessor):
    """Passes on the copy of an event that was ingested first, and remembers that the event has passed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._passed = handle.getValueState("passed", "passed boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        copies = [part.nsmallest(1, "ingest_timestamp_ms") for part in rows]
        if not self._passed.exists():
            self._passed.update((True,))
            yield pd.concat(copies).nsmallest(1, "ingest_timestamp_ms")

    def close(self) -> None:
        pass


def first_copies_for_good(frames: DataFrame) -> DataFrame:
    """Each event id of a stream of frames once, as the copy with the earliest arrival of the batch it first comes in."""
    return frames.groupBy("event_id").transformWithStateInPandas(
        FirstCopy(), frames.schema, outputMode="Append", timeMode="None")
