"""Text counts as JSON only if all of it is one value."""

import pytest
from pyspark.sql import functions as F

from telemetra.functions.jsonrec import object_doc
from telemetra.functions.payload import reading_value


@pytest.mark.parametrize("text,reading", [
    ('{"value":1}', 1.0), (' {"value": 2} ', 2.0), ('{"value":1} {"value":2}', None), ("[7] [8]", None),
    ('{"value":5}}', None), ('{"value":1},{"value":2}', None), ("[7]", 7.0), ('"8.5"', 8.5), ('"a" "b"', None),
    ("{broken", None), ('["9"]', 9.0), ("[]", None)])
def test_readings_need_one_whole_value(spark, text, reading):
    row = spark.createDataFrame([(text,)], "t string").select(
        reading_value(F.col("t").cast("binary")), object_doc(F.col("t")).isNotNull()).first()
    assert row[0] == reading
    assert row[1] == (text.strip().startswith("{") and reading is not None)
