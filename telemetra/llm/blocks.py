"""Cut groups of any size into blocks that meet two at a time, so that no task holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_blocks(members: DataFrame, member: str, blocks: str) -> DataFrame:
    """Send each row to every pair of blocks its own block is in, as columns ``low`` and ``high``.

    Column ``own`` is the row's block.  ``blocks`` says how many blocks the row's group has; any two members of a group share a pair.
    """
    own = F.pmod(F.xxhash64(member), F.col(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    keep = [c for c in members.columns if c != blocks]
    return (members.select(*keep, own.alias("own"), other.alias("other"))
            .select(*keep, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
