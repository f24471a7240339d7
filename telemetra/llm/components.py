"""Connected components of a link table, by alternating star contractions on edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import stored


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours on the smallest member of each node's neighbourhood.

    With ``larger_only`` only the neighbours above a node move to its smallest neighbour; otherwise
    a node and its smaller neighbours do.  The minimum is aggregated before the shuffle and the
    neighbourhood is never gathered, so a hub with very many links stays a set of rows.
    """
    if larger_only:
        both = edges.union(edges.select("dst", "src"))
        lowest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
        moved = both.join(lowest, "src").where("dst > src").select(F.col("dst").alias("src"), "low")
    else:
        lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
        moved = edges.join(lowest, "src").select(F.col("dst").alias("src"), "low").union(lowest)
    return moved.where("src > low").distinct().select("src", F.col("low").alias("dst"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every id in ``links(src, dst)`` with the smallest id it is connected to.

    Returns ``id, component`` for the ids that have a link to another id.  Self-links, repeated
    links and nulls are ignored; the links may point either way.
    """
    edges = stored(
        links.where("src <> dst").select(F.greatest("src", "dst").alias("src"),
                                         F.least("src", "dst").alias("dst")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = stored(_stars(_stars(edges, True), False), "links")
    roots = edges.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("component")).union(roots)
