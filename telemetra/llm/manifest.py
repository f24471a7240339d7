"""A hash tree over a corpus, with each document's proof, so that any copy of a document can be checked by itself.

Every document is a leaf of its source's tree, and the roots of the sources are the leaves of one more tree.  A node's
digest is that of its children's, up to ``fanout`` in a row.  A proof is the list of digests that stand beside a
leaf's ancestors, from the bottom up.

Proofs are built by pointer jumping.  At first every node points to its parent and holds the digests beside itself.
Then each takes over the pointer and appends the digests of the node it points to, which doubles the distance it covers,
so a tree of a billion leaves takes five rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.tables import stored
from telemetra.plans_support import global_rank


def digest(*values: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of texts put together."""
    return F.sha2(F.concat(*values), 256)


def record_digest(*columns: str | Column) -> Column:
    """Digest of a record's values, each as its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda found, level: digest(
        F.lower(F.hex(level["before"])), found, F.lower(F.hex(level["after"]))))


def proof_digest(proof: Column | str = "proof") -> Column:
    """Digest of all of a proof's digests in order."""
    return F.sha2(F.lower(F.hex(F.aggregate(proof, F.lit(b""), lambda found, level: F.concat(
        found, level["before"], level["after"])))), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Number rows within their ``tree`` from 0 as ``place``, and add the tree's ``size``.

    Rows are dealt out by range, so a tree of any size is spread over tasks.  What the ranges have to know of
    each other is one row for each range and tree.
    """
    partitions = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(leaves.repartitionByRange(partitions, "tree", *order).withColumn("range", F.spark_partition_id()),
                    "manifest_leaves")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("range", "tree").agg(F.count("*").alias("rows")).select(
        "range", "tree", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"),
        F.sum("rows").over(tree).alias("size"))
    here = F.row_number().over(Window.partitionBy("range", "tree").orderBy(*order)) - 1
    return (ranged.withColumn("here", here).join(counts, ["range", "tree"])
            .withColumn("place", F.col("start") + F.col("here")).drop("range", "here", "start"))


def _node(level: int) -> Column:
    return F.struct("tree", F.lit(level).alias("level"), F.col("place").cast("long").alias("place"))


def _climb(nodes: DataFrame, fanout: int, upper: bool = False) -> tuple[list[DataFrame], DataFrame]:
    """Build trees over leaves ``tree, place, size, node, digest, carried``: links to parents level by level, and roots."""
    links, roots, level, reach = [], [], 0, 1
    largest = nodes.agg(F.max("size")).first()[0] or 0
    carried = nodes.schema["carried"].dataType
    while reach < largest:
        roots.append(nodes.where(F.col("size") <= reach))
        runs = stored(nodes.where(F.col("size") > reach)
                      .groupBy("tree", "size", F.floor(F.col("place") / fanout).alias("above"))
                      .agg(F.sort_array(F.collect_list(F.struct("place", "node", "digest", "carried"))).alias("run")),
                      "manifest_level")
        level, reach = level + 1, reach * fanout
        parents = runs.withColumnRenamed("above", "place").withColumn("node", _node(level))
        digests = F.col("run.digest")
        beside = [F.unhex(F.array_join(part, "")).alias(name) for name, part in (
            ("before", F.slice(digests, 1, F.col("i"))), ("after", F.slice(digests, F.col("i") + 2, fanout)))]
        links.append(parents.select(F.col("node").alias("to"), "run", F.posexplode("run").alias("i", "child")).select(
            "child.node", "to", F.array(F.struct(*beside)).alias("proof"), F.lit(0 if upper else level - 1).alias("level"),
            "child.carried"))
        nodes = parents.select("tree", "place", "size", "node", digest(F.array_join(digests, "")).alias("digest"),
                               F.lit(None).cast(carried).alias("carried"))
    return links, reduce(DataFrame.unionByName, roots, nodes)


def _jump(links: DataFrame, height: int) -> DataFrame:
    """Lengthen every leaf's link until it reaches the root.

    After a link has doubled, no leaf points to a level between, so those levels are left out from then on.
    """
    reach = 1
    while reach < height:
        passed = links.where("node.level > 0").select(
            F.col("node").alias("to"), F.col("to").alias("further"), F.col("proof").alias("rest"))
        reach *= 2
        links = stored(links.where(F.col("level") % reach == 0).join(passed, "to", "left").select(
            "node", F.col("further").alias("to"), F.concat("proof", F.coalesce("rest", F.array())).alias("proof"),
            "level", "carried"), "manifest_jump")
    return links


def prove_leaves(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = 3) -> DataFrame:
    """Add ``subroot, root`` and ``proof`` to rows with a hexadecimal digest ``leaf``.

    Each ``group`` is a tree whose leaves ascend by ``order``; the groups' roots in the order of their names, null
    first, are the leaves of the last tree.  Of several nodes every ``fanout`` in a row get a parent, the last ones also
    if they are fewer; a single node has none.  ``proof`` has the digests before and after each ancestor.
    Rows that are equal in ``order`` stand by their digests, a null comes first, and an empty table gives no rows.
    """
    named = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree"),
                          F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    placed = _numbered(named, ["order", "digest"])
    links, subroots = _climb(placed.select("tree", "place", "size", _node(0).alias("node"), "digest",
                                           F.struct("row", "size").alias("carried")), fanout)
    ranked = global_rank(stored(subroots.drop("place", "size"), "manifest_subroots"), ["tree"], "place")
    groups = ranked.count()
    upper, roots = _climb(ranked.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"),
                                        F.lit(groups).alias("size"), "node", "digest", "carried"), fanout, upper=True)
    root = roots.select("node", F.lit(None).cast(_type_of(roots, "node")).alias("to"), F.array().cast(
        "array<struct<before: binary, after: binary>>").alias("proof"), F.lit(0).alias("level"), "carried")
    every = stored(reduce(DataFrame.unionByName, [*links, *upper], root), "manifest_links")
    proofs = _jump(every, len(links) + len(upper)).where("carried IS NOT NULL")
    top = roots.first()
    below = F.slice("proof", 1, _height(F.col("carried.size"), fanout))
    return proofs.select("carried.row.*", fold_proof(F.col(f"carried.row.{leaf}"), below).alias("subroot"),
                         F.lit(top.digest if top else None).alias("root"), "proof")


def _type_of(rows: DataFrame, column: str):
    return rows.schema[column].dataType


def _height(leaves: Column, fanout: int) -> Column:
    """Levels above the leaves of a tree with that many."""
    reaches = [fanout ** i for i in range(63) if fanout ** i < 2 ** 63]
    return F.size(F.filter(F.array(*map(F.lit, reaches)), lambda reach: reach < leaves))


def check_received(docs: DataFrame, fanout: int = 3) -> DataFrame:
    """Build the manifest of ``docs(doc_id, source, lang, n_chars, text, received)`` and check the received texts by it.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: the digests of the document and its trees,
    of its proof, and the root that the document leads to with its text as received.  It is verified if that is the
    true root.  Any value may be null.  Repeated rows are leaves each, and other columns are ignored.
    """
    about = ["doc_id", "source", "lang", "n_chars"]
    leaves = stored(docs.select("doc_id", "source", record_digest(*about, "text").alias("leaf"),
                                record_digest(*about, "received").alias("found")), "manifest_digests")
    proven = prove_leaves(leaves, "source", "doc_id", fanout=fanout)
    checked = proven.withColumn("folded_root", fold_proof("found"))
    return checked.select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))
