"""A Merkle tree over the documents of a corpus, with a proof for each of them.

Every document is hashed into a leaf.  The leaves of a language form a tree, and
the roots of these trees form one more, whose root stands for the whole corpus.
At each level, nodes find their siblings by an equi-join on computed positions,
and the first node of each run of siblings gives the parent.  Then the siblings
met on the way to the root are handed down, level by level, as each leaf's proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lending_rates.llm.common import new_folder, read_table

FANOUT = 2
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TAMPER_EVERY = 7
LEVELS_AT_ONCE = 3


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length, so that no two documents give the same input.

    ``changed`` gives the values of fields that are not taken from their column.
    """
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def _written(rows: DataFrame) -> DataFrame:
    """``rows`` written to a table in the shared folder.

    A checkpoint would carry what Spark knows of its values on to the next level, which doubles with each.
    """
    folder = new_folder(rows.sparkSession, "manifest")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``slot``, their place in their ``tree`` from 0, and ``size``, the tree's number of rows.

    Rows are sorted over all tasks at once, so a large tree is not numbered in one task.
    """
    rows = _written(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                 .withColumn("_place", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_place", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_place").alias("_first")).select(
        "tree", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(tree).alias("size"))
    return (rows.join(parts, ["tree", "_part"]).withColumn("slot", F.col("_place") + F.col("_shift"))
            .drop("_place", "_part", "_shift"))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with the digests of their siblings to the left and to the right, as joined bytes."""
    out = nodes
    for shift in range(1, fanout):
        place = "slot ^ 1" if fanout == 2 else f"slot - slot % {fanout} + (slot + {shift}) % {fanout}"
        others = nodes.selectExpr("tree", "slot AS _at", f"digest AS _sibling{shift}")
        out = out.withColumn("_at", F.expr(place)).join(others, ["tree", "_at"], "left").drop("_at")
    siblings = f"array({', '.join(f'_sibling{shift}' for shift in range(1, fanout))})"
    own = f"int(slot % {fanout})"
    return out.selectExpr(
        "tree", "slot", "size", "digest",
        f"unhex(array_join(slice({siblings}, {fanout} - {own}, {own}), '')) AS left",
        f"unhex(array_join(slice({siblings}, 1, {fanout - 1} - {own}), '')) AS right")


def _levels(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees from the leaves up, with siblings, and the roots.  A finished tree's root moves up as it is."""
    levels, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    nodes = nodes.select("tree", "slot", "size", "digest")
    while largest > 1:
        levels.append(_written(_with_siblings(nodes, fanout)))
        nodes = levels[-1].where(f"slot % {fanout} = 0").selectExpr(
            "tree", f"slot div {fanout} AS slot", f"(size + {fanout - 1}) div {fanout} AS size",
            "if(size > 1, sha2(concat(digest, lower(hex(right))), 256), digest) AS digest")
        largest = -(-largest // fanout)
    return levels, _written(nodes)


def _handed_down(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """``above(tree, slot, path, ...)`` of the roots, brought down to the leaves with the siblings of each level.

    Every few levels the result is saved, so that no plan grows with the height of the trees.
    """
    for height, level in reversed(list(enumerate(levels))):
        step = "array_repeat(named_struct('left', left, 'right', right), int(size > 1)) AS _step"
        rows = level.selectExpr("tree", "slot AS _slot", f"slot div {fanout} AS slot", step)
        above = (rows.join(above, ["tree", "slot"]).withColumn("path", F.concat("_step", "path"))
                 .drop("slot", "_step").withColumnRenamed("_slot", "slot"))
        if height and height % LEVELS_AT_ONCE == 0:
            above = _written(above)
    return above


def with_proofs(leaves: DataFrame, *order: str, fanout: int = FANOUT) -> DataFrame:
    """``leaves(tree, digest, ...)`` with ``subroot``, ``root`` and ``path``.

    Leaves are sorted by ``order`` within their tree, and trees by name.  Up to ``fanout``
    consecutive nodes make one parent, a node left alone too.  ``path`` lists the digests
    left and right of the node at each level up to the root.  Rows that are equal in
    ``order`` are placed by digest.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    leaves = _written(_numbered(leaves, *order, "digest"))
    levels, subroots = _levels(leaves, fanout)
    trees = _written(_numbered(subroots.selectExpr("'' AS tree", "tree AS name", "digest"), "name"))
    upper, root = _levels(trees, fanout)
    above = root.selectExpr("tree", "slot", "digest AS root", "CAST(array() AS array<struct<left: binary, right: binary>>) AS path")
    above = _handed_down(upper, above, fanout).join(trees.selectExpr("tree", "slot", "name", "digest AS subroot"), ["tree", "slot"])
    above = _written(above.selectExpr("name AS tree", "0L AS slot", "subroot", "root", "path"))
    return leaves.join(_handed_down(levels, above, fanout), ["tree", "slot"]).drop("slot", "size")


def folded(digest: Column, path: str = "path") -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(
        F.lower(F.hex(step["left"])), node, F.lower(F.hex(step["right"]))), 256))


def manifest_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's leaf and proof, and whether the proof holds once some documents were tampered with.

    Documents form a tree per language, by doc_id.  Those whose doc_id has a checksum
    divisible by seven are tampered with: one is added to ``n_chars``.  A null ``n_chars``
    stays null, and a document without doc_id is left alone.  Repeated rows are leaves of their own.
    """
    marked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPER_EVERY == 0
    leaves = read_table(spark, root, "documents").select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"), "doc_id", leaf_digest().alias("digest"),
        F.when(marked, leaf_digest(n_chars=F.col("n_chars") + 1)).alias("tampered"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(F.hex(s["left"]), F.hex(s["right"]))), "")
    return with_proofs(leaves, "doc_id").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(F.lower(siblings), 256).alias("proof_sha256"),
        folded(F.coalesce("tampered", "digest")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
