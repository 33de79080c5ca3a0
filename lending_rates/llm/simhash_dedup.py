"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
that differ in few bits link their documents.  The comparison is exact: all
distinct fingerprints are dealt to tiles by the population counts of their four
16-bit quarters, and two tiles are compared only when these counts differ by no
more than the radius, as every differing bit changes one of them by one.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lending_rates.llm.common import read_table, saved
from lending_rates.llm.components import connected_components, spanning_links
from lending_rates.llm.tiles import meetings

SHINGLE_WORDS = 3
MAX_BITS = 2
TILE_ROWS = 4096
HASH_SEED = 42
SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set when it is set in over half of the shingles' hashes; no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count, total = np.zeros(64, np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
    for at in range(0, len(hashes), SLICE):
        part = hashes[at:at + SLICE]
        count += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * count > total, bitorder="little").view("<u8")[0])


def _bits(shingle_words: int):
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return bits


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)``; ``bits`` holds the fingerprint as a signed 64-bit integer."""
    return docs.select("doc_id", _bits(shingle_words)("text").alias("bits"))


def _tile(bits: str):
    """The four quarters' population counts as digits to the base 32, each with room for the radius."""
    counts = [f"(bit_count(shiftrightunsigned({bits}, {16 * q}) & 65535L) + 8L) * {32 ** q}L" for q in range(4)]
    return F.expr(" + ".join(counts))


def _near_tiles(radius: int) -> list[int]:
    """Steps from a tile to those that can hold a fingerprint within the radius; one of each pair of directions."""
    steps = [sum(d * 32 ** q for q, d in enumerate(s))
             for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    return sorted(s for s in steps if s >= 0)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``prints(id, bits)`` within ``max_bits`` of each other.

    ``bits`` must be distinct.  Large tiles are split; each part meets all
    visitors.  The table of tile sizes has at most 17**4 rows, so it is broadcast.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be between 0 and 7")
    prints = prints.withColumn("tile", _tile("bits"))
    parts = F.broadcast(prints.groupBy("tile").agg(F.ceil(F.count("*") / tile_rows).alias("parts")))
    residents = prints.join(parts, "tile").selectExpr(
        "tile", "pmod(xxhash64(bits), parts) AS part", "0 AS visitor", "id", "bits")
    visitors = (prints.withColumn("tile", F.explode(F.transform(
                    F.array(*map(F.lit, _near_tiles(max_bits))), lambda s: F.col("tile") + s)))
                .join(parts, "tile")
                .selectExpr("tile", "explode(sequence(0L, parts - 1)) AS part", "1 AS visitor", "id", "bits"))

    def compare(batches):
        def payload(batch):
            return batch.column("id").to_numpy(), batch.column("bits").to_numpy().view(np.uint64)

        for (ids, own), (others, theirs) in meetings(batches, ["tile", "part"], payload):
            step = max(1, (1 << 20) // len(own))
            for at in range(0, len(theirs), step):
                near = np.bitwise_count(own[:, None] ^ theirs[None, at:at + step]) <= max_bits
                i, j = np.nonzero(near)
                a, b = ids[i], others[at + j]
                a, b = a[a != b], b[a != b]
                if len(a):
                    a, b = spanning_links(a, b)
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (residents.union(visitors).repartition("tile", "part").sortWithinPartitions("tile", "part", "visitor")
            .mapInArrow(compare, "a long, b long"))


def _members(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``(doc_id, bits, component_id, kept)`` for every document.

    Equal fingerprints share one comparison.  Fingerprints are linked, not
    doc_ids, so that a doc_id with several texts joins nothing.
    """
    prints = saved(with_fingerprints(docs, shingle_words))
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")))
    linked = connected_components(near_links(distinct.selectExpr("bits AS id", "bits"), max_bits))
    named = saved(distinct.join(linked.withColumnRenamed("id", "bits"), "bits", "left")
                  .selectExpr("bits", "doc_id", "coalesce(component_id, bits) AS component"))
    first = named.groupBy("component").agg(F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, bits)) AS first"))
    named = named.join(first, "component").select("bits", "first")
    return prints.join(named, "bits").selectExpr(
        "doc_id", "bits", "first.doc_id AS component_id", "doc_id <=> first.doc_id AND bits = first.bits AS kept")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the smallest doc_id that links of near fingerprints reach.

    Null and empty texts have fingerprint 0, which links like any other.  Rows
    without doc_id link too, but name no component.
    """
    return _members(docs, shingle_words, max_bits).selectExpr(
        "doc_id", "lower(lpad(hex(bits), 16, '0')) AS fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: one with the smallest doc_id.

    This also holds where rows repeat a doc_id or have none; only these are told apart by their fingerprints.
    """
    rows = saved(_members(docs, shingle_words, max_bits))
    unclear = saved(rows.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id"))
    dropped = rows.where("NOT kept").select("doc_id").union(unclear).where("doc_id IS NOT NULL").distinct()
    left = docs.where("doc_id IS NOT NULL").join(dropped, "doc_id", "left_anti").select(docs.columns)
    if unclear.isEmpty():
        return left
    kept = rows.where("kept").selectExpr("doc_id AS _id", "bits AS _kept_bits")
    again = (docs.join(unclear.selectExpr("doc_id AS _id"), F.expr("doc_id <=> _id"), "left_semi")
             .withColumn("_bits", _bits(shingle_words)("text"))
             .join(kept, F.expr("doc_id <=> _id AND _bits = _kept_bits"), "left_semi"))
    return left.union(again.dropDuplicates(["doc_id", "_bits"]).select(docs.columns))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
