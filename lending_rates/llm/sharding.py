"""Stable sharding by rendezvous hashing.

Every shard draws a score for every record key, scaled by the shard's weight, and
the highest score takes the record.  A record's shard depends on its key and the
shards alone, so a new shard takes its fair share of rows and no row moves
between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lending_rates.llm.common import read_table

SHARDS = 8
SLOT_BUCKETS = 4096


def _bid(key: Column, shard: int, weight: float) -> Column:
    """The shard's score for the key: ``-weight / ln(u)`` for a uniform ``u``, which makes wins follow the weights."""
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + 0.5) / float(1 << 52)
    return F.struct((-weight / F.ln(u)).alias("score"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, numbered from 0, that wins ``key``.  A null key is a key like any other."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    bids = [_bid(key, shard, float(weight)) for shard, weight in enumerate(weights)]
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def with_slots(rows: DataFrame, shard: str, order: str) -> DataFrame:
    """``rows`` with ``slot``: their place in their shard, from 0 without gaps, in an order that hashes ``order``.

    Rows are numbered within buckets of a shard, and each bucket starts where the
    ones before it end, so no task holds a whole shard.  The table of buckets
    has ``SLOT_BUCKETS`` rows a shard and is broadcast.
    """
    rows = rows.withColumn("_bucket", F.expr(f"pmod(xxhash64({order}), {SLOT_BUCKETS})"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(shard, "_bucket").agg(F.count("*").alias("_n"))
              .select(shard, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(*order.split(", ")))
    return (rows.withColumn("_place", place).join(F.broadcast(starts), [shard, "_bucket"])
            .withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_bucket", "_place", "_start"))


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """The shard and slot of every document, and its shard once one more shard of mean weight is added.

    Null texts count as empty.  Rows that repeat a doc_id go to one shard and get a slot each.
    """
    grown = [*weights, sum(weights) / len(weights)]
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), weights).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"))
    return with_slots(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of equal weight."""
    return shard_documents(read_table(spark, root, "documents"))
