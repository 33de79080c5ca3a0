"""Backfill work lists: calendar blocks that a raw table does not have yet.

A block is pending when no raw row has it (an anti-join, so a NULL block in
the raw table hides nothing).  Work is checked per block, as the ingest jobs
write whole blocks: a block already ingested for one market is not pending
for another.  Markets are paired with blocks only once they are live.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lending_rates.sources.registry import Registry, registry

DEFAULT_START = dt.datetime(2024, 1, 1)
FLUID_START = dt.datetime(2025, 1, 1)
PROTOCOLS = ("aave", "compound", "dolomite", "fluid", "silo")


def pending_blocks(tables, done: DataFrame, done_col: str, start: dt.datetime | None = None,
                   strict: bool = False, hour_of_qualifying: bool = False) -> DataFrame:
    """Distinct calendar first blocks absent from ``done[done_col]``.

    ``start`` limits blocks to those with a calendar hour on or after it
    (strictly after when ``strict``).  ``hour`` is the block's earliest calendar
    hour, or its earliest qualifying hour when ``hour_of_qualifying``.
    """
    cal = tables.hourly_blocks.select(F.col("first_block").alias("block"), "hour")
    if start is None:
        qualifies = F.lit(True)
    else:
        s = F.lit(start).cast("timestamp")
        qualifies = (F.col("hour") > s) if strict else (F.col("hour") >= s)
    per_block = cal.groupBy("block").agg(
        F.min("hour").alias("_any"), F.min(F.when(qualifies, F.col("hour"))).alias("_q"))
    per_block = per_block.filter(F.col("_q").isNotNull()).select(
        "block", (F.col("_q") if hour_of_qualifying else F.col("_any")).alias("hour"))
    # Distinct first: the raw table is reduced map-side to one row per block
    # before the anti-join shuffles it.
    finished = done.select(F.col(done_col).alias("block")).filter(F.col("block").isNotNull()).distinct()
    return per_block.join(finished, "block", "left_anti")


def aave_pending(tables) -> DataFrame:
    return pending_blocks(tables, tables.aave_raw, "block")


def dolomite_pending(tables, start: dt.datetime = DEFAULT_START) -> DataFrame:
    return pending_blocks(tables, tables.dolomite_raw, "block", start, hour_of_qualifying=True)


def fluid_pending(tables, start: dt.datetime = FLUID_START, done: DataFrame | None = None) -> DataFrame:
    """The vault table alone decides which Fluid blocks are done, unless ``done`` lists them."""
    return pending_blocks(tables, tables.fluid_vault_raw if done is None else done, "block", start, strict=True,
                          hour_of_qualifying=True)


def compound_pending(tables, reg: Registry | None = None, start: dt.datetime = DEFAULT_START,
                     by_market: bool = False) -> DataFrame:
    """Live registry markets at pending blocks (the launch block itself excluded).

    By default a block is done once any market has a row at it.  With
    ``by_market`` each (market, block) pair is checked on its own, so a market
    added later is backfilled at blocks already ingested for the others.
    """
    reg = reg or registry(tables)
    comets = reg.of("compound", "comet")
    done = tables.compound_raw.limit(0) if by_market else tables.compound_raw
    blocks = pending_blocks(tables, done, "block_number", start)
    markets = F.array(*[F.struct(F.lit(e.symbol).alias("market_name"),
                                 F.lit(e.address).alias("contract_address"),
                                 F.lit(e.start_block).cast("bigint").alias("start_block"))
                        for e in comets])
    # A per-row fan-out over the literal market list; no join is needed.
    pairs = blocks.select("block", "hour", F.explode(markets).alias("m"))
    pairs = pairs.filter(F.col("block") > F.col("m.start_block")).select(
        "m.market_name", "m.contract_address", "block", "hour")
    if by_market:
        have = tables.compound_raw.select(F.col("market").alias("contract_address"),
                                          F.col("block_number").alias("block")).distinct()
        pairs = pairs.join(have, ["contract_address", "block"], "left_anti")
    return pairs


RANGE_JOIN_PARTS = 64


def live_silos(tables) -> DataFrame:
    """Each silo once, with the earliest block it is listed as live at."""
    return tables.silo_markets.groupBy("silo_address").agg(F.min("block_live").alias("block_live"))


def live_pairs(blocks: DataFrame, silos: DataFrame) -> DataFrame:
    """``blocks(block, ...)`` with each of ``silos(silo_address, block_live)`` that was live before the block.

    The blocks are dealt over ``RANGE_JOIN_PARTS`` parts and each part meets the
    whole silo list, so the range condition ``block > block_live`` is tested in an
    equi-join that any number of silos can take.  The few blocks are spread over as many
    tasks, because each of them becomes a row per silo.
    """
    blocks = blocks.withColumn("part", F.expr(f"pmod(hash(block), {RANGE_JOIN_PARTS})")).repartition(RANGE_JOIN_PARTS, "part")
    silos = silos.selectExpr("silo_address", "block_live", f"explode(sequence(0, {RANGE_JOIN_PARTS - 1})) AS part")
    return blocks.join(silos, "part").where("block > block_live")


def silo_pending(tables, start: dt.datetime = DEFAULT_START, by_market: bool = False) -> DataFrame:
    """Each silo from the market list at every pending block after it went live.

    The result is exactly the work list, one row per (silo, block).  With
    ``by_market`` each (silo, block) pair is checked on its own.
    """
    done = tables.silo_raw.limit(0) if by_market else tables.silo_raw
    blocks = pending_blocks(tables, done, "block", start)
    pairs = live_pairs(blocks, live_silos(tables)).select("silo_address", "block", "hour")
    if by_market:
        have = tables.silo_raw.select("silo_address", "block").distinct()
        pairs = pairs.join(have, ["silo_address", "block"], "left_anti")
    return pairs


def silo_work_batches(tables) -> DataFrame:
    """One fetch batch per pending block with the sorted list of its silos."""
    work = silo_pending(tables)
    agg = work.groupBy("block").agg(
        F.min("hour").alias("hour"), F.sort_array(F.collect_set("silo_address")).alias("silos"))
    return agg.select("block", "hour", "silos", F.size("silos").cast("int").alias("silo_count"))


def compound_work_batches(tables, reg: Registry | None = None) -> DataFrame:
    """One fetch batch per pending block with the sorted list of its Compound markets."""
    agg = compound_pending(tables, reg).groupBy("block").agg(
        F.min("hour").alias("hour"), F.sort_array(F.collect_set("contract_address")).alias("markets"))
    return agg.select("block", "hour", "markets", F.size("markets").cast("int").alias("market_count"))


def pending_work_summary(tables, reg: Registry | None = None) -> DataFrame:
    """Pending blocks, work items and hour range per protocol; always five rows."""
    reg = reg or registry(tables)
    parts = [
        aave_pending(tables).select(F.lit("aave").alias("protocol"), "block", "hour"),
        compound_pending(tables, reg).select(F.lit("compound").alias("protocol"), "block", "hour"),
        dolomite_pending(tables).select(F.lit("dolomite").alias("protocol"), "block", "hour"),
        fluid_pending(tables).select(F.lit("fluid").alias("protocol"), "block", "hour"),
        silo_pending(tables).select(F.lit("silo").alias("protocol"), "block", "hour"),
    ]
    work = parts[0]
    for p in parts[1:]:
        work = work.unionByName(p)
    agg = work.groupBy("protocol").agg(
        F.count_distinct("block").alias("pending_blocks"), F.count(F.lit(1)).alias("work_items"),
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
    names = tables.spark.createDataFrame([(p,) for p in PROTOCOLS], "protocol string")
    out = names.join(agg, "protocol", "left")
    return out.select(
        "protocol",
        F.coalesce(F.col("pending_blocks"), F.lit(0)).cast("bigint").alias("pending_blocks"),
        F.coalesce(F.col("work_items"), F.lit(0)).cast("bigint").alias("work_items"),
        "first_hour", "last_hour")


# Reference SQL (DuckDB dialect) for the queries above.
AAVE_PENDING_SQL = """
SELECT first_block AS block, min(hour) AS hour FROM hourly_blocks
WHERE first_block NOT IN (SELECT block FROM aave_raw WHERE block IS NOT NULL) GROUP BY 1
"""

DOLOMITE_PENDING_SQL = """
SELECT first_block AS block, min(hour) AS hour FROM hourly_blocks
WHERE hour >= TIMESTAMP '2024-01-01' AND first_block NOT IN (SELECT block FROM dolomite_raw WHERE block IS NOT NULL)
GROUP BY 1
"""

FLUID_PENDING_SQL = """
SELECT first_block AS block, min(hour) AS hour FROM hourly_blocks
WHERE hour > TIMESTAMP '2025-01-01' AND first_block NOT IN (SELECT block FROM fluid_vault_raw WHERE block IS NOT NULL)
GROUP BY 1
"""

_BLOCKS_FROM_2024 = """(SELECT first_block AS block, min(hour) AS hour FROM hourly_blocks GROUP BY 1
   HAVING max(hour) >= TIMESTAMP '2024-01-01')"""

COMPOUND_PENDING_SQL = f"""
SELECT m.symbol AS market_name, m.address AS contract_address, b.block, b.hour
FROM {_BLOCKS_FROM_2024} b
JOIN market_registry m ON m.protocol = 'compound' AND m.kind = 'comet' AND b.block > m.start_block
WHERE b.block NOT IN (SELECT block_number FROM compound_raw WHERE block_number IS NOT NULL)
"""

SILO_PENDING_SQL = f"""
SELECT DISTINCT m.silo_address, b.block, b.hour
FROM {_BLOCKS_FROM_2024} b JOIN silo_markets m ON b.block > m.block_live
WHERE b.block NOT IN (SELECT block FROM silo_raw WHERE block IS NOT NULL)
"""

SILO_WORK_BATCHES_SQL = f"""WITH p AS ({SILO_PENDING_SQL})
SELECT block, min(hour) AS hour, list_sort(list(DISTINCT silo_address)) AS silos,
       CAST(count(DISTINCT silo_address) AS INT) AS silo_count
FROM p GROUP BY block
"""

COMPOUND_WORK_BATCHES_SQL = f"""WITH p AS ({COMPOUND_PENDING_SQL})
SELECT block, min(hour) AS hour, list_sort(list(DISTINCT contract_address)) AS markets,
       CAST(count(DISTINCT contract_address) AS INT) AS market_count
FROM p GROUP BY block
"""

PENDING_WORK_SUMMARY_SQL = f"""WITH w AS (
  SELECT 'aave' AS protocol, block, hour FROM ({AAVE_PENDING_SQL})
  UNION ALL SELECT 'compound', block, hour FROM ({COMPOUND_PENDING_SQL})
  UNION ALL SELECT 'dolomite', block, hour FROM ({DOLOMITE_PENDING_SQL})
  UNION ALL SELECT 'fluid', block, hour FROM ({FLUID_PENDING_SQL})
  UNION ALL SELECT 'silo', block, hour FROM ({SILO_PENDING_SQL})),
p AS (SELECT unnest(['aave', 'compound', 'dolomite', 'fluid', 'silo']) AS protocol)
SELECT p.protocol, count(DISTINCT w.block) AS pending_blocks, count(w.block) AS work_items,
       min(w.hour) AS first_hour, max(w.hour) AS last_hour
FROM p LEFT JOIN w USING (protocol) GROUP BY p.protocol
"""
