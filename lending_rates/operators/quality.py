"""Data-quality reports over the raw snapshot tables and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lending_rates.functions.fixed_point import scaled
from lending_rates.operators.protocols import compound_rows
from lending_rates.sources.registry import Registry, registry
from lending_rates.sources.tables import BLOCK_COLUMN, RAW_TABLES

# The market key of each raw table (lower-cased when text).
MARKET_COLUMN = {
    "aave_raw": "underlyingAsset", "compound_raw": "market", "dolomite_raw": "asset_index",
    "fluid_ftoken_raw": "symbol", "fluid_vault_raw": "vault", "silo_raw": "silo_address",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_snapshots(tables) -> DataFrame:
    """Raw (market, block) keys stored more than once."""
    parts = []
    for name in RAW_TABLES:
        df = tables.read(name)
        full = F.struct(*[F.col(c) for c in df.columns])
        key = F.lower(F.col(MARKET_COLUMN[name]).cast("string"))
        per = df.groupBy(key.alias("market"), F.col(BLOCK_COLUMN[name]).alias("block")).agg(
            F.count(F.lit(1)).alias("copies"), F.count_distinct(full).alias("distinct_rows"))
        parts.append(per.filter(F.col("copies") > 1).select(
            F.lit(name).alias("table_name"), "market", "block",
            F.col("copies").cast("bigint"), F.col("distinct_rows").cast("bigint")))
    return _union(parts)


def orphan_snapshots(tables) -> DataFrame:
    """Raw blocks that no calendar hour points to, with their row counts."""
    cal = tables.hourly_blocks.select(F.col("first_block").alias("block"))
    parts = []
    for name in RAW_TABLES:
        per = tables.read(name).groupBy(F.col(BLOCK_COLUMN[name]).alias("block")).agg(
            F.count(F.lit(1)).alias("rows"))
        parts.append(per.join(cal, "block", "left_anti").select(
            F.lit(name).alias("table_name"), "block", F.col("rows").cast("bigint")))
    return _union(parts)


def coverage_report(tables) -> DataFrame:
    """Per raw table and calendar day: calendar blocks already present in the table."""
    cal = tables.hourly_blocks.select(F.to_date("hour").alias("day"), F.col("first_block").alias("block")).distinct()
    parts = []
    for name in RAW_TABLES:
        present = tables.read(name).select(F.col(BLOCK_COLUMN[name]).alias("block")).distinct().withColumn(
            "_present", F.lit(1))
        per = cal.join(present, "block", "left").groupBy("day").agg(
            F.count(F.lit(1)).alias("calendar_blocks"),
            F.coalesce(F.sum("_present"), F.lit(0)).alias("present_blocks"))
        parts.append(per.select(
            F.lit(name).alias("table_name"), "day", F.col("calendar_blocks").cast("bigint"),
            F.col("present_blocks").cast("bigint"),
            (F.col("present_blocks") / F.col("calendar_blocks")).alias("coverage")))
    return _union(parts)


def unnamed_silos(tables) -> DataFrame:
    """Silos with snapshots but no entry in the silo market list (exact match)."""
    named = tables.silo_markets.select("silo_address")
    per = tables.silo_raw.groupBy("silo_address").agg(
        F.count(F.lit(1)).alias("rows"), F.min("block").alias("first_block"),
        F.max("block").alias("last_block"))
    return per.join(named, "silo_address", "left_anti").select(
        "silo_address", F.col("rows").cast("bigint"), "first_block", "last_block")


def compound_utilization_check(tables, reg: Registry | None = None, tolerance: float = 0.001) -> DataFrame:
    """Compound snapshots whose stored utilization disagrees with borrow / supply."""
    reg = reg or registry(tables)
    rows = compound_rows(tables, reg).distinct()
    out = rows.selectExpr(
        "market_name", "block_number", f"{scaled('get_utilization', 18)} AS stored",
        "try_divide(CAST(total_borrow AS DOUBLE), CAST(total_supply AS DOUBLE)) AS computed")
    out = out.withColumn("diff", F.expr("stored - computed"))
    return out.where(f"computed IS NULL OR abs(diff) > {float(tolerance)}")


# Reference SQL (DuckDB dialect) for the queries above.
_RAW = [("aave_raw", "block", "lower(underlyingAsset)"), ("compound_raw", "block_number", "lower(market)"),
        ("dolomite_raw", "block", "CAST(asset_index AS VARCHAR)"), ("fluid_ftoken_raw", "block", "lower(symbol)"),
        ("fluid_vault_raw", "block", "lower(vault)"), ("silo_raw", "block", "lower(silo_address)")]

DUPLICATE_SNAPSHOTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {k} AS market, {b} AS block, count(*) AS copies,
       count(DISTINCT r) AS distinct_rows
FROM (SELECT *, {t} AS r FROM {t}) GROUP BY 2, 3 HAVING count(*) > 1""" for t, b, k in _RAW)

ORPHAN_SNAPSHOTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {b} AS block, count(*) AS rows FROM {t}
WHERE {b} NOT IN (SELECT first_block FROM hourly_blocks) GROUP BY 2""" for t, b, _ in _RAW)

COVERAGE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, c.day, count(*) AS calendar_blocks,
       count(p.block) AS present_blocks, count(p.block) / count(*) AS coverage
FROM (SELECT DISTINCT CAST(hour AS DATE) AS day, first_block FROM hourly_blocks) c
LEFT JOIN (SELECT DISTINCT {b} AS block FROM {t}) p ON p.block = c.first_block GROUP BY c.day""" for t, b, _ in _RAW)

UNNAMED_SILOS_SQL = """
SELECT silo_address, count(*) AS rows, min(block) AS first_block, max(block) AS last_block FROM silo_raw
WHERE silo_address NOT IN (SELECT silo_address FROM silo_markets WHERE silo_address IS NOT NULL) GROUP BY 1
"""

COMPOUND_UTILIZATION_CHECK_SQL = """
SELECT market_name, block_number, stored, computed, stored - computed AS diff
FROM (SELECT DISTINCT m.symbol AS market_name, c.*, CAST(c.get_utilization AS DOUBLE) / 1e18 AS stored,
             CAST(c.total_borrow AS DOUBLE) / NULLIF(CAST(c.total_supply AS DOUBLE), 0) AS computed
      FROM compound_raw c
      JOIN market_registry m ON m.protocol = 'compound' AND m.kind = 'comet' AND m.address = c.market)
WHERE computed IS NULL OR abs(stored - computed) > 0.001
"""

COMPACT_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_after""" for t, _, _ in _RAW)
