"""Stored snapshots against contract reads: rows that differ, and markets that a written block lacks.

Pending lists tell which blocks have no row at all.  Two faults stay invisible to
them: a stored value that is not what the contract returns at that block, and a block
that was written without some of its markets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lending_rates.operators import backfill, snapshots
from lending_rates.sources.registry import Registry, registry
from lending_rates.sources.sinks import append_rows, stage
from lending_rates.sources.tables import BLOCK_COLUMN, RAW_TABLES, SCHEMAS, Tables

SNAPSHOTS = {
    "aave_raw": snapshots.aave_snapshot, "compound_raw": snapshots.compound_snapshot,
    "dolomite_raw": snapshots.dolomite_snapshot, "fluid_ftoken_raw": snapshots.fluid_ftoken_snapshot,
    "fluid_vault_raw": snapshots.fluid_vault_snapshot, "silo_raw": snapshots.silo_snapshot,
}
# The column that names a row's market within its block.
MARKET_COLUMN = {
    "aave_raw": "underlyingAsset", "compound_raw": "market", "dolomite_raw": "asset_index",
    "fluid_ftoken_raw": "symbol", "fluid_vault_raw": "vault", "silo_raw": "silo_address",
}
# Aave's names are made by the snapshot, not read from a contract.
NOT_READ = {"aave_raw": ("name",)}


def _keys(table: str) -> list[str]:
    """SQL: a row's block and market, ignoring the case of addresses and symbols."""
    return [f"{BLOCK_COLUMN[table]} AS _block", f"lower(CAST({MARKET_COLUMN[table]} AS STRING)) AS _market"]


def _comparable(column: str, kind: str) -> str:
    return f"lower({column})" if kind == "string" else column


def verify_table(tables, reads, table: str, reg: Registry) -> DataFrame:
    """Snapshot rows of the contract reads ``reads`` that ``table`` lacks or stores otherwise.

    Stored copies of a row are first reduced to the set of values that each column
    has among them; a column differs when the value read is not in its set.
    """
    columns = {c: _comparable(c, kind) for c, kind in SCHEMAS[table]
               if c not in (BLOCK_COLUMN[table], MARKET_COLUMN[table], *NOT_READ.get(table, ()))}
    decoded = SNAPSHOTS[table](tables.with_tables(call_results=reads), reg).selectExpr(
        *_keys(table), *(f"{value} AS {c}" for c, value in columns.items()))
    # One array element per distinct value, as collected sets leave out NULL.
    stored = (tables.read(table).selectExpr(*_keys(table), *(f"array({value}) AS {c}" for c, value in columns.items()))
              .join(reads.selectExpr("block AS _block").distinct(), "_block", "left_semi")
              .groupBy("_block", "_market").agg(*(F.collect_set(c).alias(f"_{c}") for c in columns)))
    differs = ", ".join(f"CASE WHEN NOT array_contains(_{c}, array({c})) THEN '{c}' END" for c in sorted(columns))
    stored = stored.withColumnsRenamed({"_block": "_stored_block", "_market": "_stored_market"})
    found = decoded.join(stored, (F.col("_block") == F.col("_stored_block"))
                         & F.col("_market").eqNullSafe(F.col("_stored_market")), "left")
    return found.selectExpr(
        f"'{table}' AS table_name", "_block AS block", "_market AS market",
        "if(_stored_block IS NULL, 'missing', 'differs') AS status",
        f"if(_stored_block IS NULL, CAST(array() AS array<string>), array_compact(array({differs}))) AS fields").where(
        "status = 'missing' OR size(fields) > 0")


def verify_raw_tables(tables, reg: Registry | None = None, reads: DataFrame | None = None) -> DataFrame:
    """Every row of the six raw tables that repeated contract reads show to be missing or to differ.

    ``reads`` are the repeated reads, by default the table ``audit_reads``.
    """
    reg = reg or registry(tables)
    reads = tables.audit_reads if reads is None else reads
    parts = [verify_table(tables, reads, table, reg) for table in RAW_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- blocks written without some market

def _written_blocks(tables, table: str) -> DataFrame:
    """Calendar blocks that ``table`` has rows of."""
    stored = tables.read(table).selectExpr(f"{BLOCK_COLUMN[table]} AS block").distinct()
    return tables.hourly_blocks.selectExpr("first_block AS block").distinct().join(stored, "block", "left_semi")


def _registry_markets(blocks: DataFrame, markets: list[tuple[str | None, int | None]]) -> DataFrame:
    """Each block with the given ``(market, first block)`` that are live there."""
    known = sorted({(str(m).lower(), start) for m, start in markets if m is not None and start is not None})
    listed = F.array(*(F.struct(F.lit(m).alias("market"), F.lit(start).cast("bigint").alias("start")) for m, start in known))
    if not known:
        return blocks.selectExpr("block", "'' AS market").limit(0)
    return (blocks.select("block", F.explode(listed).alias("m")).where("block >= m.start")
            .selectExpr("block", "m.market AS market").distinct())


def expected_markets(tables, reg: Registry, table: str) -> DataFrame:
    """``(block, market)``: the markets that were live at each written block of ``table``."""
    blocks = _written_blocks(tables, table)
    if table == "silo_raw":
        return backfill.live_pairs(blocks, tables.silo_markets.where("silo_address IS NOT NULL")).selectExpr(
            "block", "lower(silo_address) AS market").distinct()
    return _registry_markets(blocks, {
        "aave_raw": lambda: [(e.address, e.start_block) for e in reg.of("aave", "reserve")],
        # A comet answers from the block after its launch.
        "compound_raw": lambda: [(e.address, e.start_block + 1) for e in reg.of("compound", "comet") if e.start_block is not None],
        "dolomite_raw": lambda: [(e.market_id, 0) for e in reg.of("dolomite", "market")],
        "fluid_ftoken_raw": lambda: [(e.symbol, 0) for e in reg.of("fluid", "ftoken")],
    }[table]())


REPAIRED = ("aave_raw", "compound_raw", "dolomite_raw", "fluid_ftoken_raw", "silo_raw")


def missing_markets(tables, reg: Registry, table: str) -> DataFrame:
    """``(block, market)``: live markets that a written block of ``table`` has no row of."""
    stored = tables.read(table).selectExpr(*_keys(table)).selectExpr("_block AS block", "_market AS market").distinct()
    return expected_markets(tables, reg, table).join(stored, ["block", "market"], "left_anti")


def _rows_for(tables, reg: Registry, table: str, missing: DataFrame) -> DataFrame:
    """The snapshot rows of ``missing`` markets that the landed reads give, spelled as the ingests spell them."""
    calls = tables.call_results.join(missing.select("block").distinct(), "block", "left_semi")
    rows = SNAPSHOTS[table](tables.with_tables(call_results=calls), reg)
    keyed = rows.selectExpr("*", *_keys(table))
    wanted = missing.selectExpr("block AS _block", "market AS _market")
    rows = keyed.join(wanted, ["_block", "_market"], "left_semi")
    if table == "silo_raw":
        spelled = tables.silo_markets.groupBy(F.lower("silo_address").alias("_market")).agg(
            F.min("silo_address").alias("_spelled"))
        rows = rows.join(spelled, "_market").withColumn("silo_address", F.col("_spelled"))
    return rows


def repair_partial_blocks(tables, target_root: str | None = None, reg: Registry | None = None) -> DataFrame:
    """Append landed rows of markets that written blocks lack; list all such markets, and whether they were filled.

    Missing markets are listed and saved before anything is appended.  A run that stops
    halfway leaves the other tables' markets missing, for the next run to fill.
    """
    reg = reg or registry(tables)
    root = target_root or tables.root
    target = Tables(tables.spark, root)
    tables = tables.with_tables(**{name: target.read(name) for name in REPAIRED})
    out = None
    for table in REPAIRED:
        missing = stage(missing_markets(tables, reg, table), f"repair/{table}")
        filled = append_rows(_rows_for(tables, reg, table, missing), root, table).selectExpr(*_keys(table)).distinct()
        filled = filled.selectExpr("_block AS block", "_market AS market", "true AS _filled")
        rows = missing.join(filled, ["block", "market"], "left").selectExpr(
            f"'{table}' AS table_name", "block", "market", "coalesce(_filled, false) AS filled")
        out = rows if out is None else out.unionByName(rows)
    return out


# Reference SQL (DuckDB dialect): the same comparison row by row, over the reference SQL of the snapshots.
def _verify_sql(table: str, snapshot: str) -> str:
    block, market = BLOCK_COLUMN[table], MARKET_COLUMN[table]
    kinds = {c: kind for c, kind in SCHEMAS[table] if c not in (block, market, *NOT_READ.get(table, ()))}
    same = {c: " IS NOT DISTINCT FROM ".join(_comparable(f"{side}.{c}", kind) for side in "rd") for c, kind in kinds.items()}
    faults = ", ".join(f"CASE WHEN NOT bool_or({same[c]}) THEN '{c}' END" for c in sorted(kinds))
    return f"""SELECT '{table}' AS table_name, d.{block} AS block, lower(CAST(d.{market} AS VARCHAR)) AS market,
  CASE WHEN count(r.{block}) = 0 THEN 'missing' ELSE 'differs' END AS status,
  CASE WHEN count(r.{block}) = 0 THEN CAST([] AS VARCHAR[]) ELSE list_filter([{faults}], lambda x: x IS NOT NULL) END AS fields
FROM (SELECT *, row_number() OVER () AS n FROM ({snapshot.replace('call_results', 'audit_reads')})) d
LEFT JOIN {table} r ON r.{block} = d.{block}
  AND lower(CAST(r.{market} AS VARCHAR)) IS NOT DISTINCT FROM lower(CAST(d.{market} AS VARCHAR))
GROUP BY d.n, d.{block}, d.{market}"""


VERIFY_RAW_TABLES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"({_verify_sql(table, getattr(snapshots, fn.__name__.upper() + '_SQL'))})" for table, fn in SNAPSHOTS.items()
) + ") WHERE status = 'missing' OR len(fields) > 0"
