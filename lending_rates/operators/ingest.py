"""Ingest jobs: decode landed reads for pending work and append complete blocks.

Each job finds its pending work with an anti-join against the raw table it
appends to, restricts ``call_results`` to those blocks before decoding (a
semi-join ahead of the shuffle), and keeps a block only when every market
of its work decoded completely.  Appending goes through
:func:`~lending_rates.sources.sinks.append_rows`, so a block is written whole
in one job, and a rerun finds nothing left to add.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lending_rates.operators import backfill, snapshots
from lending_rates.sources.registry import Registry, registry
from lending_rates.sources.sinks import append_rows
from lending_rates.sources.tables import conform


def _complete_blocks(work: DataFrame, reads: DataFrame, keys: list[str]) -> DataFrame:
    """Work rows joined to their reads, kept only where every row of the block is good."""
    j = work.join(reads, keys, "left")
    w = Window.partitionBy("block")
    j = j.withColumn("_bad", F.sum(F.when(F.coalesce(F.col("_good"), F.lit(False)), 0).otherwise(1)).over(w))
    return j.filter(F.col("_bad") == 0)


def aave_ingest_rows(tables, reg: Registry | None = None) -> DataFrame:
    reg = reg or registry(tables)
    return snapshots.aave_snapshot(tables, reg, blocks=backfill.aave_pending(tables))


def compound_ingest_rows(tables, reg: Registry | None = None,
                         start: dt.datetime = backfill.DEFAULT_START) -> DataFrame:
    reg = reg or registry(tables)
    work = backfill.compound_pending(tables, reg, start).select(
        F.lower("contract_address").alias("_contract"), "block")
    reads = snapshots.compound_market_reads(tables, reg, blocks=work).drop("market", "block_number")
    done = _complete_blocks(work, reads, ["block", "_contract"])
    comets = reg.of("compound", "comet")
    spell = F.create_map(*[x for e in comets for x in (F.lit(e.key), F.lit(e.address))])
    return conform(done.withColumns({"market": spell[F.col("_contract")], "block_number": F.col("block")}),
                   "compound_raw")


def dolomite_ingest_rows(tables, reg: Registry | None = None,
                         start: dt.datetime = backfill.DEFAULT_START) -> DataFrame:
    reg = reg or registry(tables)
    return snapshots.dolomite_snapshot(tables, reg, blocks=backfill.dolomite_pending(tables, start))


def silo_ingest_rows(tables, reg: Registry | None = None,
                     start: dt.datetime = backfill.DEFAULT_START) -> DataFrame:
    reg = reg or registry(tables)
    work = backfill.silo_pending(tables, start).select(
        "silo_address", F.lower("silo_address").alias("_silo"), "block")
    reads = snapshots.silo_reads(tables, reg, blocks=work)
    done = _complete_blocks(work, reads, ["block", "_silo"])
    return conform(done, "silo_raw")


def _absent_vaults(tables, pending: DataFrame) -> DataFrame:
    """Vault rows of ``pending`` blocks beyond those that the raw table has of the same vault and block."""
    read = tables.call_results.select("block").distinct()
    have = tables.fluid_vault_raw.join(read, "block", "left_semi").groupBy("block", "vault").agg(
        F.count(F.lit(1)).alias("_have"))
    nth = F.row_number().over(Window.partitionBy("block", "vault").orderBy("_page", "_pos"))
    listed = snapshots.fluid_vault_listings(tables, pending).withColumn("_nth", nth)
    return conform(listed.join(have, ["block", "vault"], "left").where("_nth > coalesce(_have, 0)"), "fluid_vault_raw")


def fluid_ingest_rows(tables, reg: Registry | None = None, start: dt.datetime = backfill.FLUID_START,
                      done: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(lending-token rows, vault rows) for pending Fluid blocks, each table judged on its own.

    Blocks in the vault table are done.  Where reads of a block can arrive after its
    first vault rows were written, ``done`` lists the finished blocks instead, and
    the others get the rows that each table lacks.
    """
    pending = backfill.fluid_pending(tables, start, done)
    vaults = snapshots.fluid_vault_snapshot(tables, blocks=pending) if done is None else _absent_vaults(tables, pending)
    have_tokens = tables.fluid_ftoken_raw.select("block").filter(F.col("block").isNotNull()).distinct()
    token_blocks = pending.join(have_tokens, "block", "left_anti")
    tokens = snapshots.fluid_ftoken_snapshot(tables, blocks=token_blocks)
    return tokens, vaults


def rows_written(appended: DataFrame, table: str, block_col: str = "block") -> DataFrame:
    """Per block, how many rows an append wrote."""
    return appended.groupBy(F.col(block_col).alias("block")).agg(
        F.count(F.lit(1)).alias("rows_written")).select(
        F.lit(table).alias("table_name"), "block", F.col("rows_written").cast("bigint"))


# ---------------------------------------------------------------- appending runs

def _target(tables, target_root: str | None, *names: str):
    """Tables whose raw tables are read from the folder they are appended to."""
    if target_root is None:
        return tables, tables.root
    from lending_rates.sources.tables import Tables
    target = Tables(tables.spark, target_root)
    return tables.with_tables(**{n: target.read(n) for n in names}), target_root


def run_aave_ingest(tables, target_root: str | None = None) -> DataFrame:
    t, root = _target(tables, target_root, "aave_raw")
    return append_rows(aave_ingest_rows(t), root, "aave_raw")


def run_compound_ingest(tables, target_root: str | None = None) -> DataFrame:
    t, root = _target(tables, target_root, "compound_raw")
    return append_rows(compound_ingest_rows(t), root, "compound_raw")


def run_dolomite_ingest(tables, target_root: str | None = None) -> DataFrame:
    t, root = _target(tables, target_root, "dolomite_raw")
    return append_rows(dolomite_ingest_rows(t), root, "dolomite_raw")


def run_silo_ingest(tables, target_root: str | None = None) -> DataFrame:
    t, root = _target(tables, target_root, "silo_raw")
    return append_rows(silo_ingest_rows(t), root, "silo_raw")


def run_fluid_ingest(tables, target_root: str | None = None) -> DataFrame:
    """Append both Fluid tables; report rows written per table and block.

    Lending tokens are appended first: the vault table decides which blocks
    are pending, so a stop between the two appends leaves the block pending
    and the rerun completes only the vault side.
    """
    t, root = _target(tables, target_root, "fluid_ftoken_raw", "fluid_vault_raw")
    tokens, vaults = fluid_ingest_rows(t)
    wrote_tokens = append_rows(tokens, root, "fluid_ftoken_raw")
    wrote_vaults = append_rows(vaults, root, "fluid_vault_raw")
    return rows_written(wrote_tokens, "fluid_ftoken_raw").unionByName(
        rows_written(wrote_vaults, "fluid_vault_raw"))


# Reference SQL (DuckDB dialect): the rows each ingest appends to a raw table
# that starts as given.
AAVE_INGEST_SQL = f"""WITH s AS ({snapshots.AAVE_SNAPSHOT_SQL}), p AS ({backfill.AAVE_PENDING_SQL})
SELECT * FROM s WHERE block IN (SELECT block FROM p)
"""

DOLOMITE_INGEST_SQL = f"""WITH s AS ({snapshots.DOLOMITE_SNAPSHOT_SQL}), p AS ({backfill.DOLOMITE_PENDING_SQL})
SELECT * FROM s WHERE block IN (SELECT block FROM p)
"""

COMPOUND_INGEST_SQL = f"""WITH s AS ({snapshots.COMPOUND_SNAPSHOT_SQL}), p AS ({backfill.COMPOUND_PENDING_SQL}),
w AS (SELECT block, count(*) AS n FROM p GROUP BY 1),
g AS (SELECT block_number AS block, count(*) AS n FROM s GROUP BY 1)
SELECT s.* FROM s JOIN w ON s.block_number = w.block JOIN g ON g.block = w.block AND g.n = w.n
"""

SILO_INGEST_SQL = f"""WITH s AS ({snapshots.SILO_SNAPSHOT_SQL}), p AS ({backfill.SILO_PENDING_SQL}),
j AS (SELECT p.silo_address, p.block, s.borrow_apy, s.deposit_apy, s.total_borrow_amount_with_interest,
             s.total_deposits_with_interest, s.block IS NOT NULL AS good
      FROM p LEFT JOIN s ON s.silo_address = lower(p.silo_address) AND s.block = p.block),
c AS (SELECT block FROM j GROUP BY 1 HAVING bool_and(good))
SELECT silo_address, borrow_apy, deposit_apy, total_borrow_amount_with_interest, total_deposits_with_interest, block
FROM j WHERE block IN (SELECT block FROM c)
"""

FLUID_INGEST_SQL = f"""WITH v AS ({snapshots.FLUID_VAULT_SNAPSHOT_SQL}), f AS ({snapshots.FLUID_FTOKEN_SNAPSHOT_SQL}),
p AS ({backfill.FLUID_PENDING_SQL})
SELECT 'fluid_ftoken_raw' AS table_name, block, count(*) AS rows_written FROM f
WHERE block IN (SELECT block FROM p) AND block NOT IN (SELECT block FROM fluid_ftoken_raw WHERE block IS NOT NULL)
GROUP BY block
UNION ALL
SELECT 'fluid_vault_raw' AS table_name, block, count(*) AS rows_written FROM v
WHERE block IN (SELECT block FROM p) GROUP BY block
"""
