"""Fluid vault and lending-token reports.

The vault table is the largest and grows with the number of vaults; one
debt token (USDC) holds a large share of its rows.  Every report groups by
block first, with map-side partial aggregation, so the hot token is split
across blocks and combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lending_rates.functions.fixed_point import dbl, safe_div, token_units
from lending_rates.operators.protocols import fluid_debt_groups
from lending_rates.sources.registry import Registry, registry


def fluid_debt_by_token(tables, reg: Registry | None = None) -> DataFrame:
    reg = reg or registry(tables)
    g = fluid_debt_groups(tables, reg)
    return g.select("block", "debt_token", "debt_token_name", "total_debt_f", "rate",
                    F.col("vaults").cast("bigint"))


def _per_vault(tables, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """SQL ``measures`` over the distinct rows of each vault, by block and ``keys``; addresses are lower-cased.

    Exact repeats have to be found among whole rows, which are wide.  They are shuffled
    and sorted once, by block first; everything after that walks the sorted rows and holds
    one vault at a time.  In a measure, ``_new`` is true on the first of equal rows.
    """
    table = tables.fluid_vault_raw
    rows = table.repartition("block").select(
        "block", *[F.lower(c).alias(f"_{c}") for c in (*keys, "vault")], *[c for c in table.columns if c != "block"])
    vault = f"PARTITION BY block, {', '.join(f'_{c}' for c in (*keys, 'vault'))}"
    ordered = f"({vault} ORDER BY {', '.join(c for c in table.columns if c != 'block')})"
    numbered = rows.selectExpr("*", f"row_number() OVER {ordered} AS _n", f"rank() OVER {ordered} AS _rank")
    per_vault = numbered.withColumn("_new", F.expr("_n = _rank")).selectExpr(
        "*", *[f"{sql} OVER ({vault}) AS {name}" for name, sql in measures.items()]).where("_n = 1")
    return per_vault.selectExpr("block", *[f"_{c} AS {c}" for c in (*keys, "vault")], *measures)


def vault_concentration(tables) -> DataFrame:
    """Largest vault, its share and the Herfindahl index per block and debt token."""
    per_vault = _per_vault(tables, ["debt_token"], {"debt": "sum(CASE WHEN _new THEN CAST(total_borrowed AS DOUBLE) END)"})
    agg = per_vault.groupBy("block", "debt_token").agg(
        F.count(F.lit(1)).alias("vaults"),
        F.sum("debt").alias("_total"),
        # Largest debt first, then the smallest address.
        F.min(F.struct((-F.col("debt")).alias("k"), F.col("vault").alias("v"), F.col("debt").alias("d"))).alias("_top"),
        F.sum(F.col("debt") * F.col("debt")).alias("_squares"),
    )
    return agg.selectExpr(
        "block", "debt_token", "CAST(vaults AS BIGINT) AS vaults", "_total AS total_debt", "_top.v AS top_vault",
        f"{safe_div('_top.d', '_total')} AS top_share", f"{safe_div('_squares', '_total * _total')} AS hhi")


def vault_debt_by_collateral(tables) -> DataFrame:
    """Vault debt per block and token pair: exact sums, distinct vaults, vaults owing zero.

    Vaults are counted by grouping per vault first (no ``count(DISTINCT)``
    expansion), so the whole report runs on the one shuffle by block.  A sum too
    large to store is NULL.
    """
    per_vault = _per_vault(tables, ["collateral_token", "debt_token"], {
        "_debt": "try_sum(CASE WHEN _new THEN total_borrowed END)", "_zero": "max(CAST(total_borrowed = 0 AS INT))"})
    agg = per_vault.groupBy("block", "collateral_token", "debt_token").agg(
        F.expr("count(1)").alias("vaults"), F.expr("if(count(_debt) = count(1), try_sum(_debt), NULL)").alias("total_borrowed"),
        F.expr("sum(_zero)").alias("zero_debt_vaults"))
    return agg.selectExpr("block", "collateral_token", "debt_token", "CAST(vaults AS BIGINT) AS vaults",
                          "CAST(total_borrowed AS DECIMAL(38,0)) AS total_borrowed",
                          "CAST(zero_debt_vaults AS BIGINT) AS zero_debt_vaults")


def ftoken_exchange_rate(tables) -> DataFrame:
    rows = tables.fluid_ftoken_raw.distinct()
    return rows.selectExpr(
        "symbol", "block",
        f"{token_units('totalAssets', 'decimals')} AS total_assets_f",
        f"{token_units('totalSupply', 'decimals')} AS total_shares_f",
        f"{safe_div(dbl('totalAssets'), dbl('totalSupply'))} AS exchange_rate")


# Reference SQL (DuckDB dialect) for the queries above.
FLUID_DEBT_BY_TOKEN_SQL = """
SELECT v.block, v.debt_token, t.symbol AS debt_token_name, CAST(sum(v.total_borrowed) AS DOUBLE) / 1e6 AS total_debt_f,
       CAST(sum(v.total_borrowed * v.borrow_rate) AS DOUBLE) / NULLIF(CAST(sum(v.total_borrowed) AS DOUBLE), 0) / 1e4
         AS rate,
       count(*) AS vaults
FROM fluid_vault_raw v
JOIN market_registry t ON t.protocol = 'asset' AND t.kind = 'token' AND t.symbol IN ('USDC', 'USDT')
  AND v.debt_token = t.address
GROUP BY 1, 2, 3
"""

_CLEAN = """(SELECT lower(vault) AS vault, total_borrowed, borrow_rate, lower(debt_token) AS debt_token,
          lower(collateral_token) AS collateral_token, block FROM (SELECT DISTINCT * FROM fluid_vault_raw))"""

VAULT_CONCENTRATION_SQL = f"""WITH pv AS (SELECT block, debt_token, vault, sum(total_borrowed) AS debt
                                 FROM {_CLEAN} GROUP BY ALL),
t AS (SELECT block, debt_token, sum(debt) AS total, count(*) AS vaults FROM pv GROUP BY ALL),
top AS (SELECT DISTINCT ON (block, debt_token) block, debt_token, vault, debt FROM pv
        ORDER BY block, debt_token, debt DESC, vault),
hh AS (SELECT pv.block, pv.debt_token,
              sum((CAST(pv.debt AS DOUBLE) / NULLIF(CAST(t.total AS DOUBLE), 0))
                  * (CAST(pv.debt AS DOUBLE) / NULLIF(CAST(t.total AS DOUBLE), 0))) AS hhi
       FROM pv JOIN t USING (block, debt_token) GROUP BY ALL)
SELECT t.block, t.debt_token, t.vaults, CAST(t.total AS DOUBLE) AS total_debt, top.vault AS top_vault,
       CAST(top.debt AS DOUBLE) / NULLIF(CAST(t.total AS DOUBLE), 0) AS top_share, hh.hhi
FROM t JOIN top USING (block, debt_token) JOIN hh USING (block, debt_token)
"""

VAULT_DEBT_BY_COLLATERAL_SQL = f"""
SELECT block, collateral_token, debt_token, count(DISTINCT vault) AS vaults, sum(total_borrowed) AS total_borrowed,
       count(DISTINCT CASE WHEN total_borrowed = 0 THEN vault END) AS zero_debt_vaults
FROM {_CLEAN} GROUP BY 1, 2, 3
"""

FTOKEN_EXCHANGE_RATE_SQL = """
SELECT symbol, block, CAST(totalAssets AS DOUBLE) / pow(10.0, decimals) AS total_assets_f,
       CAST(totalSupply AS DOUBLE) / pow(10.0, decimals) AS total_shares_f,
       CAST(totalAssets AS DOUBLE) / NULLIF(CAST(totalSupply AS DOUBLE), 0) AS exchange_rate
FROM (SELECT DISTINCT * FROM fluid_ftoken_raw)
"""
