"""The five protocol summaries and their union, the canonical hourly table.

Each summary turns one protocol's raw snapshot rows into the canonical
11 columns: balances in token units and annual base and reward-adjusted
("net") rates.  Registry attributes are literal maps and lists, so market
filters reach the Parquet scan and the only join is the left join to the
hourly calendar, which Spark broadcasts when it is small.  Repeated raw rows,
and hours that share a block, repeat their output rows; nothing is
deduplicated and no sort is applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lending_rates.functions.fixed_point import (
    DAYS_PER_YEAR_REWARDS, SECONDS_PER_DAY, SECONDS_PER_YEAR, dbl, safe_div, scaled, ten, token_units,
)
from lending_rates.sources.registry import (
    AAVE_SYMBOLS, FLUID_MARKETS, Registry, registry, sql_in, sql_literal, sql_map,
)

CANONICAL = [
    "protocol", "hour", "block_number", "market_name", "debt_asset_address",
    "total_supply_f", "total_borrow_f", "supply_rate_f", "borrow_rate_f",
    "net_supply_rate_f", "net_borrow_rate_f",
]
MEASURES = CANONICAL[5:]
MARKET_KEY = ["protocol", "market_name", "debt_asset_address"]
_TYPES = {"protocol": "STRING", "hour": "TIMESTAMP", "block_number": "BIGINT",
          "market_name": "STRING", "debt_asset_address": "STRING", **{m: "DOUBLE" for m in MEASURES}}


def calendar(tables) -> DataFrame:
    """Calendar hours keyed by their first block."""
    return tables.hourly_blocks.selectExpr("first_block AS _cal_block", "hour")


def attach_hour(df: DataFrame, tables, block_col: str) -> DataFrame:
    """Left join to every calendar hour whose first block is the row's block.

    A block no hour points to keeps one row with a NULL hour; a block that
    serves several hours gives one row per hour.
    """
    cal = calendar(tables)
    return df.join(cal, df[block_col] == cal["_cal_block"], "left")


def _canonical(df: DataFrame, protocol: str, exprs: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    exprs = {"protocol": sql_literal(protocol), "hour": "hour", **exprs}
    return df.selectExpr(*[f"CAST({exprs[c]} AS {_TYPES[c]}) AS {c}" for c in CANONICAL], *keep)


def aave_summary(tables, reg: Registry | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Aave stablecoin reserves; variable debt only; net rates equal base rates.

    ``keep`` names raw columns to return beside the canonical ones.
    """
    raw = tables.aave_raw.where(sql_in("lower(symbol)", AAVE_SYMBOLS))
    supply_rate, borrow_rate = scaled("liquidityRate", 27), scaled("variableBorrowRate", 27)
    return _canonical(attach_hour(raw, tables, "block"), "aave", {
        "block_number": "block", "market_name": "symbol", "debt_asset_address": "underlyingAsset",
        "total_supply_f": token_units("totalSupply", "decimals"),
        "total_borrow_f": token_units("totalVariableDebt", "decimals"),
        "supply_rate_f": supply_rate, "borrow_rate_f": borrow_rate,
        "net_supply_rate_f": supply_rate, "net_borrow_rate_f": borrow_rate,
    }, keep)


def incentive_rate(speed: str, price: str, total_f: str) -> str:
    """Reward emissions as an annual rate: speed × 86400 × price / total × 365.25 / 10^23.

    The 10^23 is the 10^15 tracking-speed scale times the 10^8 price scale.
    NULL when the total is zero.
    """
    per_day = f"({dbl(speed)} * {SECONDS_PER_DAY} * {dbl(price)})"
    return f"({safe_div(per_day, total_f)} * {DAYS_PER_YEAR_REWARDS} / {ten(23)})"


def compound_rows(tables, reg: Registry) -> DataFrame:
    """compound_raw rows of registry markets (exact address match), with attributes."""
    comets = reg.of("compound", "comet")
    raw = tables.compound_raw.where(sql_in("market", [e.address for e in comets]))
    return raw.selectExpr(
        "*", f"{sql_map('market', {e.address: e.symbol for e in comets})} AS market_name",
        f"{sql_map('market', {e.address: e.underlying for e in comets})} AS underlying_token")


def compound_summary(tables, reg: Registry | None = None) -> DataFrame:
    """Compound markets: per-second rates annualized, rewards added to supply and taken from borrow."""
    reg = reg or registry(tables)
    supply_f, borrow_f = scaled("total_supply", 6), scaled("total_borrow", 6)
    supply_rate = f"({scaled('get_supply_rate', 18)} * {SECONDS_PER_YEAR})"
    borrow_rate = f"({scaled('get_borrow_rate', 18)} * {SECONDS_PER_YEAR})"
    inc_supply = incentive_rate("base_tracking_supply_speed", "get_price", supply_f)
    inc_borrow = incentive_rate("base_tracking_borrow_speed", "get_price", borrow_f)
    return _canonical(attach_hour(compound_rows(tables, reg), tables, "block_number"), "compound", {
        "block_number": "block_number", "market_name": "market_name",
        "debt_asset_address": "underlying_token",
        "total_supply_f": supply_f, "total_borrow_f": borrow_f,
        "supply_rate_f": supply_rate, "borrow_rate_f": borrow_rate,
        "net_supply_rate_f": f"{supply_rate} + {inc_supply}",
        "net_borrow_rate_f": f"{borrow_rate} - {inc_borrow}",
    })


def dolomite_summary(tables, reg: Registry | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Dolomite: balances are par × index; the supply rate is derived from utilization.

    ``keep`` names raw columns to return beside the canonical ones.
    """
    reg = reg or registry(tables)
    coins = reg.stablecoins()
    raw = tables.dolomite_raw.where(sql_in("lower(asset_address)", [e.key for e in coins])).selectExpr(
        "*", f"{sql_map('lower(asset_address)', {e.key: e.symbol for e in coins})} AS _symbol",
        f"{sql_map('lower(asset_address)', {e.key: e.decimals for e in coins})} AS _decimals")
    scale = "POWER(10.0D, _decimals)"
    supply_f = f"({dbl('supply_index')} * {dbl('supply_par')} / {ten(18)} / {scale})"
    borrow_f = f"({dbl('borrow_index')} * {dbl('borrow_par')} / {ten(18)} / {scale})"
    borrow_rate = f"({dbl('borrow_rate_per_second')} * {SECONDS_PER_DAY} * 365.0D / {ten(18)})"
    utilization = safe_div(borrow_f, supply_f)
    supply_rate = f"({borrow_rate} * {utilization} * {dbl('get_earnings_rate')} / {ten(18)})"
    return _canonical(attach_hour(raw, tables, "block"), "dolomite", {
        "block_number": "block", "market_name": "_symbol", "debt_asset_address": "asset_address",
        "total_supply_f": supply_f, "total_borrow_f": borrow_f,
        "supply_rate_f": supply_rate, "borrow_rate_f": borrow_rate,
        "net_supply_rate_f": supply_rate, "net_borrow_rate_f": borrow_rate,
    }, keep)


def fluid_debt_groups(tables, reg: Registry) -> DataFrame:
    """Vault debt of USDC and USDT per block, summed as doubles so that one huge vault cannot overflow.

    Only debt tokens spelled exactly as the registry addresses are kept.  The
    hot debt token is pre-aggregated map-side, so one token never lands in
    one task as raw rows.
    """
    tokens = {reg.asset(s).address: s for s in FLUID_MARKETS}
    vaults = tables.fluid_vault_raw.where(sql_in("debt_token", tokens))
    grouped = vaults.groupBy("block", "debt_token").agg(
        F.expr("sum(CAST(total_borrowed AS DOUBLE))").alias("sum_borrowed"),
        F.expr("sum(CAST(total_borrowed AS DOUBLE) * CAST(borrow_rate AS DOUBLE))").alias("sum_weighted"),
        F.expr("count(1)").alias("vaults"),
    )
    return grouped.selectExpr(
        "block", "debt_token", "vaults", "sum_borrowed", "sum_weighted",
        f"{sql_map('debt_token', tokens)} AS debt_token_name",
        f"{scaled('sum_borrowed', 6)} AS total_debt_f",
        f"{safe_div(dbl('sum_weighted'), dbl('sum_borrowed'))} / {ten(4)} AS rate")


def fluid_summary(tables, reg: Registry | None = None) -> DataFrame:
    """Fluid USDC and USDT: supply from lending tokens, borrow aggregated from vaults."""
    reg = reg or registry(tables)
    ftokens = tables.fluid_ftoken_raw.where(sql_in("substring(symbol, 2)", FLUID_MARKETS)).selectExpr(
        "*", "substring(symbol, 2) AS market_name")
    debt = fluid_debt_groups(tables, reg).selectExpr(
        "block AS _v_block", "debt_token_name AS _v_market", "total_debt_f", "rate", "true AS _matched")
    joined = ftokens.join(
        debt, (ftokens["block"] == debt["_v_block"]) & (ftokens["market_name"] == debt["_v_market"]), "left")
    supply_rate = f"({dbl('supplyRate')} / {ten(4)})"
    # A token with no vault group owes 0 at rate 0; a matched group whose debt
    # sums to zero keeps its NULL rate.
    borrow_f = "CASE WHEN _matched THEN total_debt_f ELSE 0.0D END"
    borrow_rate = "CASE WHEN _matched THEN rate ELSE 0.0D END"
    return _canonical(attach_hour(joined, tables, "block"), "fluid", {
        "block_number": "block", "market_name": "market_name", "debt_asset_address": "underlying",
        "total_supply_f": token_units("totalSupply", "decimals"), "total_borrow_f": borrow_f,
        "supply_rate_f": supply_rate, "borrow_rate_f": borrow_rate,
        "net_supply_rate_f": f"{supply_rate} + {scaled('rewardsRate', 14)}",
        "net_borrow_rate_f": borrow_rate,
    })


def silo_summary(tables, reg: Registry | None = None, debt_asset_symbol: str = "USDC") -> DataFrame:
    """Silo USDC.e balances per silo, named after the silo.

    Rows carry the registry address of ``debt_asset_symbol`` (native USDC by
    default, as the dashboards label them) although the balances read are
    USDC.e.
    """
    reg = reg or registry(tables)
    names = tables.silo_markets.selectExpr("silo_address AS _m_silo", "silo_name")
    raw = tables.silo_raw
    rows = raw.join(names, raw["silo_address"] == names["_m_silo"], "left")
    supply_rate, borrow_rate = scaled("deposit_apy", 18), scaled("borrow_apy", 18)
    return _canonical(attach_hour(rows, tables, "block"), "silo", {
        "block_number": "block", "market_name": "silo_name",
        "debt_asset_address": sql_literal(reg.asset(debt_asset_symbol).address),
        "total_supply_f": scaled("total_deposits_with_interest", 6),
        "total_borrow_f": scaled("total_borrow_amount_with_interest", 6),
        "supply_rate_f": supply_rate, "borrow_rate_f": borrow_rate,
        "net_supply_rate_f": supply_rate, "net_borrow_rate_f": borrow_rate,
    })


SUMMARIES = {
    "aave": aave_summary,
    "compound": compound_summary,
    "dolomite": dolomite_summary,
    "fluid": fluid_summary,
    "silo": silo_summary,
}


def all_markets(tables, reg: Registry | None = None) -> DataFrame:
    """Bag union of the five summaries, in canonical column order."""
    reg = reg or registry(tables)
    parts = [fn(tables, reg) for fn in SUMMARIES.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def dated_markets(tables, reg: Registry | None = None) -> DataFrame:
    """all_markets rows that have a calendar hour."""
    return all_markets(tables, reg).where("hour IS NOT NULL")


# Reference SQL (DuckDB dialect) over tables registered under their own
# names; each states what its query returns, for checking the plans above.
_CAL = "LEFT JOIN hourly_blocks h ON h.first_block = "

AAVE_SUMMARY_SQL = f"""
SELECT 'aave' AS protocol, h.hour, a.block AS block_number, a.symbol AS market_name,
       a.underlyingAsset AS debt_asset_address,
       CAST(a.totalSupply AS DOUBLE) / pow(10.0, a.decimals) AS total_supply_f,
       CAST(a.totalVariableDebt AS DOUBLE) / pow(10.0, a.decimals) AS total_borrow_f,
       CAST(a.liquidityRate AS DOUBLE) / 1e27 AS supply_rate_f,
       CAST(a.variableBorrowRate AS DOUBLE) / 1e27 AS borrow_rate_f,
       CAST(a.liquidityRate AS DOUBLE) / 1e27 AS net_supply_rate_f,
       CAST(a.variableBorrowRate AS DOUBLE) / 1e27 AS net_borrow_rate_f
FROM aave_raw a {_CAL}a.block
WHERE lower(a.symbol) IN ('usdc', 'usdt', 'dai', 'gho', 'usdc.e')
"""

COMPOUND_SUMMARY_SQL = f"""
SELECT 'compound' AS protocol, h.hour, c.block_number, m.symbol AS market_name,
       m.underlying AS debt_asset_address,
       CAST(c.total_supply AS DOUBLE) / 1e6 AS total_supply_f,
       CAST(c.total_borrow AS DOUBLE) / 1e6 AS total_borrow_f,
       CAST(c.get_supply_rate AS DOUBLE) / 1e18 * 31536000::DOUBLE AS supply_rate_f,
       CAST(c.get_borrow_rate AS DOUBLE) / 1e18 * 31536000::DOUBLE AS borrow_rate_f,
       CAST(c.get_supply_rate AS DOUBLE) / 1e18 * 31536000::DOUBLE
         + CAST(c.base_tracking_supply_speed AS DOUBLE) * 86400::DOUBLE * CAST(c.get_price AS DOUBLE)
           / NULLIF(CAST(c.total_supply AS DOUBLE) / 1e6, 0) * 365.25::DOUBLE / 1e23 AS net_supply_rate_f,
       CAST(c.get_borrow_rate AS DOUBLE) / 1e18 * 31536000::DOUBLE
         - CAST(c.base_tracking_borrow_speed AS DOUBLE) * 86400::DOUBLE * CAST(c.get_price AS DOUBLE)
           / NULLIF(CAST(c.total_borrow AS DOUBLE) / 1e6, 0) * 365.25::DOUBLE / 1e23 AS net_borrow_rate_f
FROM compound_raw c
JOIN market_registry m ON m.protocol = 'compound' AND m.kind = 'comet' AND m.address = c.market
{_CAL}c.block_number
"""

DOLOMITE_SUMMARY_SQL = f"""
WITH coins AS (
  SELECT lower(address) AS k, symbol, decimals FROM market_registry
  WHERE protocol = 'asset' AND kind = 'token' AND symbol IN ('USDC', 'USDT', 'USDC.e', 'DAI', 'GHO')),
d AS (
  SELECT r.*, c.symbol AS coin,
         CAST(r.supply_index AS DOUBLE) * CAST(r.supply_par AS DOUBLE) / 1e18 / pow(10.0, c.decimals) AS ts,
         CAST(r.borrow_index AS DOUBLE) * CAST(r.borrow_par AS DOUBLE) / 1e18 / pow(10.0, c.decimals) AS tb,
         CAST(r.borrow_rate_per_second AS DOUBLE) * 86400::DOUBLE * 365::DOUBLE / 1e18 AS br
  FROM dolomite_raw r JOIN coins c ON lower(r.asset_address) = c.k)
SELECT 'dolomite' AS protocol, h.hour, d.block AS block_number, d.coin AS market_name,
       d.asset_address AS debt_asset_address, d.ts AS total_supply_f, d.tb AS total_borrow_f,
       d.br * (d.tb / NULLIF(d.ts, 0)) * CAST(d.get_earnings_rate AS DOUBLE) / 1e18 AS supply_rate_f,
       d.br AS borrow_rate_f,
       d.br * (d.tb / NULLIF(d.ts, 0)) * CAST(d.get_earnings_rate AS DOUBLE) / 1e18 AS net_supply_rate_f,
       d.br AS net_borrow_rate_f
FROM d {_CAL}d.block
"""

FLUID_SUMMARY_SQL = f"""
WITH tokens AS (
  SELECT address, symbol FROM market_registry
  WHERE protocol = 'asset' AND kind = 'token' AND symbol IN ('USDC', 'USDT')),
v AS (
  SELECT v.block, t.symbol AS market_name, sum(v.total_borrowed) AS sb,
         sum(v.total_borrowed * v.borrow_rate) AS sw
  FROM fluid_vault_raw v JOIN tokens t ON v.debt_token = t.address GROUP BY 1, 2)
SELECT 'fluid' AS protocol, h.hour, f.block AS block_number, substring(f.symbol, 2) AS market_name,
       f.underlying AS debt_asset_address,
       CAST(f.totalSupply AS DOUBLE) / pow(10.0, f.decimals) AS total_supply_f,
       CASE WHEN v.block IS NULL THEN 0.0 ELSE CAST(v.sb AS DOUBLE) / 1e6 END AS total_borrow_f,
       CAST(f.supplyRate AS DOUBLE) / 1e4 AS supply_rate_f,
       CASE WHEN v.block IS NULL THEN 0.0
            ELSE CAST(v.sw AS DOUBLE) / NULLIF(CAST(v.sb AS DOUBLE), 0) / 1e4 END AS borrow_rate_f,
       CAST(f.supplyRate AS DOUBLE) / 1e4 + CAST(f.rewardsRate AS DOUBLE) / 1e14 AS net_supply_rate_f,
       CASE WHEN v.block IS NULL THEN 0.0
            ELSE CAST(v.sw AS DOUBLE) / NULLIF(CAST(v.sb AS DOUBLE), 0) / 1e4 END AS net_borrow_rate_f
FROM fluid_ftoken_raw f
LEFT JOIN v ON v.block = f.block AND v.market_name = substring(f.symbol, 2)
{_CAL}f.block
WHERE substring(f.symbol, 2) IN ('USDC', 'USDT')
"""

SILO_SUMMARY_SQL = f"""
SELECT 'silo' AS protocol, h.hour, s.block AS block_number, m.silo_name AS market_name,
       (SELECT address FROM market_registry WHERE protocol = 'asset' AND kind = 'token' AND symbol = 'USDC')
         AS debt_asset_address,
       CAST(s.total_deposits_with_interest AS DOUBLE) / 1e6 AS total_supply_f,
       CAST(s.total_borrow_amount_with_interest AS DOUBLE) / 1e6 AS total_borrow_f,
       CAST(s.deposit_apy AS DOUBLE) / 1e18 AS supply_rate_f,
       CAST(s.borrow_apy AS DOUBLE) / 1e18 AS borrow_rate_f,
       CAST(s.deposit_apy AS DOUBLE) / 1e18 AS net_supply_rate_f,
       CAST(s.borrow_apy AS DOUBLE) / 1e18 AS net_borrow_rate_f
FROM silo_raw s LEFT JOIN silo_markets m ON m.silo_address = s.silo_address
{_CAL}s.block
"""

ALL_MARKETS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (AAVE_SUMMARY_SQL, COMPOUND_SUMMARY_SQL, DOLOMITE_SUMMARY_SQL,
                                     FLUID_SUMMARY_SQL, SILO_SUMMARY_SQL))
