"""Small made-up tables for tests: invented addresses and values, not real markets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lending_rates.sources.tables import SCHEMAS, spark_schema, table_path

# Invented token and contract addresses (made up for the tests).
USDC = "0x00000000000000000000000000000000000000a1"
USDT = "0x00000000000000000000000000000000000000a2"
USDCE = "0x00000000000000000000000000000000000000a3"
DAI = "0x00000000000000000000000000000000000000a4"
GHO = "0x00000000000000000000000000000000000000a5"
USDE = "0x00000000000000000000000000000000000000a6"
COMET = "0x00000000000000000000000000000000000000c1"
POOL = "0x00000000000000000000000000000000000000b0"
ATOKEN = "0x00000000000000000000000000000000000000b1"
DEBT = "0x00000000000000000000000000000000000000b2"
MARGIN = "0x00000000000000000000000000000000000000d0"
LENS = "0x00000000000000000000000000000000000000e0"
SILO = "0x00000000000000000000000000000000000000f1"
BLOCK = 1_000
HOUR = dt.datetime(2025, 1, 10, 5, 0)

REGISTRY = [
    ("asset", "token", USDC, "USDC", USDC, 6, None, None),
    ("asset", "token", USDT, "USDT", USDT, 6, None, None),
    ("asset", "token", USDCE, "USDC.e", USDCE, 6, None, None),
    ("asset", "token", DAI, "DAI", DAI, 18, None, None),
    ("asset", "token", GHO, "GHO", GHO, 18, None, None),
    ("asset", "token", USDE, "USDe", USDE, 18, None, None),
    ("aave", "reserve", USDC, "usdc", USDC, 6, None, 10),
    ("aave", "deposit_token", ATOKEN, "aUSDC", USDC, 6, None, None),
    ("aave", "debt_token", DEBT, "variableDebtUSDC", USDC, 6, None, None),
    ("aave", "pool", POOL, None, None, None, None, None),
    ("compound", "comet", COMET, "USDC", USDC, 6, None, 500),
    ("dolomite", "margin", MARGIN, None, None, None, None, None),
    ("dolomite", "market", DAI, "DAI", DAI, 18, 1, None),
    ("silo", "lens", LENS, None, USDCE, 6, None, None),
]


def E(x: int | str, n: int = 0) -> Decimal:
    """x × 10^n as an exact decimal."""
    return Decimal(f"{x}{'0' * n}")


def write(spark, root: str, name: str, rows: list[tuple]) -> None:
    """Write (or rewrite) a table in a folder the test itself created."""
    spark.createDataFrame(rows, spark_schema(name)).write.mode("overwrite").parquet(table_path(root, name))


def empty_tables(spark, root: str, names) -> None:
    for name in names:
        write(spark, root, name, [])


def calendar_rows(blocks_hours):
    return [(int(h.replace(tzinfo=dt.timezone.utc).timestamp()), h, b) for b, h in blocks_hours]


def base_folder(spark, root: str) -> None:
    """Registry, a one-hour calendar and empty raw tables."""
    write(spark, root, "market_registry", REGISTRY)
    write(spark, root, "hourly_blocks", calendar_rows([(BLOCK, HOUR)]))
    empty_tables(spark, root, [n for n in SCHEMAS if n not in ("market_registry", "hourly_blocks")])
