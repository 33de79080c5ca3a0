"""The market registry as a literal dimension.

The registry lists the handful of tokens, markets and contracts the jobs know
about.  It is read once per job and turned into literal lists and maps, so
that market filters become plain predicates that reach the Parquet scan and
attribute lookups become map expressions instead of joins.  Its size is
checked before it is read into the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five tracked stablecoins, by registry asset symbol.
STABLECOINS = ("USDC", "USDT", "USDC.e", "DAI", "GHO")

# Aave reserve symbols kept by the Aave summary (compared lower-cased).
AAVE_SYMBOLS = ("usdc", "usdt", "dai", "gho", "usdc.e")

# Fluid markets: lending-token symbols without their leading "f".
FLUID_MARKETS = ("USDC", "USDT")


@dataclass(frozen=True)
class Entry:
    protocol: str
    kind: str
    address: str
    symbol: str | None
    underlying: str | None
    decimals: int | None
    market_id: int | None
    start_block: int | None

    @property
    def key(self) -> str:
        return self.address.lower()


class Registry:
    def __init__(self, entries: list[Entry]):
        self.entries = entries

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Registry":
        rows = df.collect()
        seen: set = set()
        entries = []
        for r in rows:
            e = Entry(r["protocol"], r["kind"], r["address"], r["symbol"], r["underlying"],
                      r["decimals"], r["market_id"], r["start_block"])
            if e not in seen:
                seen.add(e)
                entries.append(e)
        return cls(entries)

    def of(self, protocol: str, kind: str) -> list[Entry]:
        return [e for e in self.entries if e.protocol == protocol and e.kind == kind]

    def one(self, protocol: str, kind: str) -> Entry:
        found = self.of(protocol, kind)
        if len(found) != 1:
            raise ValueError(f"expected one {protocol}/{kind} registry row, found {len(found)}")
        return found[0]

    def asset(self, symbol: str) -> Entry:
        found = [e for e in self.of("asset", "token") if e.symbol == symbol]
        if len(found) != 1:
            raise ValueError(f"expected one asset token {symbol}, found {len(found)}")
        return found[0]

    def stablecoins(self) -> list[Entry]:
        return [self.asset(s) for s in STABLECOINS]

    def protocol_of_contract(self) -> dict[str, str]:
        """Lower-cased address to protocol; protocol rows win over asset rows."""
        out: dict[str, str] = {}
        for e in sorted(self.entries, key=lambda e: (e.protocol == "asset", e.protocol, e.kind)):
            out.setdefault(e.key, e.protocol)
        return out


def sql_literal(v) -> str:
    """A Spark SQL literal for a str, int or None."""
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return f"{v}L" if abs(v) > 2**31 - 1 else str(v)
    text = str(v).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def sql_in(expr: str, values) -> str:
    """``expr IN (...)`` as SQL text; false for an empty list."""
    values = list(values)
    if not values:
        return "false"
    return f"{expr} IN ({', '.join(sql_literal(v) for v in values)})"


def sql_map(expr: str, pairs: dict) -> str:
    """Lookup of ``expr`` in a literal map, as SQL text; NULL for a missing key."""
    if not pairs:
        return "CAST(NULL AS STRING)"
    body = ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in pairs.items())
    return f"map({body})[{expr}]"


def literal_map(pairs: dict) -> Column:
    """A map literal, for lookups by a column: ``literal_map(d)[col]``."""
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs.items()))


def registry(tables) -> Registry:
    return tables.registry
