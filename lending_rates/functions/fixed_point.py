"""Fixed-point on-chain integers to floating-point measures.

Raw balances and rates are unsigned integers with an implied power-of-ten
scale.  Every operand is cast to double before any arithmetic: decimal
products of these values overflow 38 digits, and decimal division silently
keeps only six fractional places.  Divisions that can meet a zero use
``try_divide`` and give NULL, never infinity.

The helpers return Spark SQL text, so a whole projection is sent to the JVM
as one ``selectExpr`` and analyzed once; :func:`col` turns text into a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_YEAR = 31_536_000.0  # 365-day year, for per-second base rates
SECONDS_PER_DAY = 86_400.0
DAYS_PER_YEAR_REWARDS = 365.25  # reward emissions use a 365.25-day year
HOURS_PER_YEAR = 8_760.0


def ten(n: int) -> str:
    """10^n as an exact double literal."""
    return f"1.0E{n}"


def dbl(c: str) -> str:
    return f"CAST({c} AS DOUBLE)"


def scaled(c: str, exponent: int) -> str:
    """Remove a constant scale: ``c / 10^exponent`` in double precision."""
    return f"({dbl(c)} / {ten(exponent)})"


def token_units(c: str, decimals: str) -> str:
    """Remove a per-row token scale: ``c / 10^decimals``."""
    return f"({dbl(c)} / POWER(10.0D, {decimals}))"


def safe_div(a: str, b: str) -> str:
    """``a / b``, NULL when ``b`` is zero or NULL."""
    return f"try_divide({a}, {b})"


def col(sql: str) -> Column:
    return F.expr(sql)
