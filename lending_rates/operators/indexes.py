"""Rate indexes and cross-market aggregates over the canonical table.

The supply rate index of an hour is the supply-weighted mean net supply rate
of all markets that hour; the borrow rate index is the debt-weighted mean net
borrow rate.  All aggregates here are hash aggregates with map-side partial
aggregation, so a hot hour or stablecoin is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lending_rates.operators.protocols import ALL_MARKETS_SQL, all_markets, dated_markets
from lending_rates.sources.registry import Registry, registry, sql_map

E = F.expr


def _weighted(rate: str, weight: str) -> tuple[str, str]:
    """SQL sums of rate × weight and of weight over rows where both are set."""
    both = f"{rate} IS NOT NULL AND {weight} IS NOT NULL"
    return (f"sum(CASE WHEN {both} THEN {rate} * {weight} END)",
            f"sum(CASE WHEN {both} THEN {weight} END)")


def _index(rows: DataFrame, rate: str, weight: str, index_name: str, total_name: str) -> DataFrame:
    rows = rows.where(f"hour IS NOT NULL AND {rate} IS NOT NULL AND {weight} IS NOT NULL")
    agg = rows.groupBy("hour").agg(E(f"sum({rate} * {weight})").alias("_w"), E(f"sum({weight})").alias(total_name))
    return agg.selectExpr("hour", f"try_divide(_w, {total_name}) AS {index_name}", total_name)


def supply_rate_index(tables, reg: Registry | None = None, markets: DataFrame | None = None) -> DataFrame:
    rows = markets if markets is not None else all_markets(tables, reg)
    return _index(rows, "net_supply_rate_f", "total_supply_f", "supply_rate_index", "total_supply")


def borrow_rate_index(tables, reg: Registry | None = None, markets: DataFrame | None = None) -> DataFrame:
    rows = markets if markets is not None else all_markets(tables, reg)
    return _index(rows, "net_borrow_rate_f", "total_borrow_f", "borrow_rate_index", "total_borrow")


def rate_indexes(tables, reg: Registry | None = None, markets: DataFrame | None = None) -> DataFrame:
    """Both indexes in one aggregation pass; an hour appears if either side has rows."""
    rows = (markets if markets is not None else all_markets(tables, reg)).where("hour IS NOT NULL")
    s_ok = "net_supply_rate_f IS NOT NULL AND total_supply_f IS NOT NULL"
    b_ok = "net_borrow_rate_f IS NOT NULL AND total_borrow_f IS NOT NULL"
    agg = rows.groupBy("hour").agg(
        E(f"sum(CASE WHEN {s_ok} THEN net_supply_rate_f * total_supply_f END)").alias("_sw"),
        E(f"sum(CASE WHEN {s_ok} THEN total_supply_f END)").alias("total_supply"),
        E(f"count(CASE WHEN {s_ok} THEN 1 END)").alias("_sn"),
        E(f"sum(CASE WHEN {b_ok} THEN net_borrow_rate_f * total_borrow_f END)").alias("_bw"),
        E(f"sum(CASE WHEN {b_ok} THEN total_borrow_f END)").alias("total_borrow"),
        E(f"count(CASE WHEN {b_ok} THEN 1 END)").alias("_bn"),
    ).where("_sn > 0 OR _bn > 0")
    return agg.selectExpr(
        "hour",
        "CASE WHEN _sn > 0 THEN try_divide(_sw, total_supply) END AS supply_rate_index",
        "CASE WHEN _sn > 0 THEN total_supply END AS total_supply",
        "CASE WHEN _bn > 0 THEN try_divide(_bw, total_borrow) END AS borrow_rate_index",
        "CASE WHEN _bn > 0 THEN total_borrow END AS total_borrow")


def stablecoin_rate_index(tables, reg: Registry | None = None) -> DataFrame:
    rows = dated_markets(tables, reg).withColumn("stablecoin", E("lower(debt_asset_address)"))
    sw, s = _weighted("net_supply_rate_f", "total_supply_f")
    bw, b = _weighted("net_borrow_rate_f", "total_borrow_f")
    agg = rows.groupBy("hour", "stablecoin").agg(E(sw).alias("_sw"), E(s).alias("_s"), E(bw).alias("_bw"), E(b).alias("_b"))
    return agg.selectExpr(
        "hour", "stablecoin", "try_divide(_sw, _s) AS supply_rate", "try_divide(_bw, _b) AS borrow_rate",
        "coalesce(_s, 0.0D) AS total_supply", "coalesce(_b, 0.0D) AS total_borrow")


def rate_breakdown(tables, reg: Registry | None = None, period: str = "day",
                   markets: DataFrame | None = None) -> DataFrame:
    """Indexes and average balances by period, protocol and stablecoin.

    ``period`` is ``hour``, ``day`` (the default, keyed by a ``day`` date),
    ``week`` or ``month`` (keyed by ``period_start``, the period's first hour).
    """
    if period not in ("hour", "day", "week", "month"):
        raise ValueError(f"unsupported period {period!r}")
    key = ("to_date(hour) AS day" if period == "day"
           else f"date_trunc('{period}', hour) AS period_start")
    key_name = "day" if period == "day" else "period_start"
    rows = (markets if markets is not None else dated_markets(tables, reg)).selectExpr(
        "*", key, "lower(debt_asset_address) AS stablecoin")
    sw, s = _weighted("net_supply_rate_f", "total_supply_f")
    bw, b = _weighted("net_borrow_rate_f", "total_borrow_f")
    agg = rows.groupBy(key_name, "protocol", "stablecoin").agg(
        E(sw).alias("_sw"), E(s).alias("_s"), E(bw).alias("_bw"), E(b).alias("_b"),
        E("sum(total_supply_f)").alias("_ts"), E("sum(total_borrow_f)").alias("_tb"),
        E("count(DISTINCT hour)").alias("hours"))
    return agg.selectExpr(
        key_name, "protocol", "stablecoin", "try_divide(_sw, _s) AS supply_rate",
        "try_divide(_bw, _b) AS borrow_rate", "_ts / hours AS avg_total_supply",
        "_tb / hours AS avg_total_borrow", "CAST(hours AS BIGINT) AS hours")


def index_by_stablecoin_daily(tables, reg: Registry | None = None, markets: DataFrame | None = None) -> DataFrame:
    """Both indexes and the average balances of each stablecoin, by day."""
    reg = reg or registry(tables)
    symbols: dict[str, str] = {}
    for e in reg.of("asset", "token"):
        if e.symbol is not None:
            symbols[e.key] = min(e.symbol, symbols.get(e.key, e.symbol))
    rows = (markets if markets is not None else dated_markets(tables, reg)).selectExpr(
        "*", "to_date(hour) AS day", "lower(debt_asset_address) AS stablecoin")
    sw, s = _weighted("net_supply_rate_f", "total_supply_f")
    bw, b = _weighted("net_borrow_rate_f", "total_borrow_f")
    agg = rows.groupBy("day", "stablecoin").agg(
        E(sw).alias("_sw"), E(s).alias("_s"), E(bw).alias("_bw"), E(b).alias("_b"),
        E("sum(total_supply_f)").alias("_ts"), E("sum(total_borrow_f)").alias("_tb"),
        E("count(DISTINCT hour)").alias("hours"))
    return agg.selectExpr(
        "day", "stablecoin", f"{sql_map('stablecoin', symbols)} AS symbol", "try_divide(_sw, _s) AS supply_rate_index",
        "try_divide(_bw, _b) AS borrow_rate_index", "_ts / hours AS avg_total_supply", "_tb / hours AS avg_total_borrow",
        "CAST(hours AS BIGINT) AS hours")


def index_change_drivers(tables, reg: Registry | None = None) -> DataFrame:
    """Each day's change of the supply rate index since the latest earlier day, by protocol and stablecoin.

    The change is split into what came from changed rates and what from shifted
    balances.  Both are measured around the mean of the two days, so that they add up
    exactly.  A group that is absent on one of the days has no balance there, and its
    rate of the other day.
    """
    groups = dated_markets(tables, reg).where("net_supply_rate_f IS NOT NULL AND total_supply_f IS NOT NULL").groupBy(
        E("to_date(hour) AS day"), "protocol", E("lower(debt_asset_address) AS stablecoin")).agg(
        E("sum(total_supply_f)").alias("s"), E("sum(net_supply_rate_f * total_supply_f)").alias("sr")).where("s <> 0")
    # One row per day: a few thousand for a decade, so one task can order them.
    by_day = Window.orderBy("day")
    days = groups.groupBy("day").agg(E("sum(s)").alias("total"), E("try_divide(sum(sr), sum(s))").alias("x")).select(
        "*", F.lag("x").over(by_day).alias("x0"), F.lead("day").over(by_day).alias("next_day"))
    shares = groups.join(days, "day").selectExpr(
        "day", "next_day", "protocol", "stablecoin", "try_divide(s, total) AS w", "sr / s AS r")
    # Every group takes part in its own day's change and, as the earlier state, in the next day's.
    sides = shares.selectExpr("day", "protocol", "stablecoin", "w", "r", "NULL AS w0", "NULL AS r0").union(
        shares.where("next_day IS NOT NULL").selectExpr(
            "next_day", "protocol", "stablecoin", "NULL AS w", "NULL AS r", "w AS w0", "r AS r0"))
    pairs = sides.groupBy("day", "protocol", "stablecoin").agg(*(F.max(c).alias(c) for c in ("w", "r", "w0", "r0")))
    pairs = pairs.selectExpr("day", "protocol", "stablecoin", "coalesce(w, 0D) AS w", "coalesce(w0, 0D) AS w0",
                             "coalesce(r, r0) AS r", "coalesce(r0, r) AS r0")
    return pairs.join(days.where("x0 IS NOT NULL").select("day", "x", "x0"), "day").selectExpr(
        "day", "protocol", "stablecoin", "(w + w0) / 2 * (r - r0) AS rate_effect",
        "(w - w0) * ((r + r0) / 2 - (x + x0) / 2) AS balance_effect", "x - x0 AS index_change")


def protocol_market_share(tables, reg: Registry | None = None) -> DataFrame:
    rows = dated_markets(tables, reg)
    per = rows.groupBy("hour", "protocol").agg(
        E("sum(coalesce(total_supply_f, 0.0D))").alias("supply"),
        E("sum(coalesce(total_borrow_f, 0.0D))").alias("borrow"))
    return per.selectExpr(
        "hour", "protocol", "supply", "borrow",
        "try_divide(supply, sum(supply) OVER (PARTITION BY hour)) AS supply_share",
        "try_divide(borrow, sum(borrow) OVER (PARTITION BY hour)) AS borrow_share")


def stablecoin_totals_hourly(tables, reg: Registry | None = None) -> DataFrame:
    rows = dated_markets(tables, reg).withColumn("stablecoin", E("lower(debt_asset_address)"))
    agg = rows.groupBy("hour", "stablecoin").agg(
        E("coalesce(sum(total_supply_f), 0.0D)").alias("total_supply"),
        E("coalesce(sum(total_borrow_f), 0.0D)").alias("total_borrow"),
        # A struct is never NULL, so a NULL market name counts as one value.
        E("CAST(count(DISTINCT struct(protocol, market_name)) AS BIGINT)").alias("markets"))
    return agg


def cross_protocol_spread(tables, reg: Registry | None = None) -> DataFrame:
    """Best supply and cheapest borrow rate per hour and stablecoin, and where each is."""
    rows = dated_markets(tables, reg).withColumn("stablecoin", E("lower(debt_asset_address)"))
    # min() over a struct picks the first row in field order: best rate, then
    # the smallest protocol, then the market name with NULL last.
    tie = "protocol, market_name IS NULL, market_name"
    agg = rows.groupBy("hour", "stablecoin").agg(
        E(f"min(CASE WHEN net_supply_rate_f IS NOT NULL THEN struct(-net_supply_rate_f AS k, {tie}, "
          "net_supply_rate_f AS v) END)").alias("_s"),
        E(f"min(CASE WHEN net_borrow_rate_f IS NOT NULL THEN struct(net_borrow_rate_f AS k, {tie}, "
          "net_borrow_rate_f AS v) END)").alias("_b"))
    return agg.selectExpr(
        "hour", "stablecoin", "_s.v AS max_supply_rate", "_s.protocol AS max_supply_protocol",
        "_s.market_name AS max_supply_market", "_b.v AS min_borrow_rate",
        "_b.protocol AS min_borrow_protocol", "_b.market_name AS min_borrow_market",
        "_s.v - _b.v AS spread")


def market_utilization(tables, reg: Registry | None = None) -> DataFrame:
    return all_markets(tables, reg).selectExpr(
        "protocol", "hour", "block_number", "market_name", "debt_asset_address",
        "try_divide(total_borrow_f, total_supply_f) AS utilization")


# Reference SQL (DuckDB dialect) for the queries above.
_AM = f"WITH am AS ({ALL_MARKETS_SQL})\n"

SUPPLY_RATE_INDEX_SQL = _AM + """
SELECT hour, sum(net_supply_rate_f * total_supply_f) / NULLIF(sum(total_supply_f), 0) AS supply_rate_index,
       sum(total_supply_f) AS total_supply
FROM am WHERE hour IS NOT NULL AND net_supply_rate_f IS NOT NULL AND total_supply_f IS NOT NULL
GROUP BY hour
"""

BORROW_RATE_INDEX_SQL = _AM + """
SELECT hour, sum(net_borrow_rate_f * total_borrow_f) / NULLIF(sum(total_borrow_f), 0) AS borrow_rate_index,
       sum(total_borrow_f) AS total_borrow
FROM am WHERE hour IS NOT NULL AND net_borrow_rate_f IS NOT NULL AND total_borrow_f IS NOT NULL
GROUP BY hour
"""

_W = """
  sum(CASE WHEN net_supply_rate_f IS NOT NULL AND total_supply_f IS NOT NULL THEN net_supply_rate_f * total_supply_f END) AS sw,
  sum(CASE WHEN net_supply_rate_f IS NOT NULL AND total_supply_f IS NOT NULL THEN total_supply_f END) AS s,
  sum(CASE WHEN net_borrow_rate_f IS NOT NULL AND total_borrow_f IS NOT NULL THEN net_borrow_rate_f * total_borrow_f END) AS bw,
  sum(CASE WHEN net_borrow_rate_f IS NOT NULL AND total_borrow_f IS NOT NULL THEN total_borrow_f END) AS b
"""

STABLECOIN_RATE_INDEX_SQL = _AM + f"""
SELECT hour, stablecoin, sw / NULLIF(s, 0) AS supply_rate, bw / NULLIF(b, 0) AS borrow_rate,
       coalesce(s, 0.0) AS total_supply, coalesce(b, 0.0) AS total_borrow
FROM (SELECT hour, lower(debt_asset_address) AS stablecoin, {_W}
      FROM am WHERE hour IS NOT NULL GROUP BY 1, 2)
"""

RATE_BREAKDOWN_SQL = _AM + f"""
SELECT day, protocol, stablecoin, sw / NULLIF(s, 0) AS supply_rate, bw / NULLIF(b, 0) AS borrow_rate,
       ts / hours AS avg_total_supply, tb / hours AS avg_total_borrow, hours
FROM (SELECT CAST(hour AS DATE) AS day, protocol, lower(debt_asset_address) AS stablecoin, {_W},
             sum(total_supply_f) AS ts, sum(total_borrow_f) AS tb, count(DISTINCT hour) AS hours
      FROM am WHERE hour IS NOT NULL GROUP BY 1, 2, 3)
"""

INDEX_BY_STABLECOIN_DAILY_SQL = _AM + f"""
SELECT day, stablecoin, (SELECT min(symbol) FROM market_registry r WHERE r.protocol = 'asset' AND r.kind = 'token'
                         AND lower(r.address) = stablecoin) AS symbol,
       sw / NULLIF(s, 0) AS supply_rate_index, bw / NULLIF(b, 0) AS borrow_rate_index,
       ts / hours AS avg_total_supply, tb / hours AS avg_total_borrow, hours
FROM (SELECT CAST(hour AS DATE) AS day, lower(debt_asset_address) AS stablecoin, {_W},
             sum(total_supply_f) AS ts, sum(total_borrow_f) AS tb, count(DISTINCT hour) AS hours
      FROM am WHERE hour IS NOT NULL GROUP BY 1, 2)
"""

# Days are paired by a self-join, and groups by a full join.
INDEX_CHANGE_DRIVERS_SQL = _AM + """
, g AS (SELECT CAST(hour AS DATE) AS day, protocol, coalesce(lower(debt_asset_address), '-') AS coin,
               sum(total_supply_f) AS s, sum(net_supply_rate_f * total_supply_f) / NULLIF(sum(total_supply_f), 0) AS r
        FROM am WHERE hour IS NOT NULL AND net_supply_rate_f IS NOT NULL AND total_supply_f IS NOT NULL
        GROUP BY 1, 2, 3 HAVING sum(total_supply_f) <> 0),
t AS (SELECT day, sum(s) AS total FROM g GROUP BY 1),
w AS (SELECT g.*, s / total AS w FROM g JOIN t USING (day)),
x AS (SELECT day, sum(w * r) AS x FROM w GROUP BY 1),
p AS (SELECT a.day, max(b.day) AS before FROM t a JOIN t b ON b.day < a.day GROUP BY 1),
n AS (SELECT p.day, w.protocol, w.coin, w.w, w.r FROM p JOIN w USING (day)),
o AS (SELECT p.day, w.protocol, w.coin, w.w, w.r FROM p JOIN w ON w.day = p.before),
j AS (SELECT day, protocol, coin, coalesce(n.w, 0) AS w, coalesce(o.w, 0) AS w0, coalesce(n.r, o.r) AS r,
             coalesce(o.r, n.r) AS r0 FROM n FULL JOIN o USING (day, protocol, coin))
SELECT j.day, protocol, NULLIF(coin, '-') AS stablecoin, (w + w0) / 2 * (r - r0) AS rate_effect,
       (w - w0) * ((r + r0) / 2 - (a.x + b.x) / 2) AS balance_effect, a.x - b.x AS index_change
FROM j JOIN p USING (day) JOIN x a ON a.day = j.day JOIN x b ON b.day = p.before
"""

PROTOCOL_MARKET_SHARE_SQL = _AM + """
SELECT hour, protocol, supply, borrow,
       supply / NULLIF(sum(supply) OVER (PARTITION BY hour), 0) AS supply_share,
       borrow / NULLIF(sum(borrow) OVER (PARTITION BY hour), 0) AS borrow_share
FROM (SELECT hour, protocol, sum(coalesce(total_supply_f, 0)) AS supply, sum(coalesce(total_borrow_f, 0)) AS borrow
      FROM am WHERE hour IS NOT NULL GROUP BY 1, 2)
"""

STABLECOIN_TOTALS_HOURLY_SQL = _AM + """
SELECT hour, lower(debt_asset_address) AS stablecoin, coalesce(sum(total_supply_f), 0.0) AS total_supply,
       coalesce(sum(total_borrow_f), 0.0) AS total_borrow,
       count(DISTINCT protocol || '|' || coalesce(market_name, chr(0))) AS markets
FROM am WHERE hour IS NOT NULL GROUP BY 1, 2
"""

CROSS_PROTOCOL_SPREAD_SQL = _AM + """
, g AS (SELECT hour, lower(debt_asset_address) AS stablecoin, protocol, market_name,
               net_supply_rate_f AS s, net_borrow_rate_f AS b FROM am WHERE hour IS NOT NULL),
best AS (SELECT DISTINCT ON (hour, stablecoin) hour, stablecoin, s, protocol, market_name FROM g
         WHERE s IS NOT NULL ORDER BY hour, stablecoin, s DESC, protocol, market_name NULLS LAST),
cheap AS (SELECT DISTINCT ON (hour, stablecoin) hour, stablecoin, b, protocol, market_name FROM g
          WHERE b IS NOT NULL ORDER BY hour, stablecoin, b, protocol, market_name NULLS LAST),
k AS (SELECT DISTINCT hour, stablecoin FROM g)
SELECT k.hour, k.stablecoin, best.s AS max_supply_rate, best.protocol AS max_supply_protocol,
       best.market_name AS max_supply_market, cheap.b AS min_borrow_rate, cheap.protocol AS min_borrow_protocol,
       cheap.market_name AS min_borrow_market, best.s - cheap.b AS spread
FROM k LEFT JOIN best USING (hour, stablecoin) LEFT JOIN cheap USING (hour, stablecoin)
"""

MARKET_UTILIZATION_SQL = _AM + """
SELECT protocol, hour, block_number, market_name, debt_asset_address,
       total_borrow_f / NULLIF(total_supply_f, 0) AS utilization
FROM am
"""

RATE_INDEXES_SQL = f"""WITH s AS ({SUPPLY_RATE_INDEX_SQL}), b AS ({BORROW_RATE_INDEX_SQL})
SELECT coalesce(s.hour, b.hour) AS hour, s.supply_rate_index, s.total_supply, b.borrow_rate_index, b.total_borrow
FROM s FULL JOIN b ON s.hour = b.hour
"""
