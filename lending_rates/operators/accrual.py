"""Interest that accrued, beside the rates quoted and the money that came or went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lending_rates.operators.protocols import (
    ALL_MARKETS_SQL, AAVE_SUMMARY_SQL, DOLOMITE_SUMMARY_SQL, aave_summary, dated_markets, dolomite_summary,
)
from lending_rates.sources.registry import Registry, registry
from lending_rates.sources.tables import RAW_TABLES

SECONDS_PER_YEAR = 31_536_000
HOURS_PER_YEAR = 8760


def _index_rows(tables, reg: Registry) -> DataFrame:
    """Aave and Dolomite rows with an hour: market, interest indexes and quoted rates; raw copies count once."""
    distinct = tables.with_tables(aave_raw=tables.aave_raw.distinct(), dolomite_raw=tables.dolomite_raw.distinct())
    parts = []
    for summary, supply, borrow in ((aave_summary, "liquidityIndex", "variableBorrowIndex"),
                                    (dolomite_summary, "supply_index", "borrow_index")):
        rows = summary(distinct, reg, keep=(f"{supply} AS supply_at", f"{borrow} AS borrow_at")).where("hour IS NOT NULL")
        parts.append(rows.selectExpr(
            "protocol", "lower(debt_asset_address) AS market", "hour", "CAST(supply_at AS DOUBLE) AS supply_at",
            "CAST(borrow_at AS DOUBLE) AS borrow_at", "supply_rate_f", "borrow_rate_f"))
    return parts[0].union(parts[1])


def accrued_vs_quoted_rates(tables, reg: Registry | None = None) -> DataFrame:
    """Per market and day, the annual rates by which its interest indexes grew, and the mean rates it quoted meanwhile.

    A day runs from midnight to the next midnight, so the hour at midnight belongs to both days.
    """
    values = ("supply_at", "borrow_at", "supply_rate_f", "borrow_rate_f")
    hours = _index_rows(tables, reg or registry(tables)).groupBy("protocol", "market", "hour").agg(
        *(F.avg(v).alias(v) for v in values))
    midnight = "hour = date_trunc('day', hour)"
    days = hours.selectExpr("*", f"explode(if({midnight}, array(to_date(hour), date_sub(to_date(hour), 1)), "
                                 "array(to_date(hour)))) AS day")
    key = ("protocol", "market", "day")
    days = days.withColumn("last_hour", F.max("hour").over(Window.partitionBy(*key)))
    agg = days.groupBy(*key).agg(
        F.count("*").alias("hours"), F.expr("unix_seconds(max(hour)) - unix_seconds(min(hour))").alias("seconds"),
        *(F.min_by(v, "hour").alias(f"first_{v}") for v in values[:2]),
        *(F.max_by(v, "hour").alias(f"last_{v}") for v in values[:2]),
        *(F.avg(F.expr(f"if(hour < last_hour, {v}, NULL)")).alias(v) for v in values[2:])).where("hours > 1")

    def accrued(value: str) -> str:
        return f"(try_divide(last_{value}, first_{value}) - 1) / (seconds / {SECONDS_PER_YEAR}D)"

    return agg.selectExpr(*key, f"{accrued('supply_at')} AS accrued_supply_rate", "supply_rate_f AS quoted_supply_rate",
                          f"{accrued('borrow_at')} AS accrued_borrow_rate", "borrow_rate_f AS quoted_borrow_rate", "hours")


def net_capital_flows(tables, reg: Registry | None = None) -> DataFrame:
    """Per day, protocol and stablecoin, how much of the change in balances is interest and how much new money.

    Balances are compared between successive hours that have any, and a step belongs to the
    day in which it starts.  Copies of raw rows count once.  What Fluid reports as supply are
    shares, which interest does not add to.
    """
    distinct = tables.with_tables(**{name: tables.read(name).distinct() for name in (*RAW_TABLES, "silo_markets")})
    rows = dated_markets(distinct, reg).withColumn("stablecoin", F.expr("lower(debt_asset_address)"))
    totals = {"s": "total_supply_f", "b": "total_borrow_f", "i": "total_supply_f * supply_rate_f",
              "j": "total_borrow_f * borrow_rate_f"}
    hourly = rows.groupBy("protocol", "stablecoin", "hour").agg(
        *(F.expr(f"coalesce(sum({value}), 0D)").alias(name) for name, value in totals.items()))
    # One row per hour, so a group is as long as the calendar.
    w = Window.partitionBy("protocol", "stablecoin").orderBy("hour")
    steps = hourly.select("*", *(F.lead(c).over(w).alias(f"next_{c}") for c in ("hour", "s", "b"))).where(
        "next_hour IS NOT NULL").selectExpr(
        "*", "to_date(hour) AS day", f"(unix_seconds(next_hour) - unix_seconds(hour)) / 3600D / {HOURS_PER_YEAR} AS y")
    agg = steps.groupBy("day", "protocol", "stablecoin").agg(
        F.expr("sum(next_s - s)").alias("supply_change"), F.expr("sum(i * y)").alias("interest_earned"),
        F.expr("sum(next_b - b)").alias("debt_change"), F.expr("sum(j * y)").alias("interest_paid"))
    return agg.selectExpr(
        "day", "protocol", "stablecoin", "supply_change", "interest_earned",
        "if(protocol = 'fluid', supply_change, supply_change - interest_earned) AS net_deposits",
        "debt_change", "interest_paid", "debt_change - interest_paid AS net_borrowing")


# Reference SQL (DuckDB dialect) for the queries above.
def _with_indexes(summary: str, table: str, supply: str, borrow: str) -> str:
    """The summary over distinct raw rows, with two more raw columns."""
    return summary.replace(f"{table} ", f"(SELECT DISTINCT * FROM {table}) ", 1).replace(
        " AS net_borrow_rate_f", f" AS net_borrow_rate_f, {supply} AS supply_at, {borrow} AS borrow_at", 1)


ACCRUED_VS_QUOTED_RATES_SQL = f"""WITH r AS (
  SELECT * FROM ({_with_indexes(AAVE_SUMMARY_SQL, 'aave_raw', 'liquidityIndex', 'variableBorrowIndex')})
  UNION ALL SELECT * FROM ({_with_indexes(DOLOMITE_SUMMARY_SQL, 'dolomite_raw', 'supply_index', 'borrow_index')})),
h AS (SELECT protocol, lower(debt_asset_address) AS market, hour, avg(CAST(supply_at AS DOUBLE)) AS si,
             avg(CAST(borrow_at AS DOUBLE)) AS bi, avg(supply_rate_f) AS sr, avg(borrow_rate_f) AS br
      FROM r WHERE hour IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT protocol, market, CAST(hour AS DATE) AS day, min(hour) AS lo, CAST(hour AS DATE) + INTERVAL 1 DAY AS hi
      FROM h GROUP BY ALL
      UNION SELECT protocol, market, CAST(hour - INTERVAL 1 DAY AS DATE), hour, hour FROM h WHERE hour = date_trunc('day', hour)),
k AS (SELECT DISTINCT protocol, market, day FROM d),
m AS (SELECT k.day, h.* FROM k JOIN h ON h.protocol = k.protocol AND h.market = k.market
        AND h.hour BETWEEN k.day AND k.day + INTERVAL 1 DAY),
e AS (SELECT protocol, market, day, min(hour) AS a, max(hour) AS z, count(*) AS hours FROM m GROUP BY ALL HAVING count(*) > 1)
SELECT e.protocol, e.market, e.day,
       (l.si / NULLIF(f.si, 0) - 1) / (epoch(z - a) / 31536000) AS accrued_supply_rate,
       (SELECT avg(sr) FROM m WHERE m.protocol = e.protocol AND m.market = e.market AND m.day = e.day AND hour < z) AS quoted_supply_rate,
       (l.bi / NULLIF(f.bi, 0) - 1) / (epoch(z - a) / 31536000) AS accrued_borrow_rate,
       (SELECT avg(br) FROM m WHERE m.protocol = e.protocol AND m.market = e.market AND m.day = e.day AND hour < z) AS quoted_borrow_rate,
       hours
FROM e JOIN h f ON f.protocol = e.protocol AND f.market = e.market AND f.hour = a
JOIN h l ON l.protocol = e.protocol AND l.market = e.market AND l.hour = z
"""

_DISTINCT_TABLES = ", ".join(f"{name} AS (SELECT DISTINCT * FROM main.{name})" for name in (*RAW_TABLES, "silo_markets"))
NET_CAPITAL_FLOWS_SQL = f"""WITH {_DISTINCT_TABLES},
h AS (SELECT protocol, coalesce(lower(debt_asset_address), '-') AS coin, hour, coalesce(sum(total_supply_f), 0) AS s,
             coalesce(sum(total_borrow_f), 0) AS b, coalesce(sum(total_supply_f * supply_rate_f), 0) AS i,
             coalesce(sum(total_borrow_f * borrow_rate_f), 0) AS j
      FROM ({ALL_MARKETS_SQL}) WHERE hour IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT a.protocol, a.coin, a.hour, min(b.hour) AS later FROM h a
      JOIN h b ON b.protocol = a.protocol AND b.coin = a.coin AND b.hour > a.hour GROUP BY ALL),
p AS (SELECT CAST(t.hour AS DATE) AS day, t.protocol, t.coin, z.s - a.s AS ds, z.b - a.b AS db,
             a.i * epoch(t.later - t.hour) / 3600 / 8760 AS i, a.j * epoch(t.later - t.hour) / 3600 / 8760 AS j
      FROM t JOIN h a ON a.protocol = t.protocol AND a.coin = t.coin AND a.hour = t.hour
      JOIN h z ON z.protocol = t.protocol AND z.coin = t.coin AND z.hour = t.later)
SELECT day, protocol, NULLIF(coin, '-') AS stablecoin, sum(ds) AS supply_change, sum(i) AS interest_earned,
       sum(ds) - CASE WHEN protocol = 'fluid' THEN 0 ELSE sum(i) END AS net_deposits, sum(db) AS debt_change,
       sum(j) AS interest_paid, sum(db) - sum(j) AS net_borrowing
FROM p GROUP BY day, protocol, coin
"""
