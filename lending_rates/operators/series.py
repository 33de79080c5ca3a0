"""Per-market hourly series and the reports built on them.

A market is (protocol, market_name, debt_asset_address), NULL counting as a
value.  Rows are first combined by market and hour.  Windows then run over a
market's hours, so one task holds at most one market's hourly series — bounded
by the calendar's length, not by the number of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lending_rates.functions.fixed_point import HOURS_PER_YEAR
from lending_rates.functions.ordered import ordinal
from lending_rates.operators.indexes import rate_indexes, supply_rate_index
from lending_rates.operators.protocols import ALL_MARKETS_SQL, CANONICAL, MARKET_KEY, MEASURES, dated_markets
from lending_rates.sources.registry import Registry


def _by_market_hour(rows: DataFrame) -> DataFrame:
    """Distinct canonical rows, laid out by market and hour for the aggregates of an hour.

    Repeats are removed before the shuffle too, so neither a market with much of the data
    nor a row that came very often ends up in one task.
    """
    rest = [c for c in CANONICAL if c not in (*MARKET_KEY, "hour")]
    sets = rows.groupBy(*MARKET_KEY, "hour").agg(F.collect_set(F.struct(*rest)).alias("_rows"))
    return sets.select(*MARKET_KEY, "hour", F.inline("_rows"))


def hourly_series(tables, reg: Registry | None = None) -> DataFrame:
    """Per market and hour, the mean net rates over the hour's distinct rows."""
    rows = _by_market_hour(dated_markets(tables, reg))
    return rows.groupBy(*MARKET_KEY, "hour").agg(
        F.avg("net_supply_rate_f").alias("net_supply_rate"),
        F.avg("net_borrow_rate_f").alias("net_borrow_rate"),
    )


def _market_window() -> Window:
    return Window.partitionBy(*MARKET_KEY).orderBy("hour")


def rate_deltas(tables, reg: Registry | None = None) -> DataFrame:
    w = _market_window()
    s = hourly_series(tables, reg)
    return s.select(
        *MARKET_KEY, "hour", "net_supply_rate", "net_borrow_rate",
        F.lag("hour").over(w).alias("prev_hour"),
        (F.col("net_supply_rate") - F.lag("net_supply_rate").over(w)).alias("supply_delta"),
        (F.col("net_borrow_rate") - F.lag("net_borrow_rate").over(w)).alias("borrow_delta"),
    )


def daily_rate_volatility(tables, reg: Registry | None = None) -> DataFrame:
    s = hourly_series(tables, reg).withColumn("day", F.to_date("hour"))
    return s.groupBy(*MARKET_KEY, "day").agg(
        F.stddev_samp("net_supply_rate").alias("supply_std"),
        F.stddev_samp("net_borrow_rate").alias("borrow_std"),
        F.count(F.lit(1)).alias("hours"),
    )


def supply_growth_accrual(tables, reg: Registry | None = None) -> DataFrame:
    """Value of one unit supplied at a market's first hour, accrued hour by hour.

    An hour without a rate accrues nothing until the market's next one.
    """
    w = _market_window()
    gap_hours = (F.unix_timestamp("hour") - F.unix_timestamp(F.lag("hour").over(w))) / 3600
    rate = F.coalesce(F.lag("net_supply_rate").over(w), F.lit(0.0))
    s = hourly_series(tables, reg).select(
        *MARKET_KEY, "hour", "net_supply_rate",
        F.coalesce(1 + rate * gap_hours / HOURS_PER_YEAR, F.lit(1.0)).alias("_factor"))
    return s.select(*MARKET_KEY, "hour", "net_supply_rate",
                    F.product("_factor").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("growth"))


def _hour_means(tables, reg: Registry | None) -> DataFrame:
    rows = _by_market_hour(dated_markets(tables, reg))
    return rows.groupBy(*MARKET_KEY, "hour").agg(*[F.avg(m).alias(m) for m in MEASURES])


def market_hour_grid(tables, reg: Registry | None = None) -> DataFrame:
    """Dense market × calendar-hour grid, carrying the last observed hour forward.

    Each observation is repeated for the clock hours up to the market's next one, and meets the
    calendar there in an equi-join.  A clock hour in which one observation follows another
    belongs to both, so the exact times decide.
    """
    hours = tables.hourly_blocks.select(F.col("hour").alias("_cal")).distinct()
    last = tables.hourly_blocks.agg(F.max("hour")).scalar()
    clock = lambda c: F.date_trunc("hour", c)
    obs = _hour_means(tables, reg).withColumn("_next", F.lead("hour").over(_market_window())).select(
        "*", F.explode(F.sequence(clock("hour"), clock(F.coalesce("_next", last)), F.expr("INTERVAL 1 HOUR"))).alias("_clock"))
    return obs.join(hours.withColumn("_clock", clock("_cal")), "_clock").where(
        "_cal >= hour AND (_next IS NULL OR _cal < _next)").select(
        *MARKET_KEY, F.col("_cal").alias("hour"), (F.col("_cal") == F.col("hour")).alias("observed"), *MEASURES)


def stale_markets(tables, reg: Registry | None = None, min_hours: int = 6) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive calendar hours with unchanged values."""
    rows = _by_market_hour(dated_markets(tables, reg))
    keyed = ["total_supply_f", "total_borrow_f", "supply_rate_f", "borrow_rate_f"]
    per_hour = rows.groupBy(*MARKET_KEY, "hour").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in keyed])
    # An hour whose distinct rows differ breaks any run.
    per_hour = per_hour.filter(F.col("_rows") == 1).drop("_rows")
    cal = ordinal(tables.hourly_blocks.select(F.col("hour").cast("timestamp").alias("hour")).distinct(),
                  "hour", "_ord")
    seq = per_hour.join(cal, "hour", "inner")
    w = Window.partitionBy(*MARKET_KEY).orderBy("_ord")
    same = F.lit(True)
    for c in keyed:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    brk = ~(same & (F.lag("_ord").over(w) == F.col("_ord") - 1))
    seq = seq.withColumn("_new", F.coalesce(brk, F.lit(True)).cast("int"))
    seq = seq.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = seq.groupBy(*MARKET_KEY, "_run").agg(
        F.min("hour").alias("run_start"), F.max("hour").alias("run_end"),
        F.count(F.lit(1)).alias("hours"))
    return runs.filter(F.col("hours") >= min_hours).select(
        *MARKET_KEY, "run_start", "run_end", F.col("hours").cast("bigint"))


def index_daily_ohlc(tables, reg: Registry | None = None) -> DataFrame:
    idx = supply_rate_index(tables, reg).filter(F.col("supply_rate_index").isNotNull())
    v = F.col("supply_rate_index")
    return idx.withColumn("day", F.to_date("hour")).groupBy("day").agg(
        F.min_by(v, F.col("hour")).alias("open"), F.max(v).alias("high"),
        F.min(v).alias("low"), F.max_by(v, F.col("hour")).alias("close"),
        F.count(F.lit(1)).alias("hours"))


def index_moving_average(tables, reg: Registry | None = None, window_hours: int = 168) -> DataFrame:
    """Trailing means over (h - window, h] of each hourly index.

    Time is cut into spans as long as the window.  Each span also gets the points of the span
    before it, which is all that its own hours look back on, so spans are averaged in parallel.
    """
    # Both indexes come from one aggregation pass over the canonical table.
    points = rate_indexes(tables, reg).selectExpr(
        "hour", "supply_rate_index AS s", "borrow_rate_index AS b", "unix_timestamp(hour) AS _at")
    length = window_hours * 3600
    spans = points.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "_span", F.expr(f"floor(_at / {length}) + _later"))
    w = Window.partitionBy("_span").orderBy("_at").rangeBetween(1 - length, 0)
    return spans.select(
        "hour", "_later", F.avg("s").over(w).alias("supply_ma_7d"), F.avg("b").over(w).alias("borrow_ma_7d"),
        F.count("s").over(w).alias("points")).where("_later = 0").drop("_later")


def latest_rates(tables, reg: Registry | None = None) -> DataFrame:
    """Each market's row at its greatest hour (then block, supply, net supply rate)."""
    rows = dated_markets(tables, reg)
    order = ["hour", "block_number", "total_supply_f", "net_supply_rate_f"]
    rest = [c for c in CANONICAL if c not in order and c not in MARKET_KEY]
    agg = rows.groupBy(*MARKET_KEY).agg(F.max(F.struct(*order, *rest)).alias("_r"))
    return agg.select(*[F.col(c) if c in MARKET_KEY else F.col(f"_r.{c}").alias(c) for c in CANONICAL])


def top_markets_by_supply(tables, reg: Registry | None = None, k: int = 10) -> DataFrame:
    """Each day's ``k`` largest markets by average supplied balance (a top-k report)."""
    rows = dated_markets(tables, reg).filter(F.col("total_supply_f").isNotNull()).withColumn(
        "day", F.to_date("hour"))
    per = rows.groupBy("day", *MARKET_KEY).agg(
        (F.sum("total_supply_f") / F.count_distinct("hour")).alias("avg_supply"))
    w = Window.partitionBy("day").orderBy(
        F.col("avg_supply").desc(), F.col("protocol").asc(), F.col("market_name").asc_nulls_last(),
        F.col("debt_asset_address").asc())
    ranked = per.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int"), *MARKET_KEY, "avg_supply")


# Reference SQL (DuckDB dialect) for the queries above.
_KEY = "protocol, market_name, debt_asset_address"
_SERIES = f"""WITH am AS ({ALL_MARKETS_SQL}),
d AS (SELECT DISTINCT * FROM am WHERE hour IS NOT NULL),
s AS (SELECT {_KEY}, hour, avg(net_supply_rate_f) AS net_supply_rate, avg(net_borrow_rate_f) AS net_borrow_rate
      FROM d GROUP BY ALL)
"""

RATE_DELTAS_SQL = _SERIES + f"""
SELECT {_KEY}, hour, net_supply_rate, net_borrow_rate, lag(hour) OVER w AS prev_hour,
       net_supply_rate - lag(net_supply_rate) OVER w AS supply_delta,
       net_borrow_rate - lag(net_borrow_rate) OVER w AS borrow_delta
FROM s WINDOW w AS (PARTITION BY {_KEY} ORDER BY hour)
"""

DAILY_RATE_VOLATILITY_SQL = _SERIES + f"""
SELECT {_KEY}, CAST(hour AS DATE) AS day, stddev_samp(net_supply_rate) AS supply_std,
       stddev_samp(net_borrow_rate) AS borrow_std, count(*) AS hours
FROM s GROUP BY ALL
"""

SUPPLY_GROWTH_ACCRUAL_SQL = _SERIES + f"""
, f AS (SELECT {_KEY}, hour, net_supply_rate,
               coalesce(1 + coalesce(lag(net_supply_rate) OVER w, 0)
                        * (epoch(hour) - epoch(lag(hour) OVER w)) / 3600.0 / 8760.0, 1.0) AS factor
        FROM s WINDOW w AS (PARTITION BY {_KEY} ORDER BY hour))
SELECT {_KEY}, hour, net_supply_rate,
       exp(sum(ln(factor)) OVER (PARTITION BY {_KEY} ORDER BY hour ROWS UNBOUNDED PRECEDING)) AS growth
FROM f
"""

_IDX = f"""WITH am AS ({ALL_MARKETS_SQL}),
si AS (SELECT hour, sum(net_supply_rate_f * total_supply_f) / NULLIF(sum(total_supply_f), 0) AS v
       FROM am WHERE hour IS NOT NULL AND net_supply_rate_f IS NOT NULL AND total_supply_f IS NOT NULL GROUP BY hour),
bi AS (SELECT hour, sum(net_borrow_rate_f * total_borrow_f) / NULLIF(sum(total_borrow_f), 0) AS v
       FROM am WHERE hour IS NOT NULL AND net_borrow_rate_f IS NOT NULL AND total_borrow_f IS NOT NULL GROUP BY hour)
"""

INDEX_DAILY_OHLC_SQL = _IDX + """
SELECT CAST(hour AS DATE) AS day, arg_min(v, hour) AS open, max(v) AS high, min(v) AS low,
       arg_max(v, hour) AS close, count(*) AS hours
FROM si WHERE v IS NOT NULL GROUP BY 1
"""

INDEX_MOVING_AVERAGE_SQL = _IDX + """
, p AS (SELECT coalesce(si.hour, bi.hour) AS hour, si.v AS s, bi.v AS b FROM si FULL JOIN bi ON si.hour = bi.hour)
SELECT hour, avg(s) OVER w AS supply_ma_7d, avg(b) OVER w AS borrow_ma_7d, count(s) OVER w AS points
FROM p WINDOW w AS (ORDER BY hour RANGE BETWEEN INTERVAL 167 HOURS PRECEDING AND CURRENT ROW)
"""

LATEST_RATES_SQL = f"""WITH am AS ({ALL_MARKETS_SQL})
SELECT DISTINCT ON ({_KEY}) * FROM am WHERE hour IS NOT NULL
ORDER BY {_KEY}, hour DESC, block_number DESC, total_supply_f DESC NULLS LAST, net_supply_rate_f DESC NULLS LAST
"""

TOP_MARKETS_BY_SUPPLY_SQL = f"""WITH am AS ({ALL_MARKETS_SQL}),
p AS (SELECT CAST(hour AS DATE) AS day, {_KEY}, sum(total_supply_f) / count(DISTINCT hour) AS avg_supply
      FROM am WHERE hour IS NOT NULL AND total_supply_f IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY avg_supply DESC, protocol,
                                   market_name NULLS LAST, debt_asset_address) AS rank FROM p)
SELECT day, rank, {_KEY}, avg_supply FROM r WHERE rank <= 10
"""

_M6 = "total_supply_f, total_borrow_f, supply_rate_f, borrow_rate_f, net_supply_rate_f, net_borrow_rate_f"

MARKET_HOUR_GRID_SQL = f"""WITH am AS ({ALL_MARKETS_SQL}),
d AS (SELECT DISTINCT * FROM am WHERE hour IS NOT NULL),
o AS (SELECT {_KEY}, hour, avg(total_supply_f) AS a1, avg(total_borrow_f) AS a2, avg(supply_rate_f) AS a3,
             avg(borrow_rate_f) AS a4, avg(net_supply_rate_f) AS a5, avg(net_borrow_rate_f) AS a6
      FROM d GROUP BY ALL),
m AS (SELECT {_KEY}, min(hour) AS first FROM o GROUP BY ALL),
c AS (SELECT DISTINCT hour FROM hourly_blocks),
g AS (SELECT m.protocol, m.market_name, m.debt_asset_address, c.hour FROM m JOIN c ON c.hour >= m.first),
j AS (SELECT g.*, o.hour IS NOT NULL AS observed,
             CASE WHEN o.hour IS NOT NULL THEN struct_pack(a1 := o.a1, a2 := o.a2, a3 := o.a3, a4 := o.a4,
                                                           a5 := o.a5, a6 := o.a6) END AS obs
      FROM g LEFT JOIN o ON g.protocol = o.protocol AND g.market_name IS NOT DISTINCT FROM o.market_name
        AND g.debt_asset_address IS NOT DISTINCT FROM o.debt_asset_address AND g.hour = o.hour),
k AS (SELECT *, last_value(obs IGNORE NULLS) OVER (PARTITION BY {_KEY} ORDER BY hour
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cv FROM j)
SELECT {_KEY}, hour, observed, cv.a1 AS total_supply_f, cv.a2 AS total_borrow_f, cv.a3 AS supply_rate_f,
       cv.a4 AS borrow_rate_f, cv.a5 AS net_supply_rate_f, cv.a6 AS net_borrow_rate_f
FROM k
"""

STALE_MARKETS_SQL = f"""WITH am AS ({ALL_MARKETS_SQL}),
d AS (SELECT DISTINCT * FROM am WHERE hour IS NOT NULL),
ph AS (SELECT {_KEY}, hour, count(*) AS n, any_value(total_supply_f) AS a, any_value(total_borrow_f) AS b,
              any_value(supply_rate_f) AS c, any_value(borrow_rate_f) AS e FROM d GROUP BY ALL),
cal AS (SELECT hour, row_number() OVER (ORDER BY hour) AS ord FROM (SELECT DISTINCT hour FROM hourly_blocks)),
s AS (SELECT ph.*, cal.ord FROM ph JOIN cal USING (hour) WHERE n = 1),
f AS (SELECT *, CASE WHEN lag(ord) OVER w = ord - 1
                      AND a IS NOT DISTINCT FROM lag(a) OVER w AND b IS NOT DISTINCT FROM lag(b) OVER w
                      AND c IS NOT DISTINCT FROM lag(c) OVER w AND e IS NOT DISTINCT FROM lag(e) OVER w
                 THEN 0 ELSE 1 END AS brk
      FROM s WINDOW w AS (PARTITION BY {_KEY} ORDER BY ord)),
r AS (SELECT *, sum(brk) OVER (PARTITION BY {_KEY} ORDER BY ord ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT {_KEY}, min(hour) AS run_start, max(hour) AS run_end, count(*) AS hours
FROM r GROUP BY {_KEY}, run HAVING count(*) >= 6
"""
