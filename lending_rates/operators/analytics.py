"""Market analytics: incentives, continuous rates, rankings, quantiles and curve fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lending_rates.functions.fixed_point import SECONDS_PER_DAY, SECONDS_PER_YEAR, dbl, scaled
from lending_rates.operators.protocols import (
    SILO_SUMMARY_SQL, attach_hour, compound_rows, dated_markets, incentive_rate, silo_summary,
)
from lending_rates.sources.registry import Registry, registry


def compound_incentives(tables, reg: Registry | None = None) -> DataFrame:
    reg = reg or registry(tables)
    rows = attach_hour(compound_rows(tables, reg), tables, "block_number")
    return rows.selectExpr(
        "market_name", "CAST(hour AS TIMESTAMP) AS hour", "block_number",
        f"{dbl('base_tracking_supply_speed')} * {SECONDS_PER_DAY} * {dbl('get_price')} AS rewards_supply_per_day",
        f"{dbl('base_tracking_borrow_speed')} * {SECONDS_PER_DAY} * {dbl('get_price')} AS rewards_borrow_per_day",
        f"{incentive_rate('base_tracking_supply_speed', 'get_price', scaled('total_supply', 6))} AS incentive_supply_rate",
        f"{incentive_rate('base_tracking_borrow_speed', 'get_price', scaled('total_borrow', 6))} AS incentive_borrow_rate",
    )


def silo_continuous_rates(tables, reg: Registry | None = None) -> DataFrame:
    """Silo quoted annual yields and their continuously compounded equivalents."""
    s = silo_summary(tables, reg)
    return s.select(
        "hour", "block_number", "market_name", "supply_rate_f", "borrow_rate_f",
        F.log(F.lit(1.0) + F.col("supply_rate_f")).alias("supply_rate_cont"),
        F.log(F.lit(1.0) + F.col("borrow_rate_f")).alias("borrow_rate_cont"))


def silo_rankings(tables) -> DataFrame:
    """Silos ranked each day by average USDC.e deposits (dense rank, largest first)."""
    rows = tables.silo_raw.distinct().select(
        F.lower("silo_address").alias("silo_address"), "total_deposits_with_interest", "block")
    dated = attach_hour(rows, tables, "block").filter(F.col("hour").isNotNull())
    per = dated.groupBy(F.to_date("hour").alias("day"), "silo_address").agg(
        F.expr(f"avg({scaled('total_deposits_with_interest', 6)})").alias("avg_deposits"),
        F.count(F.lit(1)).alias("hours"))
    w = Window.partitionBy("day").orderBy(F.col("avg_deposits").desc())
    return per.select("day", "silo_address", "avg_deposits", F.col("hours").cast("bigint"),
                      F.dense_rank().over(w).cast("int").alias("rank"))


def rate_percentiles(tables, reg: Registry | None = None, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily 10th, 50th and 90th percentiles of net supply rates per protocol.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy) and returns values that occur in the group.
    """
    rows = dated_markets(tables, reg).filter(F.col("net_supply_rate_f").isNotNull())
    q = F.percentile_approx("net_supply_rate_f", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy(F.to_date("hour").alias("day"), "protocol").agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return agg.select("day", "protocol", F.col("n_rows").cast("bigint"),
                      F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def approx_distinct_vaults(tables, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct active vaults per day (HyperLogLog++, ~1% standard error)."""
    cal = tables.hourly_blocks.select(F.col("first_block").alias("block"), F.to_date("hour").alias("day"))
    rows = tables.fluid_vault_raw.select("block", F.lower("vault").alias("vault")).join(cal, "block")
    agg = rows.groupBy("day").agg(
        F.count_distinct("block").alias("blocks"),
        F.approx_count_distinct("vault", relative_sd).alias("approx_vaults"))
    return agg.select("day", F.col("blocks").cast("bigint"), F.col("approx_vaults").cast("bigint"))


def rate_curve_fit(tables, reg: Registry | None = None) -> DataFrame:
    """Least-squares fit of each Compound market's kinked borrow-rate curve.

    y = base_rate + slope_low * min(u, k) + slope_high * max(u - k, 0).  The
    fit uses centered sums (means first, then a second aggregate), which are
    distributed and numerically stable; the 2×2 normal equations are solved
    in closed form per market.
    """
    reg = reg or registry(tables)
    rows = compound_rows(tables, reg).distinct().filter(F.col("total_supply") != 0)
    u, k = scaled("get_utilization", 18), scaled("borrow_kink", 18)
    pts = rows.selectExpr(
        "market_name", f"least({u}, {k}) AS x1", f"greatest({u} - {k}, 0.0D) AS x2",
        f"{scaled('get_borrow_rate', 18)} * {SECONDS_PER_YEAR} AS y", f"{u} > {k} AS above")
    means = pts.groupBy("market_name").agg(
        F.avg("x1").alias("m1"), F.avg("x2").alias("m2"), F.avg("y").alias("my"),
        F.count(F.lit(1)).alias("rows"), F.max(F.col("above").cast("int")).alias("_above"))
    c = pts.join(means, "market_name")
    d1, d2, dy = F.col("x1") - F.col("m1"), F.col("x2") - F.col("m2"), F.col("y") - F.col("my")
    s = c.groupBy("market_name", "m1", "m2", "my", "rows", "_above").agg(
        F.sum(d1 * d1).alias("s11"), F.sum(d2 * d2).alias("s22"), F.sum(d1 * d2).alias("s12"),
        F.sum(d1 * dy).alias("s1y"), F.sum(d2 * dy).alias("s2y"), F.sum(dy * dy).alias("syy"))
    s = s.selectExpr(
        "*", "s11 * s22 - s12 * s12 AS _det")
    s = s.selectExpr(
        "*",
        "CASE WHEN _above = 1 THEN try_divide(s1y * s22 - s2y * s12, _det) ELSE try_divide(s1y, s11) END AS slope_low",
        "CASE WHEN _above = 1 THEN try_divide(s2y * s11 - s1y * s12, _det) END AS slope_high")
    return s.selectExpr(
        "market_name",
        "my - slope_low * m1 - coalesce(slope_high, 0.0D) * m2 AS base_rate",
        "slope_low", "slope_high", "CAST(rows AS BIGINT) AS rows",
        "CASE WHEN syy != 0 THEN 1.0D - (syy - slope_low * s1y - coalesce(slope_high, 0.0D) * s2y) / syy END AS r2")


# Reference SQL (DuckDB dialect) for the queries above.
COMPOUND_INCENTIVES_SQL = """
SELECT m.symbol AS market_name, h.hour, c.block_number,
       CAST(c.base_tracking_supply_speed AS DOUBLE) * 86400::DOUBLE * CAST(c.get_price AS DOUBLE) AS rewards_supply_per_day,
       CAST(c.base_tracking_borrow_speed AS DOUBLE) * 86400::DOUBLE * CAST(c.get_price AS DOUBLE) AS rewards_borrow_per_day,
       CAST(c.base_tracking_supply_speed AS DOUBLE) * 86400::DOUBLE * CAST(c.get_price AS DOUBLE)
         / NULLIF(CAST(c.total_supply AS DOUBLE) / 1e6, 0) * 365.25::DOUBLE / 1e23 AS incentive_supply_rate,
       CAST(c.base_tracking_borrow_speed AS DOUBLE) * 86400::DOUBLE * CAST(c.get_price AS DOUBLE)
         / NULLIF(CAST(c.total_borrow AS DOUBLE) / 1e6, 0) * 365.25::DOUBLE / 1e23 AS incentive_borrow_rate
FROM compound_raw c
JOIN market_registry m ON m.protocol = 'compound' AND m.kind = 'comet' AND m.address = c.market
LEFT JOIN hourly_blocks h ON h.first_block = c.block_number
"""

SILO_CONTINUOUS_RATES_SQL = f"""WITH s AS ({SILO_SUMMARY_SQL})
SELECT hour, block_number, market_name, supply_rate_f, borrow_rate_f,
       ln(1 + supply_rate_f) AS supply_rate_cont, ln(1 + borrow_rate_f) AS borrow_rate_cont FROM s
"""

SILO_RANKINGS_SQL = """WITH r AS (SELECT lower(silo_address) AS silo_address, total_deposits_with_interest, block
                                  FROM (SELECT DISTINCT * FROM silo_raw)),
p AS (SELECT CAST(h.hour AS DATE) AS day, r.silo_address,
             avg(CAST(r.total_deposits_with_interest AS DOUBLE) / 1e6) AS avg_deposits, count(*) AS hours
      FROM r JOIN hourly_blocks h ON h.first_block = r.block GROUP BY 1, 2)
SELECT day, silo_address, avg_deposits, hours,
       CAST(dense_rank() OVER (PARTITION BY day ORDER BY avg_deposits DESC) AS INT) AS rank FROM p
"""

RATE_CURVE_FIT_SQL = """WITH r AS (
  SELECT DISTINCT m.symbol AS market_name, c.* FROM compound_raw c
  JOIN market_registry m ON m.protocol = 'compound' AND m.kind = 'comet' AND m.address = c.market
  WHERE c.total_supply <> 0),
p AS (SELECT market_name,
             least(CAST(get_utilization AS DOUBLE) / 1e18, CAST(borrow_kink AS DOUBLE) / 1e18) AS x1,
             greatest(CAST(get_utilization AS DOUBLE) / 1e18 - CAST(borrow_kink AS DOUBLE) / 1e18, 0.0) AS x2,
             CAST(get_borrow_rate AS DOUBLE) / 1e18 * 31536000::DOUBLE AS y,
             CAST(get_utilization AS DOUBLE) / 1e18 > CAST(borrow_kink AS DOUBLE) / 1e18 AS above FROM r),
m AS (SELECT market_name, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my, count(*) AS rows,
             max(CAST(above AS INT)) AS above FROM p GROUP BY 1),
s AS (SELECT m.*, sum((x1 - m1) * (x1 - m1)) AS s11, sum((x2 - m2) * (x2 - m2)) AS s22,
             sum((x1 - m1) * (x2 - m2)) AS s12, sum((x1 - m1) * (y - my)) AS s1y,
             sum((x2 - m2) * (y - my)) AS s2y, sum((y - my) * (y - my)) AS syy
      FROM p JOIN m USING (market_name) GROUP BY ALL),
b AS (SELECT *, CASE WHEN above = 1 THEN (s1y * s22 - s2y * s12) / NULLIF(s11 * s22 - s12 * s12, 0)
                     ELSE s1y / NULLIF(s11, 0) END AS slope_low,
                CASE WHEN above = 1 THEN (s2y * s11 - s1y * s12) / NULLIF(s11 * s22 - s12 * s12, 0) END AS slope_high
      FROM s)
SELECT market_name, my - slope_low * m1 - coalesce(slope_high, 0) * m2 AS base_rate, slope_low, slope_high, rows,
       CASE WHEN syy <> 0 THEN 1 - (syy - slope_low * s1y - coalesce(slope_high, 0) * s2y) / syy END AS r2
FROM b
"""
