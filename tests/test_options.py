"""Optional behaviours: per-market work keys, breakdown periods, the silo label."""

import pytest
from pyspark.sql import functions as F

from lending_rates import Tables
from lending_rates.operators import backfill, indexes, protocols


def test_by_market_pending_adds_later_markets(spark, sf_small):
    t = Tables(spark, sf_small)
    per_block = backfill.compound_pending(t).count()
    per_market = backfill.compound_pending(t, by_market=True)
    assert per_market.count() >= per_block
    have = t.compound_raw.select(F.col("market").alias("contract_address"), F.col("block_number").alias("block"))
    assert per_market.join(have, ["contract_address", "block"], "left_semi").count() == 0
    assert backfill.silo_pending(t, by_market=True).count() >= backfill.silo_pending(t).count()


def test_breakdown_periods_agree_on_weights(spark, sf_small):
    t = Tables(spark, sf_small)
    day = indexes.rate_breakdown(t)
    month = indexes.rate_breakdown(t, period="month")
    assert "day" in day.columns and "period_start" in month.columns
    # Hours summed across days equal hours of the month.
    d = day.groupBy(F.date_trunc("month", "day").alias("m"), "protocol", "stablecoin").agg(F.sum("hours").alias("h"))
    m = month.select(F.col("period_start").alias("m"), "protocol", "stablecoin", F.col("hours").alias("h"))
    assert d.exceptAll(m).count() == 0
    with pytest.raises(ValueError):
        indexes.rate_breakdown(t, period="fortnight")


def test_silo_label_is_a_parameter(spark, sf_small):
    t = Tables(spark, sf_small)
    reg = t.registry
    rows = protocols.silo_summary(t, reg, debt_asset_symbol="USDC.e").select("debt_asset_address").distinct().collect()
    assert [r[0] for r in rows] == [reg.asset("USDC.e").address]
