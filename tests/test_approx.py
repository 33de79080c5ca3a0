"""Approximate aggregates against exact answers, within their stated error."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from lending_rates import Tables
from lending_rates.operators import analytics, protocols


def test_distinct_vaults_within_five_percent(spark, sf_small):
    t = Tables(spark, sf_small)
    got = {r["day"]: r for r in analytics.approx_distinct_vaults(t).collect()}
    cal = t.hourly_blocks.select(F.col("first_block").alias("block"), F.to_date("hour").alias("day"))
    exact = (t.fluid_vault_raw.select("block", F.lower("vault").alias("vault")).join(cal, "block")
             .groupBy("day").agg(F.count_distinct("vault").alias("n"), F.count_distinct("block").alias("b")))
    rows = exact.collect()
    assert rows and set(got) == {r["day"] for r in rows}
    for r in rows:
        assert got[r["day"]]["blocks"] == r["b"]
        assert abs(got[r["day"]]["approx_vaults"] - r["n"]) <= 0.05 * r["n"]


def test_percentiles_are_group_values_of_nearby_rank(spark, sf_small):
    t = Tables(spark, sf_small)
    got = analytics.rate_percentiles(t).collect()
    rows = protocols.dated_markets(t).where("net_supply_rate_f IS NOT NULL").select(
        F.to_date("hour").alias("day"), "protocol", "net_supply_rate_f").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r["day"], r["protocol"])].append(r["net_supply_rate_f"])
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["day"], r["protocol"])])
        n = len(values)
        assert r["n_rows"] == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
