"""Edge cases of the canonical table and the indexes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lending_rates import Tables
from lending_rates.operators import indexes, protocols
from tests.fixtures import BLOCK, COMET, HOUR, USDC, E, base_folder, calendar_rows, write


@pytest.fixture()
def root(spark, folder):
    base_folder(spark, folder)
    return folder


def test_fluid_token_without_vaults_owes_zero(spark, root):
    write(spark, root, "fluid_ftoken_raw", [("Fluid USDC", "fUSDC", 6, USDC, E(1, 13), E(1, 13), E(0), E(500), BLOCK)])
    r = protocols.fluid_summary(Tables(spark, root)).collect()[0]
    assert r["total_borrow_f"] == 0.0 and r["borrow_rate_f"] == 0.0 and r["net_borrow_rate_f"] == 0.0


def test_fluid_zero_debt_group_has_null_rate(spark, root):
    write(spark, root, "fluid_ftoken_raw", [("Fluid USDC", "fUSDC", 6, USDC, E(1, 13), E(1, 13), E(0), E(500), BLOCK)])
    write(spark, root, "fluid_vault_raw", [("0x" + "1" * 40, E(0), E(700), USDC, "0x" + "9" * 40, BLOCK)])
    r = protocols.fluid_summary(Tables(spark, root)).collect()[0]
    assert r["total_borrow_f"] == 0.0 and r["borrow_rate_f"] is None


def test_fluid_lower_cased_debt_token_is_dropped(spark, root):
    write(spark, root, "fluid_ftoken_raw", [("Fluid USDC", "fUSDC", 6, USDC, E(1, 13), E(1, 13), E(0), E(500), BLOCK)])
    write(spark, root, "fluid_vault_raw", [("0x" + "1" * 40, E(5, 12), E(700), USDC.upper().replace("0X", "0x"),
                                            "0x" + "9" * 40, BLOCK)])
    r = protocols.fluid_summary(Tables(spark, root)).collect()[0]
    assert r["total_borrow_f"] == 0.0


def _compound(total_supply, total_borrow, borrow_speed):
    return (COMET, total_borrow, total_supply, E(1, 15), E(9, 17), E(8, 17), E(1, 15), borrow_speed, E(1, 11),
            E(15, 8), E(2, 9), E(5, 9), BLOCK)


def test_compound_zero_supply_gives_null_net_rate(spark, root):
    write(spark, root, "compound_raw", [_compound(E(0), E(0), E(5, 10))])
    r = protocols.compound_summary(Tables(spark, root)).collect()[0]
    assert r["net_supply_rate_f"] is None and r["net_borrow_rate_f"] is None
    assert r["supply_rate_f"] is not None


def test_compound_large_reward_gives_negative_borrow_rate(spark, root):
    write(spark, root, "compound_raw", [_compound(E(2, 13), E(1, 6), E(5, 14))])
    r = protocols.compound_summary(Tables(spark, root)).collect()[0]
    assert r["net_borrow_rate_f"] < 0


def test_compound_lower_cased_market_is_dropped(spark, root):
    row = list(_compound(E(2, 13), E(1, 13), E(5, 10)))
    row[0] = COMET.upper().replace("0X", "0x")
    write(spark, root, "compound_raw", [tuple(row)])
    assert protocols.compound_summary(Tables(spark, root)).count() == 0


def test_unknown_silo_and_orphan_block(spark, root):
    write(spark, root, "silo_raw", [("0x" + "e" * 40, E(7, 16), E(3, 16), E(1, 12), E(2, 12), BLOCK + 1)])
    r = protocols.silo_summary(Tables(spark, root)).collect()[0]
    assert r["market_name"] is None and r["hour"] is None
    assert r["debt_asset_address"] == USDC
    assert indexes.supply_rate_index(Tables(spark, root)).count() == 0


def test_repeated_rows_and_shared_blocks_repeat(spark, root):
    row = ("0x" + "f" * 40, E(7, 16), E(3, 16), E(1, 12), E(2, 12), BLOCK)
    write(spark, root, "silo_raw", [row, row])
    write(spark, root, "silo_markets", [("0x" + "f" * 40, "Silo A", None, 5)])
    # Two hours served by the same block.
    t = Tables(spark, root).with_tables(hourly_blocks=spark.createDataFrame(
        calendar_rows([(BLOCK, HOUR), (BLOCK, HOUR + dt.timedelta(hours=1))]),
        "timestamp bigint, hour timestamp, first_block bigint"))
    assert protocols.silo_summary(t).count() == 4


def test_index_lies_between_rates(spark, sf_small):
    t = Tables(spark, sf_small)
    am = protocols.all_markets(t).where("hour IS NOT NULL AND net_supply_rate_f IS NOT NULL AND total_supply_f > 0")
    bounds = am.groupBy("hour").agg(F.min("net_supply_rate_f").alias("lo"), F.max("net_supply_rate_f").alias("hi"))
    idx = indexes.supply_rate_index(t).join(bounds, "hour").where("supply_rate_index IS NOT NULL")
    eps = 1e-12
    bad = idx.where(f"supply_rate_index < lo - {eps} * abs(lo) OR supply_rate_index > hi + {eps} * abs(hi)")
    assert bad.count() == 0
