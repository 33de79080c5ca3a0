"""One hand-computed row per protocol, worked out from the formulas."""

import math

import pytest
from pyspark.sql import functions as F

from lending_rates import Tables
from lending_rates.operators import indexes, protocols
from tests.fixtures import (
    BLOCK, COMET, DAI, USDC, USDT, E, base_folder, write,
)


@pytest.fixture(scope="module")
def golden(spark):
    from lending_rates.session import run_folder
    root = run_folder(spark, "golden")
    base_folder(spark, root)
    write(spark, root, "aave_raw", [(USDC, "Aave USDC", "usdc", 6, E(1, 27), E(1, 27), E(4, 25), E(6, 25),
                                     E(1, 14), E(8, 13), BLOCK)])
    write(spark, root, "compound_raw", [(COMET, E(16, 12), E(2, 13), E(1, 15), E(9, 17), E(8, 17), E(1, 15),
                                         E(5, 10), E(1, 11), E(15, 8), E(2, 9), E(5, 9), BLOCK)])
    write(spark, root, "dolomite_raw", [(1, DAI.upper().replace("0X", "0x"), BLOCK, E(12, 17), E(11, 17), 0,
                                         E(3, 24), E(5, 24), E(2, 9), E(85, 16))])
    write(spark, root, "fluid_ftoken_raw", [("Fluid USDC", "fUSDC", 6, USDC, E(1, 13), E(1, 13), E(2, 12),
                                             E(500), BLOCK)])
    write(spark, root, "fluid_vault_raw", [("0x" + "1" * 40, E(6, 12), E(700), USDC, "0x" + "9" * 40, BLOCK),
                                           ("0x" + "2" * 40, E(2, 12), E(1100), USDC, "0x" + "9" * 40, BLOCK),
                                           ("0x" + "3" * 40, E(5, 12), E(900), USDT, "0x" + "9" * 40, BLOCK)])
    write(spark, root, "silo_markets", [("0x" + "f" * 40, "Silo A", "USDC.e", 5)])
    write(spark, root, "silo_raw", [("0x" + "f" * 40, E(7, 16), E(3, 16), E(1, 12), E(2, 12), BLOCK)])
    return Tables(spark, root)


EXPECTED = {
    "aave": (100_000_000, 80_000_000, 0.04, 0.06, 0.04, 0.06),
    "compound": (20_000_000, 16_000_000, 0.047304, 0.063072, 0.0551934, 0.058141125),
    "dolomite": (5_500_000, 3_600_000, 0.03509096727272727, 0.063072, 0.03509096727272727, 0.063072),
    "fluid": (10_000_000, 8_000_000, 0.05, 0.08, 0.07, 0.08),
    "silo": (2_000_000, 1_000_000, 0.03, 0.07, 0.03, 0.07),
}


@pytest.mark.parametrize("protocol", list(EXPECTED))
def test_golden_row(golden, protocol):
    rows = protocols.SUMMARIES[protocol](golden).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["protocol"] == protocol and r["block_number"] == BLOCK and r["hour"] is not None
    got = tuple(r[m] for m in protocols.MEASURES)
    for g, e in zip(got, EXPECTED[protocol]):
        assert math.isclose(g, e, rel_tol=1e-12), (protocol, got)


def test_golden_indexes(golden):
    s = indexes.supply_rate_index(golden).collect()[0]
    b = indexes.borrow_rate_index(golden).collect()[0]
    assert math.isclose(s["supply_rate_index"], 0.04404995141818182, rel_tol=1e-12)
    assert math.isclose(s["total_supply"], 137_500_000, rel_tol=1e-12)
    assert math.isclose(b["borrow_rate_index"], 0.06139334438305709, rel_tol=1e-12)
    assert math.isclose(b["total_borrow"], 108_600_000, rel_tol=1e-12)


def test_union_count_is_sum_of_parts(golden):
    total = protocols.all_markets(golden).count()
    assert total == sum(fn(golden).count() for fn in protocols.SUMMARIES.values())


def test_dolomite_matches_address_ignoring_case(golden):
    r = protocols.dolomite_summary(golden).collect()[0]
    assert r["market_name"] == "DAI"


def test_usdt_vault_does_not_leak_into_usdc(golden):
    r = protocols.fluid_summary(golden).where(F.col("market_name") == "USDC").collect()[0]
    assert math.isclose(r["total_borrow_f"], 8_000_000)
