"""Decoding landed reads into raw rows: latest success wins, blocks are whole."""

import datetime as dt

import pytest

from lending_rates import Tables
from lending_rates.operators import ingest, snapshots
from lending_rates.sources.sinks import append_rows
from tests.fixtures import (
    ATOKEN, BLOCK, COMET, DEBT, HOUR, LENS, POOL, SILO, USDC, USDCE, base_folder, calendar_rows, write,
)

T0 = dt.datetime(2025, 1, 10, 5, 10)


def hexw(*values):
    return "0x" + "".join(f"{v:064x}" for v in values)


def attempt(block, contract, method, args, result, error=None, minutes=0):
    return (block, contract, method, args, result, None, error, T0 + dt.timedelta(minutes=minutes))


def aave_calls(block, scale=1, minutes=0):
    return [
        attempt(block, POOL, "getReserveData", USDC.upper().replace("0X", "0x"),
                hexw(0, 11 * scale, 22 * scale, 33 * scale, 44 * scale, *([0] * 10)), minutes=minutes),
        attempt(block, ATOKEN, "totalSupply", "", hexw(100 * scale), minutes=minutes),
        attempt(block, DEBT, "totalSupply", "", hexw(80 * scale), minutes=minutes),
    ]


@pytest.fixture()
def root(spark, folder):
    base_folder(spark, folder)
    return folder


def test_latest_success_wins_and_failures_are_ignored(spark, root):
    calls = aave_calls(BLOCK) + aave_calls(BLOCK, scale=2, minutes=5)
    calls.append(attempt(BLOCK, ATOKEN, "totalSupply", "", None, error="timeout", minutes=9))
    write(spark, root, "call_results", calls)
    rows = snapshots.aave_snapshot(Tables(spark, root)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (int(r["liquidityIndex"]), int(r["liquidityRate"]), int(r["variableBorrowIndex"]),
            int(r["variableBorrowRate"])) == (22, 44, 66, 88)
    assert int(r["totalSupply"]) == 200 and int(r["totalVariableDebt"]) == 160
    assert r["underlyingAsset"] == USDC and r["symbol"] == "usdc" and r["decimals"] == 6


def test_block_with_a_failed_read_yields_nothing_until_it_succeeds(spark, root):
    calls = aave_calls(BLOCK)[:2] + [attempt(BLOCK, DEBT, "totalSupply", "", None, error="reverted")]
    write(spark, root, "call_results", calls)
    assert snapshots.aave_snapshot(Tables(spark, root)).count() == 0
    failed = snapshots.failed_blocks(Tables(spark, root)).collect()
    assert [(r["protocol"], r["block"], r["failed_calls"], r["last_error"]) for r in failed] == [
        ("aave", BLOCK, 1, "reverted")]


def test_too_wide_word_drops_the_block(spark, root):
    calls = aave_calls(BLOCK)
    calls[1] = attempt(BLOCK, ATOKEN, "totalSupply", "", hexw(10**38))
    write(spark, root, "call_results", calls)
    assert snapshots.aave_snapshot(Tables(spark, root)).count() == 0
    q = snapshots.quarantine_bad_results(Tables(spark, root)).collect()
    assert [r["reason"] for r in q] == ["too_wide"]


def test_compound_needs_all_eleven_methods(spark, root):
    methods = list(snapshots.COMPOUND_METHODS)
    calls = [attempt(BLOCK, COMET.upper().replace("0X", "0x"), m, "", hexw(i + 1)) for i, m in enumerate(methods)]
    write(spark, root, "call_results", calls + [attempt(BLOCK + 1, COMET, m, "", hexw(1)) for m in methods[:-1]])
    rows = snapshots.compound_snapshot(Tables(spark, root)).collect()
    assert [(r["market"], r["block_number"]) for r in rows] == [(COMET, BLOCK)]
    r = rows[0]
    assert [int(r[c]) for c in snapshots.COMPOUND_METHODS.values()] == list(range(1, 12))


def test_silo_reads_need_the_lens_asset(spark, root):
    args_ok = f"{SILO},{USDCE.upper().replace('0X', '0x')}"
    methods = list(snapshots.SILO_METHODS)
    calls = [attempt(BLOCK, LENS, m, args_ok, hexw(i + 5)) for i, m in enumerate(methods)]
    calls += [attempt(BLOCK, LENS, m, f"{SILO},{USDC}", hexw(1)) for m in methods]
    write(spark, root, "call_results", calls)
    rows = snapshots.silo_snapshot(Tables(spark, root)).collect()
    assert len(rows) == 1 and rows[0]["silo_address"] == SILO and int(rows[0]["borrow_apy"]) == 5


def test_fluid_vault_pages_and_positions(spark, root):
    rec = '["{v}",false,true,[0,0,0,0,0,0,0,0,["{c}",18],["{d}",6]],["1"],[0,0,0,0,0,0,0,0,0,{r}],["0","{b}"],1]'
    page0 = "[" + rec.format(v="0xA", c="0xC", d="0xD", r=700, b="123") + "]"
    page1 = "[" + rec.format(v="0xB", c="0xC", d="0xD", r="\"800\"", b=456) + "]"
    calls = [(BLOCK, "0xR", "getVaultsEntireData", "0", None, page0, None, T0),
             (BLOCK, "0xR", "getVaultsEntireData", "1", None, page1, None, T0),
             (BLOCK + 1, "0xR", "getVaultsEntireData", "0", None, page0, None, T0),
             (BLOCK + 1, "0xR", "getVaultsEntireData", "1", None, None, "timeout", T0)]
    write(spark, root, "call_results", calls)
    rows = sorted(snapshots.fluid_vault_snapshot(Tables(spark, root)).collect(), key=lambda r: r["vault"])
    assert [(r["vault"], int(r["total_borrowed"]), int(r["borrow_rate"]), r["debt_token"], r["collateral_token"],
             r["block"]) for r in rows] == [("0xA", 123, 700, "0xD", "0xC", BLOCK), ("0xB", 456, 800, "0xD", "0xC", BLOCK)]


def test_ingest_appends_once_and_keeps_incomplete_blocks_pending(spark, root):
    write(spark, root, "hourly_blocks", calendar_rows([(BLOCK, HOUR), (BLOCK + 7, HOUR + dt.timedelta(hours=1))]))
    calls = aave_calls(BLOCK) + aave_calls(BLOCK + 7)[:2]
    write(spark, root, "call_results", calls)
    t = Tables(spark, root)
    first = ingest.run_aave_ingest(t)
    assert sorted(r["block"] for r in first.collect()) == [BLOCK]
    again = ingest.run_aave_ingest(Tables(spark, root))
    assert again.count() == 0
    assert Tables(spark, root).aave_raw.count() == 1


def test_append_stage_is_stable(spark, root):
    rows = spark.createDataFrame([(SILO, 1, 2, 3, 4, BLOCK)],
                                 "silo_address string, borrow_apy int, deposit_apy int, "
                                 "total_borrow_amount_with_interest int, total_deposits_with_interest int, block bigint")
    staged = append_rows(rows, root, "silo_raw")
    assert staged.count() == 1 and Tables(spark, root).silo_raw.count() == 1
