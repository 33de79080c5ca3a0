"""Stored snapshots checked against repeated reads, and written blocks completed.  All rows are made up for the tests."""

import datetime as dt

from lending_rates import Tables, jobs

from tests.fixtures import BLOCK, HOUR, LENS, SILO, USDCE, E, base_folder, calendar_rows, write

AT = dt.datetime(2025, 1, 10, 6)
VALUES = {"borrowAPY": 5, "depositAPY": 3, "totalBorrowAmountWithInterest": 700, "totalDepositsWithInterest": 900}


def lens_reads(silo, block=BLOCK, error=None, minute=0, **changed):
    """One read of each lens method for a silo."""
    values = {**VALUES, **changed}
    return [(block, LENS, method, f"{silo},{USDCE}", None if error else f"0x{value:064x}", None, error,
             AT + dt.timedelta(minutes=minute)) for method, value in values.items()]


def stored(silo, block=BLOCK, apy=5):
    return (silo, E(apy), E(3), E(700), E(900), block)


def test_verify_lists_missing_and_differing_rows(spark, folder):
    base_folder(spark, folder)
    silos = [f"0x{i:040x}" for i in range(0xA0, 0xA6)]
    reads = [r for silo in silos[:5] for r in lens_reads(silo)] + lens_reads(silos[0], error="timeout", minute=1)
    reads += lens_reads(silos[2], minute=2, depositAPY=4) + lens_reads(silos[5])[:3]
    write(spark, folder, "audit_reads", reads + reads)
    write(spark, folder, "silo_raw", [
        stored(silos[0].upper().replace("0X", "0x")), stored(silos[0]),  # agrees, twice
        stored(silos[1], apy=6), stored(silos[1], apy=7),  # no copy has the value read
        stored(silos[2]),  # the latest read differs
        stored(silos[3], apy=9), stored(silos[3]),  # one copy agrees
        stored(silos[4], block=BLOCK + 1), stored(silos[5], apy=1)])  # other block; incomplete reads
    rows = {(r.table_name, r.block, r.market, r.status, tuple(r.fields)) for r in jobs.verify_raw_tables(spark, folder).collect()}
    assert rows == {("silo_raw", BLOCK, silos[1], "differs", ("borrow_apy",)),
                    ("silo_raw", BLOCK, silos[2], "differs", ("deposit_apy",)),
                    ("silo_raw", BLOCK, silos[4], "missing", ())}


def test_repair_fills_markets_that_written_blocks_lack(spark, folder):
    base_folder(spark, folder)
    other, late, unread = "0x" + "Ab" * 20, "0x" + "cd" * 20, "0x" + "ef" * 20
    write(spark, folder, "hourly_blocks", calendar_rows([(BLOCK, HOUR), (BLOCK + 9, HOUR + dt.timedelta(hours=1))]))
    write(spark, folder, "silo_markets", [(SILO, "one", None, 1), (other, "two", None, 1), (other, "two", None, 1),
                                          (late, "three", None, BLOCK), (unread, "four", None, 1), (None, "five", None, 1)])
    write(spark, folder, "silo_raw", [stored(SILO)])
    write(spark, folder, "call_results", lens_reads(other) + lens_reads(late) + lens_reads(unread, error="timeout")
          + lens_reads(other, block=BLOCK + 9))
    rows = {tuple(r) for r in jobs.repair_partial_blocks(spark, folder).collect()}
    assert rows == {("silo_raw", BLOCK, other.lower(), True), ("silo_raw", BLOCK, unread, False)}
    # The silo is spelled as in the market list; the block without any row is left to the ingest.
    assert {tuple(r) for r in Tables(spark, folder).silo_raw.collect()} == {stored(SILO), stored(other)}
    assert [tuple(r) for r in jobs.repair_partial_blocks(spark, folder).collect()] == [("silo_raw", BLOCK, unread, False)]
    assert Tables(spark, folder).silo_raw.count() == 2


def test_expected_markets_follow_the_registry(spark, folder):
    from lending_rates.operators import verification

    base_folder(spark, folder)
    blocks = (5, 10, 500, 501)
    write(spark, folder, "hourly_blocks", calendar_rows([(b, HOUR + dt.timedelta(hours=i)) for i, b in enumerate(blocks)]))
    t = Tables(spark, folder)
    for table, first in (("aave_raw", 10), ("compound_raw", 501), ("dolomite_raw", 5)):
        written = t.with_tables(**{table: t.hourly_blocks.selectExpr("first_block AS block", "first_block AS block_number")})
        found = verification.expected_markets(written, t.registry, table).collect()
        assert sorted(r.block for r in found) == [b for b in blocks if b >= first]
    none = t.with_tables(fluid_ftoken_raw=t.hourly_blocks.selectExpr("first_block AS block"))
    assert verification.expected_markets(none, t.registry, "fluid_ftoken_raw").count() == 0
