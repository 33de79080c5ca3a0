"""Hand-computed rows of the interest and index reports.  All rows are made up for the tests."""

import datetime as dt
import math

import pytest

from lending_rates import Tables, jobs

from tests.fixtures import BLOCK, HOUR, LENS, SILO, USDC, USDCE, USDT, E, base_folder, calendar_rows, write

DAY = dt.datetime(2025, 1, 10)


def reserve(block, supplied, rate, token=USDC, index=1):
    """An Aave row with ``supplied`` units and an annual rate in per cent."""
    return (token, "x", "usdc" if token == USDC else "usdt", 6, E(index, 25), E(index, 25), E(rate, 25), E(2 * rate, 25),
            E(supplied, 6), E(0), block)


def close(row, expected):
    return all(a == b if not isinstance(b, float) else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
               for a, b in zip(row, expected, strict=True))


def test_index_change_is_explained_by_rates_and_balances(spark, folder):
    base_folder(spark, folder)
    write(spark, folder, "hourly_blocks", calendar_rows([(1, DAY), (2, DAY + dt.timedelta(days=3)), (3, DAY + dt.timedelta(days=4))]))
    # First 100 at 4 %; then 300 at 6 % joined by 100 at 2 %; then only the second coin.
    write(spark, folder, "aave_raw", [reserve(1, 100, 4), reserve(2, 300, 6), reserve(2, 100, 2, USDT), reserve(3, 50, 2, USDT)])
    rows = {(r.day.day, r.stablecoin): tuple(r)[3:] for r in jobs.index_change_drivers(spark, folder).collect()}
    assert set(rows) == {(13, USDC), (13, USDT), (14, USDC), (14, USDT)}
    # Index: 4 %, 5 %, 2 %.  The mean of the first two is 4.5 %.
    assert close(rows[13, USDC], (0.875 * 0.02, -0.25 * (0.05 - 0.045), 0.01))
    assert close(rows[13, USDT], (0.0, 0.25 * (0.02 - 0.045), 0.01))
    for day, change in ((13, 0.01), (14, -0.03)):
        assert math.isclose(sum(r[0] + r[1] for (d, _), r in rows.items() if d == day), change)


def test_accrued_rates_count_midnight_in_both_days(spark, folder):
    base_folder(spark, folder)
    hours = [DAY + dt.timedelta(hours=h) for h in (0, 12, 24, 30)]
    write(spark, folder, "hourly_blocks", calendar_rows(list(enumerate(hours))))
    rows = [reserve(0, 1, 10, index=100), reserve(1, 1, 20, index=101), reserve(2, 1, 60, index=102), reserve(3, 1, 5, index=102)]
    write(spark, folder, "aave_raw", rows + rows[:1])
    first, second = sorted(jobs.accrued_vs_quoted_rates(spark, folder).collect(), key=lambda r: r.day)
    assert close(first, ("aave", USDC, DAY.date(), 0.02 * 365, 0.15, 0.02 * 365, 0.3, 3))
    assert close(second, ("aave", USDC, DAY.date() + dt.timedelta(days=1), 0.0, 0.6, 0.0, 1.2, 2))


def test_flows_leave_out_interest(spark, folder):
    base_folder(spark, folder)
    write(spark, folder, "hourly_blocks", calendar_rows([(1, DAY), (2, DAY + dt.timedelta(hours=73)), (3, DAY + dt.timedelta(hours=74))]))
    rows = [reserve(1, 8760, 10), reserve(2, 9000, 10), reserve(3, 9000, 10)]
    write(spark, folder, "aave_raw", rows + rows[:1])
    first, second = sorted(jobs.net_capital_flows(spark, folder).collect(), key=lambda r: r.day)
    assert close(first, (
        DAY.date(), "aave", USDC, 240.0, 7.3, 232.7, 0.0, 0.0, 0.0))
    assert second.day == DAY.date() + dt.timedelta(days=3) and second.supply_change == 0


def test_refresh_completes_a_stopped_run(spark, folder, monkeypatch):
    base_folder(spark, folder)
    later = HOUR + dt.timedelta(hours=1)
    write(spark, folder, "chain_blocks", [(BLOCK, HOUR), (BLOCK + 9, later)])
    write(spark, folder, "silo_markets", [(SILO, "one", None, 1)])
    write(spark, folder, "call_results", [
        (BLOCK + 9, LENS, method, f"{SILO},{USDCE}", f"0x{10 ** 18:064x}", None, None, later)
        for method in ("borrowAPY", "depositAPY", "totalBorrowAmountWithInterest", "totalDepositsWithInterest")])

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "silo_ingest", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.refresh_markets(spark, folder, later)
    assert Tables(spark, folder).silo_raw.count() == 0
    for _ in range(2):
        row, = jobs.refresh_markets(spark, folder, later).collect()
        assert (row.protocol, row.hour, row.block_number, row.market_name) == ("silo", later, BLOCK + 9, "one")
    assert Tables(spark, folder).hourly_blocks.count() == 2
