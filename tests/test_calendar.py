"""Calendar jobs against a brute-force computation over the block feed."""

import datetime as dt

import pytest

from lending_rates import Tables
from lending_rates.operators import calendar
from lending_rates.sources import sinks
from tests.fixtures import calendar_rows, write


def brute_force(blocks):
    """First block at or after every hour from the first to the last block's hour."""
    ts = [t for _, t in blocks]
    h = min(ts).replace(minute=0, second=0, microsecond=0)
    last = max(ts).replace(minute=0, second=0, microsecond=0)
    out = {}
    while h <= last:
        out[h] = min(b for b, t in blocks if t >= h)
        h += dt.timedelta(hours=1)
    return out


def test_rebuild_matches_brute_force_on_odd_feed(spark, odd_dir):
    t = Tables(spark, odd_dir)
    blocks = [(r["block"], r["ts"]) for r in t.chain_blocks.collect()]
    got = {r["hour"]: r["first_block"] for r in calendar.rebuild_calendar(t).collect()}
    assert got == brute_force(blocks)


def test_out_of_order_and_repeated_blocks(spark, folder):
    base = dt.datetime(2025, 1, 1)
    # Block 50 has an earlier time than block 40: the smallest block at or after the hour wins.
    blocks = [(40, base + dt.timedelta(minutes=90)), (50, base + dt.timedelta(minutes=30)),
              (60, base + dt.timedelta(hours=4, minutes=1)), (60, base + dt.timedelta(hours=4, minutes=1))]
    write(spark, folder, "chain_blocks", blocks)
    t = Tables(spark, folder)
    got = {r["hour"]: r["first_block"] for r in calendar.rebuild_calendar(t).collect()}
    assert got == brute_force(blocks)
    halts = [(r["halt_start"], r["halt_end"], r["hours"], r["next_block"]) for r in calendar.chain_halts(t).collect()]
    assert halts == [(base + dt.timedelta(hours=2), base + dt.timedelta(hours=3), 2, 60)]


def test_extend_calendar_appends_once(spark, folder):
    base = dt.datetime(2025, 1, 1)
    write(spark, folder, "hourly_blocks", calendar_rows([(10, base)]))
    write(spark, folder, "chain_blocks",
          [(10, base), (11, base + dt.timedelta(minutes=70)), (12, base + dt.timedelta(hours=3, minutes=5))])
    t = Tables(spark, folder)
    rows = calendar.extend_calendar(t, as_of=base + dt.timedelta(hours=5))
    got = [(r["hour"], r["first_block"]) for r in rows.collect()]
    assert sorted(got) == [(base + dt.timedelta(hours=1), 11), (base + dt.timedelta(hours=2), 12),
                           (base + dt.timedelta(hours=3), 12)]
    sinks.append_rows(rows, folder, "hourly_blocks")
    assert calendar.extend_calendar(Tables(spark, folder), as_of=base + dt.timedelta(hours=5)).count() == 0


def test_extend_empty_calendar_needs_start(spark, folder):
    write(spark, folder, "hourly_blocks", [])
    write(spark, folder, "chain_blocks", [(10, dt.datetime(2025, 1, 1))])
    with pytest.raises(ValueError):
        calendar.extend_calendar(Tables(spark, folder), as_of="2025-01-02 00:00:00")
