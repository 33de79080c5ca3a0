"""Streaming jobs equal their batch forms across a stop, a restart and late files."""

import math

import pytest
from pyspark.sql import functions as F

from lending_rates import Tables
from lending_rates.operators import calendar, indexes, ingest
from lending_rates.sources.tables import BLOCK_COLUMN, RAW_TABLES, table_path
from lending_rates.streaming import epochs, ingest_stream
from lending_rates.streaming.calendar_stream import run_streaming_calendar
from lending_rates.streaming.ingest_stream import run_ingest_stream
from lending_rates.streaming.rate_index_stream import run_streaming_rate_index


def land(df, folder, parts):
    """Write ``df`` into a landing folder as one file per part."""
    for i, part in enumerate(parts):
        df.where(part).coalesce(1).write.mode("append").parquet(folder)


def test_calendar_stream_resumes_and_takes_late_blocks(spark, odd_dir, folder):
    blocks = Tables(spark, odd_dir).chain_blocks
    mid = blocks.selectExpr("percentile_approx(block, 0.5)").first()[0]
    landing = f"{folder}/landing"
    # Later blocks first; the earlier ones arrive after a restart.
    land(blocks, landing, [f"block >= {mid}"])
    first = run_streaming_calendar(spark, landing, f"{folder}/out", f"{folder}/ckpt")
    assert first.count() > 0
    land(blocks, landing, [f"block < {mid}", f"block >= {mid}"])  # the repeat changes nothing
    got = sorted(map(tuple, run_streaming_calendar(spark, landing, f"{folder}/out", f"{folder}/ckpt").collect()))
    want = sorted(map(tuple, calendar.rebuild_calendar(Tables(spark, odd_dir)).collect()))
    assert got == want


def _copy_raw(spark, src, dst):
    for t in RAW_TABLES:
        spark.read.parquet(table_path(src, t)).write.parquet(table_path(dst, t))


def test_ingest_stream_writes_each_block_once(spark, sf_small, folder):
    calls = Tables(spark, sf_small).call_results
    landing = f"{folder}/calls"
    target = f"{folder}/raw"
    _copy_raw(spark, sf_small, target)
    # Failed attempts land first; their retries and the rest arrive after a restart.
    land(calls, landing, ["error IS NOT NULL"])
    run_ingest_stream(spark, sf_small, landing, target, f"{folder}/state")
    land(calls, landing, ["error IS NULL AND block % 2 = 0", "error IS NULL AND block % 2 = 1"])
    streamed = run_ingest_stream(spark, sf_small, landing, target, f"{folder}/state")
    once = f"{folder}/raw-batch"
    _copy_raw(spark, sf_small, once)
    t = Tables(spark, sf_small)
    expected = []
    for name, fn, col in (("aave_raw", ingest.run_aave_ingest, "block"),
                          ("compound_raw", ingest.run_compound_ingest, "block_number"),
                          ("dolomite_raw", ingest.run_dolomite_ingest, "block"),
                          ("silo_raw", ingest.run_silo_ingest, "block")):
        expected += [tuple(r) for r in ingest.rows_written(fn(t, once), name, col).collect()]
    expected += [tuple(r) for r in ingest.run_fluid_ingest(t, once).collect()]
    assert sorted(map(tuple, streamed.collect())) == sorted(expected)
    for name in RAW_TABLES:
        a = Tables(spark, target).read(name)
        b = Tables(spark, once).read(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_stream_completes_fluid_blocks_read_over_several_batches(spark, sf_small, folder):
    fluid = Tables(spark, sf_small).call_results.where("method IN ('getFTokensEntireData', 'getVaultsEntireData')")
    # Made up for the test: a second vault page that repeats the first.
    second = fluid.where("method = 'getVaultsEntireData'").withColumn("args", F.lit("1"))
    calls = fluid.unionByName(second)
    landing, target, once = f"{folder}/calls", f"{folder}/raw", f"{folder}/raw-batch"
    for root in (target, once):
        _copy_raw(spark, sf_small, root)
    land(calls, landing, ["args = '0'"])
    run_ingest_stream(spark, sf_small, landing, target, f"{folder}/state")
    land(calls, landing, ["args = '1'", "method = 'getFTokensEntireData'"])
    streamed = run_ingest_stream(spark, sf_small, landing, target, f"{folder}/state", max_files_per_trigger=1)
    expected = ingest.run_fluid_ingest(Tables(spark, sf_small).with_tables(call_results=calls), once)
    assert {r.table_name for r in expected.collect()} == {"fluid_ftoken_raw", "fluid_vault_raw"}
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, expected.collect()))
    for name in ("fluid_ftoken_raw", "fluid_vault_raw"):
        a, b = Tables(spark, target).read(name), Tables(spark, once).read(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_stream_judges_a_block_by_all_its_reads(spark, sf_small, folder):
    pages = Tables(spark, sf_small).call_results.where("method = 'getVaultsEntireData' AND error IS NULL")
    # Made up for the test: a second page that only fails, and lands after the first.
    failed = pages.selectExpr("block", "contract", "method", "'1' AS args", "CAST(NULL AS STRING) AS result_hex",
                              "CAST(NULL AS STRING) AS result_json", "'timeout' AS error", "fetched_at")
    landing, target = f"{folder}/calls", f"{folder}/raw"
    _copy_raw(spark, sf_small, target)
    land(pages, landing, ["true"])
    land(failed, landing, ["block % 2 = 0"])
    written = run_ingest_stream(spark, sf_small, landing, target, f"{folder}/state", max_files_per_trigger=1).collect()
    assert written and all(r.table_name == "fluid_vault_raw" and r.block % 2 == 1 for r in written)


def test_ingest_stream_finishes_what_a_stopped_run_saved(spark, sf_small, folder, monkeypatch):
    landing, target, once, state = (f"{folder}/{name}" for name in ("calls", "raw", "raw-batch", "state"))
    for root in (target, once):
        _copy_raw(spark, sf_small, root)
    land(Tables(spark, sf_small).call_results, landing, ["true"])
    real = ingest_stream.append_staged

    def stops(staged, root, table):
        if table == "fluid_ftoken_raw":
            # Half of the blocks get through before the stop.
            real(staged.where("block % 2 = 0"), root, table)
            raise RuntimeError("stopped")
        real(staged, root, table)

    monkeypatch.setattr(ingest_stream, "append_staged", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        run_ingest_stream(spark, sf_small, landing, target, state)
    monkeypatch.setattr(ingest_stream, "append_staged", real)
    streamed = run_ingest_stream(spark, sf_small, landing, target, state).collect()
    t = Tables(spark, sf_small)
    for run in (ingest.run_aave_ingest, ingest.run_compound_ingest, ingest.run_dolomite_ingest, ingest.run_silo_ingest):
        run(t, once)
    fluid = {tuple(r) for r in ingest.run_fluid_ingest(t, once).collect()}
    assert fluid and fluid == {tuple(r) for r in streamed if r.table_name.startswith("fluid")}
    for name in RAW_TABLES:
        a, b = Tables(spark, target).read(name), Tables(spark, once).read(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rate_index_stream_updates_old_hours(spark, sf_small, folder):
    t = Tables(spark, sf_small)
    landing = {}
    for name in RAW_TABLES:
        landing[name] = f"{folder}/landing/{name}"
        col = BLOCK_COLUMN[name]
        # Newer blocks land first, then the backfill of older ones.
        mid = t.read(name).selectExpr(f"percentile_approx({col}, 0.5)").first()[0]
        land(t.read(name), landing[name], [f"{col} >= {mid}", f"{col} < {mid} OR {col} IS NULL"])
    got = run_streaming_rate_index(spark, sf_small, landing, f"{folder}/state", f"{folder}/out",
                                   max_files_per_trigger=1).collect()
    want = indexes.supply_rate_index(t).join(indexes.borrow_rate_index(t), "hour", "full").select(
        "hour", "supply_rate_index", "total_supply", "borrow_rate_index", "total_borrow").collect()
    g = {r[0]: r for r in got}
    w = {r[0]: r for r in want}
    assert set(g) == set(w)
    for h, row in w.items():
        for x, y in zip(g[h], row):
            assert (x is None and y is None) or x == y or math.isclose(x, y, rel_tol=1e-9)


def test_landed_rows_are_dealt_out_by_block_range(spark, folder):
    # Each of the four tasks has rows of all three ranges.
    rows = spark.range(0, 4000, 1, 4).selectExpr("id * 1000 % 300000 AS block")
    epochs.land(rows, f"{folder}/landed", 0, "block")
    assert len(spark.read.parquet(f"{folder}/landed").inputFiles()) == 3
    assert epochs.read_landed(spark, f"{folder}/landed", "block bigint").count() == 4000
