"""Tables of a catalog schema: compaction that readers and writers don't notice, and dashboards stored by day."""

import glob
import os
import uuid

import duckdb
import pytest

from lending_rates import Tables, jobs
from lending_rates.operators import dashboard, indexes
from lending_rates.operators.protocols import dated_markets
from lending_rates.sources import catalog, sinks
from lending_rates.sources.tables import RAW_TABLES, table_path


@pytest.fixture()
def schema():
    return f"test_{uuid.uuid4().hex}"


def copy(spark, source, folder, names):
    for name in names:
        spark.read.parquet(table_path(source, name)).write.parquet(table_path(folder, name))


def rows(df):
    return sorted(map(str, df.collect()))


def test_compaction_keeps_every_column_and_running_readers(spark, odd_dir, folder, schema):
    copy(spark, odd_dir, folder, RAW_TABLES)
    # One more file, with a column that no job declares, and each of its rows twice.
    extra = spark.read.parquet(table_path(odd_dir, "silo_raw")).selectExpr("*", "'made up' AS remark").limit(3)
    extra.union(extra).write.mode("append").parquet(table_path(folder, "silo_raw"))
    root = catalog.register_tables(spark, folder, schema, RAW_TABLES)
    whole = lambda: spark.read.option("mergeSchema", "true").parquet(table_path(root, "silo_raw"))
    want, reader = whole().distinct(), Tables(spark, root).silo_raw
    before = reader.count()

    report = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in jobs.compact_raw_tables(spark, root).collect()}
    assert set(report) == set(RAW_TABLES)
    assert report["silo_raw"] == (before, want.count()) and before > want.count()
    assert rows(whole()) == rows(want) and "remark" in whole().columns
    assert reader.count() == before
    assert all(a == b for a, b in (tuple(r)[1:] for r in jobs.compact_raw_tables(spark, root).collect()))


def test_rows_appended_during_compaction_survive(spark, sf_small, folder, schema, monkeypatch):
    copy(spark, sf_small, folder, ["silo_raw"])
    root = catalog.register_tables(spark, folder, schema, ["silo_raw"])
    one = spark.read.parquet(table_path(sf_small, "silo_raw")).limit(1)
    early, late = one.selectExpr("* EXCEPT (block)", "-1L AS block"), one.selectExpr("* EXCEPT (block)", "-2L AS block")
    old = table_path(root, "silo_raw")
    find = catalog._added_since

    def append_then_find(*args):
        early.select(one.columns).write.mode("append").parquet(old)
        return find(*args)

    monkeypatch.setattr(catalog, "_added_since", append_then_find)
    catalog.compact_table(spark, root, "silo_raw")
    # This append looked up the table's location before the switch and ends after it.
    places = iter([old])
    monkeypatch.setattr(sinks, "table_path", lambda *a: next(places, None) or table_path(*a))
    sinks.append_staged(late.select(one.columns), root, "silo_raw")
    assert Tables(spark, root).silo_raw.where("block < 0").count() == 2


def test_folders_are_not_compacted(spark, sf_small):
    with pytest.raises(ValueError):
        jobs.compact_raw_tables(spark, sf_small)


def test_first_dashboard_run_stores_every_day(spark, sf_small, folder, schema):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(sf_small, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    got = jobs.dashboard_tables(spark, sf_small, schema, folder).collect()
    assert sorted(map(tuple, got)) == sorted(con.sql(dashboard.DASHBOARD_TABLES_SQL).fetchall())
    t = Tables(spark, sf_small)
    assert spark.table(f"{schema}.all_markets").columns == dated_markets(t).columns
    assert rows(spark.table(f"{schema}.all_markets")) == rows(dated_markets(t))
    assert spark.table(f"{schema}.rate_breakdown").count() == indexes.rate_breakdown(t).count()
    assert jobs.dashboard_tables(spark, sf_small, schema, folder).count() == 0


def stored(spark, schema):
    return sorted(map(tuple, spark.table(f"{schema}.t").collect()), key=str)


def test_only_changed_days_are_written(spark, folder, schema):
    def store(*values):
        frame = spark.createDataFrame(list(values), "day string, coin string, rate double").selectExpr(
            "CAST(day AS DATE) AS day", "coin", "rate")
        out = dashboard.store_changed_days(spark, frame, schema, "t", folder)
        assert stored(spark, schema) == sorted(map(tuple, frame.collect()), key=str) or not out.count()
        return {str(r["stored_day"]): r["rows_written"] for r in out.collect()}

    spark.sql(f"CREATE SCHEMA {schema}")
    a, b, c = ("2025-01-01", "x", 1.0), ("2025-01-02", None, None), ("2025-01-03", "x", 3.0)
    assert store() == {}
    assert store(a, a, b, c) == {"2025-01-01": 2, "2025-01-02": 1, "2025-01-03": 1}
    assert store(c, b, a, ("2025-01-01", "x", 1.0 + 1e-12)) == {}
    assert store(a, b, c) == {"2025-01-01": 1}
    assert store(a, ("2025-01-02", None, 0.0), c) == {"2025-01-02": 1}
    assert store(a, ("2025-01-04", "y", 4.0)) == {"2025-01-02": 0, "2025-01-03": 0, "2025-01-04": 1}
    assert store() == {"2025-01-01": 0, "2025-01-04": 0}
    assert store(a) == {"2025-01-01": 1}


def test_a_stopped_dashboard_run_is_completed(spark, sf_small, folder, schema, monkeypatch):
    store, done = dashboard.store_changed_days, []

    def stop_at_third(spark, rows, schema, name, folder):
        if len(done) == 2:
            raise RuntimeError("stopped")
        done.append(name)
        return store(spark, rows, schema, name, folder)

    monkeypatch.setattr(dashboard, "store_changed_days", stop_at_third)
    with pytest.raises(RuntimeError):
        jobs.dashboard_tables(spark, sf_small, schema, folder)
    monkeypatch.setattr(dashboard, "store_changed_days", store)
    rest = {r["table_name"] for r in jobs.dashboard_tables(spark, sf_small, schema, folder).collect()}
    assert rest == {"borrow_rate_index", "rate_breakdown", "index_by_stablecoin_daily"}
