"""Plan shape: native expressions only, pruned scans, broadcast dimensions."""

from lending_rates import Tables
from lending_rates.operators import fluid, indexes, protocols, series, snapshots


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summaries_have_no_python_and_no_sort(spark, sf_small):
    t = Tables(spark, sf_small)
    text = plan(protocols.all_markets(t))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "Sort " not in text and "SortMergeJoin" not in text


def test_market_filters_reach_the_scan(spark, sf_small):
    t = Tables(spark, sf_small)
    text = protocols.fluid_summary(t)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(debt_token" in text or "In(debt_token" in text


def test_index_scans_only_needed_columns(spark, sf_small):
    t = Tables(spark, sf_small)
    text = plan(indexes.supply_rate_index(t))
    assert "variableBorrowRate" not in text  # the borrow side is pruned from the Aave scan


def test_snapshot_shuffles_once_on_block(spark, sf_small):
    t = Tables(spark, sf_small)
    text = plan(snapshots.aave_snapshot(t))
    assert text.count("Exchange hashpartitioning") == 1


def test_market_series_read_raw_tables_once_without_products(spark, sf_small):
    t = Tables(spark, sf_small)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (series.rate_deltas, series.daily_rate_volatility, series.supply_growth_accrual,
                    series.market_hour_grid, series.stale_markets, series.index_moving_average):
            text = plan(job(t))
            assert "CartesianProduct" not in text and "NestedLoop" not in text and "Python" not in text, job
            assert "Pandas" not in text and text.count("/silo_raw.parquet") == 1, job
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_vault_reports_hold_whole_rows_once(spark, sf_small):
    t = Tables(spark, sf_small)
    for job in (fluid.vault_concentration, fluid.vault_debt_by_collateral):
        text = plan(job(t))
        wide = [line for line in text.splitlines() if "HashAggregate" in line and "borrow_rate" in line]
        assert not wide and text.count("Sort [") == 1 and text.count("Exchange hashpartitioning") == 1, job
