"""One entry point per job: ``job(spark, root, ...) -> DataFrame``.

``root`` is a data folder holding one Parquet table per name.  Jobs that write
take the folder to write into as an argument (by default ``root`` itself);
they never write anywhere else except staging files below the session's
checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lending_rates.operators import (
    accrual, analytics, backfill, calendar, dashboard, fetch, fluid, indexes, ingest, protocols, quality, series, snapshots,
    vault_api, verification,
)
from lending_rates.plans import views
from lending_rates.plans.presentation import latest_first
from lending_rates.session import prepare_session
from lending_rates.sources import catalog, sinks
from lending_rates.sources.tables import CATALOG_ROOT, RAW_TABLES, Tables


def tables(spark: SparkSession, root: str) -> Tables:
    prepare_session(spark)
    return Tables(spark, root)


# ------------------------------------------------------------ canonical table and indexes

def aave_summary(spark, root): return protocols.aave_summary(tables(spark, root))
def compound_summary(spark, root): return protocols.compound_summary(tables(spark, root))
def dolomite_summary(spark, root): return protocols.dolomite_summary(tables(spark, root))
def fluid_summary(spark, root): return protocols.fluid_summary(tables(spark, root))
def silo_summary(spark, root): return protocols.silo_summary(tables(spark, root))
def all_markets(spark, root): return protocols.all_markets(tables(spark, root))
def supply_rate_index(spark, root): return indexes.supply_rate_index(tables(spark, root))
def borrow_rate_index(spark, root): return indexes.borrow_rate_index(tables(spark, root))
def rate_indexes(spark, root): return indexes.rate_indexes(tables(spark, root))
def stablecoin_rate_index(spark, root): return indexes.stablecoin_rate_index(tables(spark, root))
def rate_breakdown(spark, root): return indexes.rate_breakdown(tables(spark, root))
def index_by_stablecoin_daily(spark, root): return indexes.index_by_stablecoin_daily(tables(spark, root))
def index_change_drivers(spark, root): return indexes.index_change_drivers(tables(spark, root))
def accrued_vs_quoted_rates(spark, root): return accrual.accrued_vs_quoted_rates(tables(spark, root))
def net_capital_flows(spark, root): return accrual.net_capital_flows(tables(spark, root))
def protocol_market_share(spark, root): return indexes.protocol_market_share(tables(spark, root))
def stablecoin_totals_hourly(spark, root): return indexes.stablecoin_totals_hourly(tables(spark, root))
def cross_protocol_spread(spark, root): return indexes.cross_protocol_spread(tables(spark, root))
def market_utilization(spark, root): return indexes.market_utilization(tables(spark, root))


def publish_views(spark, root, prefix: str = "") -> DataFrame:
    """Register the five summaries and their union as temporary views (replacing
    older ones) and return the union read back through SQL, newest first."""
    names = views.publish_views(tables(spark, root), prefix)
    return latest_first(spark.sql(f"SELECT * FROM {names[-1]}"))


# ------------------------------------------------------------ market series and reports

def rate_deltas(spark, root): return series.rate_deltas(tables(spark, root))
def daily_rate_volatility(spark, root): return series.daily_rate_volatility(tables(spark, root))
def supply_growth_accrual(spark, root): return series.supply_growth_accrual(tables(spark, root))
def market_hour_grid(spark, root): return series.market_hour_grid(tables(spark, root))
def stale_markets(spark, root): return series.stale_markets(tables(spark, root))
def index_daily_ohlc(spark, root): return series.index_daily_ohlc(tables(spark, root))
def index_moving_average(spark, root): return series.index_moving_average(tables(spark, root))
def latest_rates(spark, root): return series.latest_rates(tables(spark, root))
def top_markets_by_supply(spark, root): return series.top_markets_by_supply(tables(spark, root))
def compound_incentives(spark, root): return analytics.compound_incentives(tables(spark, root))
def silo_continuous_rates(spark, root): return analytics.silo_continuous_rates(tables(spark, root))
def silo_rankings(spark, root): return analytics.silo_rankings(tables(spark, root))
def rate_percentiles(spark, root): return analytics.rate_percentiles(tables(spark, root))
def approx_distinct_vaults(spark, root): return analytics.approx_distinct_vaults(tables(spark, root))
def rate_curve_fit(spark, root): return analytics.rate_curve_fit(tables(spark, root))
def fluid_debt_by_token(spark, root): return fluid.fluid_debt_by_token(tables(spark, root))
def vault_concentration(spark, root): return fluid.vault_concentration(tables(spark, root))
def vault_debt_by_collateral(spark, root): return fluid.vault_debt_by_collateral(tables(spark, root))
def ftoken_exchange_rate(spark, root): return fluid.ftoken_exchange_rate(tables(spark, root))


# ------------------------------------------------------------ calendar

def rebuild_calendar(spark, root): return calendar.rebuild_calendar(tables(spark, root))
def calendar_gaps(spark, root): return calendar.calendar_gaps(tables(spark, root))
def calendar_audit(spark, root): return calendar.calendar_audit(tables(spark, root))
def chain_halts(spark, root): return calendar.chain_halts(tables(spark, root))
def shared_block_hours(spark, root): return calendar.shared_block_hours(tables(spark, root))


def extend_calendar(spark, root, as_of: dt.datetime | str = "2025-02-28 23:59:59",
                    start: dt.datetime | str | None = None, target_root: str | None = None) -> DataFrame:
    """Append the hours after the latest stored hour to ``hourly_blocks``; return them."""
    t = tables(spark, root)
    target = target_root or root
    cal = Tables(spark, target).read("hourly_blocks") if target_root else t.hourly_blocks
    rows = calendar.extend_calendar(t.with_tables(hourly_blocks=cal), as_of, start)
    return sinks.append_rows(rows, target, "hourly_blocks")


# ------------------------------------------------------------ backfill work

def aave_pending(spark, root): return backfill.aave_pending(tables(spark, root))
def compound_pending(spark, root): return backfill.compound_pending(tables(spark, root))
def dolomite_pending(spark, root): return backfill.dolomite_pending(tables(spark, root))
def fluid_pending(spark, root): return backfill.fluid_pending(tables(spark, root))
def silo_pending(spark, root): return backfill.silo_pending(tables(spark, root))
def silo_work_batches(spark, root): return backfill.silo_work_batches(tables(spark, root))
def compound_work_batches(spark, root): return backfill.compound_work_batches(tables(spark, root))
def pending_work_summary(spark, root): return backfill.pending_work_summary(tables(spark, root))


# ------------------------------------------------------------ landed reads

def decode_call_results(spark, root): return snapshots.decode_call_results(tables(spark, root))
def failed_blocks(spark, root): return snapshots.failed_blocks(tables(spark, root))
def compound_rate_requests(spark, root): return snapshots.compound_rate_requests(tables(spark, root))
def aave_snapshot(spark, root): return snapshots.aave_snapshot(tables(spark, root))
def compound_snapshot(spark, root): return snapshots.compound_snapshot(tables(spark, root))
def dolomite_snapshot(spark, root): return snapshots.dolomite_snapshot(tables(spark, root))
def silo_snapshot(spark, root): return snapshots.silo_snapshot(tables(spark, root))
def fluid_ftoken_snapshot(spark, root): return snapshots.fluid_ftoken_snapshot(tables(spark, root))
def fluid_vault_snapshot(spark, root): return snapshots.fluid_vault_snapshot(tables(spark, root))


def quarantine_bad_results(spark, root, side_root: str | None = None) -> DataFrame:
    """Undecodable successful attempts; also written to the ``call_quarantine`` side table."""
    t = tables(spark, root)
    rows = sinks.stage(snapshots.quarantine_bad_results(t), "quarantine")
    sinks.replace_table(rows, side_root or root, "call_quarantine")
    return rows


# ------------------------------------------------------------ ingestion

def aave_ingest(spark, root, target_root=None): return ingest.run_aave_ingest(tables(spark, root), target_root)
def compound_ingest(spark, root, target_root=None): return ingest.run_compound_ingest(tables(spark, root), target_root)
def dolomite_ingest(spark, root, target_root=None): return ingest.run_dolomite_ingest(tables(spark, root), target_root)
def silo_ingest(spark, root, target_root=None): return ingest.run_silo_ingest(tables(spark, root), target_root)
def fluid_ingest(spark, root, target_root=None): return ingest.run_fluid_ingest(tables(spark, root), target_root)


def fetch_calls(spark, root, transport_factory, target_root=None, **options) -> DataFrame:
    """Read contracts at all pending blocks through a transport and append every attempt to ``call_results``."""
    return fetch.fetch_calls(tables(spark, root), transport_factory, target_root, **options)


def refresh_markets(spark, root, as_of: dt.datetime | str = "2025-02-28 23:59:59") -> DataFrame:
    """Catch up with everything that arrived: extend the calendar, run all five ingests, return the canonical table.

    Each step reads what the earlier ones appended, and appends only what is missing.  So a
    run that stopped anywhere is completed by the next one.
    """
    extend_calendar(spark, root, as_of)
    for run in (aave_ingest, compound_ingest, dolomite_ingest, fluid_ingest, silo_ingest):
        run(spark, root)
    return all_markets(spark, root)


def fluid_api_ingest(spark, root, target_root: str | None = None) -> DataFrame:
    """Append flattened vault API rows to ``fluid_api_raw``; set rejected responses aside."""
    t = tables(spark, root)
    target = target_root or root
    t = t.with_tables(fluid_api_raw=Tables(spark, target).read("fluid_api_raw")) \
        if Tables(spark, target).has("fluid_api_raw") else t
    rows = vault_api.fluid_api_ingest(t)
    rejected = vault_api.rejected_responses(t)
    if Tables(spark, target).has("fluid_api_rejected"):
        seen = Tables(spark, target).read("fluid_api_rejected").select("fetched_at", "page")
        rejected = rejected.join(seen, ["fetched_at", "page"], "left_anti")
    rejected = sinks.stage(rejected, "api_rejected")
    if not rejected.isEmpty() or not Tables(spark, target).has("fluid_api_rejected"):
        rejected.write.mode("append").parquet(f"{target.rstrip('/')}/fluid_api_rejected.parquet")
    return sinks.append_rows(rows, target, "fluid_api_raw")


def fluid_api_schema_drift(spark, root): return vault_api.fluid_api_schema_drift(tables(spark, root))
def fluid_api_reconcile(spark, root): return vault_api.fluid_api_reconcile(tables(spark, root))


# ------------------------------------------------------------ data quality

def duplicate_snapshots(spark, root): return quality.duplicate_snapshots(tables(spark, root))
def orphan_snapshots(spark, root): return quality.orphan_snapshots(tables(spark, root))
def coverage_report(spark, root): return quality.coverage_report(tables(spark, root))
def unnamed_silos(spark, root): return quality.unnamed_silos(tables(spark, root))
def compound_utilization_check(spark, root): return quality.compound_utilization_check(tables(spark, root))


def verify_raw_tables(spark, root): return verification.verify_raw_tables(tables(spark, root))


def repair_partial_blocks(spark, root, target_root=None):
    return verification.repair_partial_blocks(tables(spark, root), target_root)


def compact_raw_tables(spark, root) -> DataFrame:
    """Replace each raw table by its distinct rows; report row counts before and after.

    ``root`` names a catalog schema (``catalog:<schema>``, see ``catalog.register_tables``): only
    there can a table be replaced in one step, which readers and appending jobs don't notice.
    """
    if not root.startswith(CATALOG_ROOT):
        raise ValueError("compaction needs a root catalog:<schema>; register the folder's tables first")
    prepare_session(spark)
    counts = [(name, *catalog.compact_table(spark, root, name)) for name in RAW_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")


def dashboard_tables(spark, root, schema: str, folder: str) -> DataFrame:
    """Bring the dashboard's tables in catalog ``schema`` up to date, rewriting only the days that changed.

    New versions of days are written below ``folder``.
    """
    return dashboard.dashboard_tables(tables(spark, root), schema, folder)
