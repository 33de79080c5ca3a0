"""The dashboard's tables, stored by day and kept equal to their queries' full results.

A late backfill can change any old hour.  Each run therefore compares the whole results
with what is stored, and rewrites the days that differ.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lending_rates.operators.indexes import (
    BORROW_RATE_INDEX_SQL, INDEX_BY_STABLECOIN_DAILY_SQL, RATE_BREAKDOWN_SQL, SUPPLY_RATE_INDEX_SQL,
    borrow_rate_index, index_by_stablecoin_daily, rate_breakdown, supply_rate_index,
)
from lending_rates.operators.protocols import ALL_MARKETS_SQL, dated_markets
from lending_rates.sources.registry import registry
from lending_rates.sources.sinks import stage

TOLERANCE = 1e-9
DAY = "stored_day"


def dashboard_tables(tables, schema: str, folder: str) -> DataFrame:
    """Update all five tables; return ``(table_name, day, rows_written)`` for each day written or removed.

    A day is shown or replaced by one change of its location in the catalog, so readers see
    it whole.  A run after one that stopped finds the remaining days still different.  Each
    table is a view with its query's columns over ``<name>_by_day``, which has the day as
    its partition.
    """
    spark, reg = tables.spark, registry(tables)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    markets = stage(dated_markets(tables, reg), "dashboard/all_markets")
    results = {
        "all_markets": markets,
        "supply_rate_index": supply_rate_index(tables, reg, markets),
        "borrow_rate_index": borrow_rate_index(tables, reg, markets),
        "rate_breakdown": rate_breakdown(tables, reg, markets=markets),
        "index_by_stablecoin_daily": index_by_stablecoin_daily(tables, reg, markets),
    }
    report = None
    for name, rows in results.items():
        days = store_changed_days(spark, rows, schema, name, folder).select(
            F.lit(name).alias("table_name"), F.col(DAY).alias("day"), "rows_written")
        report = days if report is None else report.union(days)
    return report


def store_changed_days(spark: SparkSession, rows: DataFrame, schema: str, name: str, folder: str) -> DataFrame:
    """Make the stored table ``name`` equal to ``rows``; return ``(stored_day, rows_written)`` of the changed days."""
    table, view = f"`{schema}`.`{name}_by_day`", f"`{schema}`.`{name}`"
    home = f"{folder.rstrip('/')}/{name}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {DAY} date) USING parquet "
              f"PARTITIONED BY ({DAY}) LOCATION '{home}/first'")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(f'`{c}`' for c in rows.columns)} FROM {table}")

    day = F.col("day") if "day" in rows.columns else F.to_date("hour")
    fresh = stage(rows.withColumn(DAY, day), f"dashboard/{name}")
    changed = stage(changed_days(fresh, spark.table(table)), f"dashboard/{name}_days")
    # One row per day of the calendar at most.
    days = {r[DAY]: r["rows_written"] for r in changed.collect()}
    version = f"{home}/{uuid.uuid4().hex}"
    if any(days.values()):
        # A day has few rows (its hours times the markets), so one task can write it.
        fresh.join(changed, DAY, "left_semi").repartition(DAY).write.partitionBy(DAY).parquet(version)
    known = {r["partition"].split("=")[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    part = lambda d: f"PARTITION ({DAY} = DATE'{d}')"
    place = lambda d: f"LOCATION '{version}/{DAY}={d}'"
    new = [f"{part(d)} {place(d)}" for d, n in days.items() if n and str(d) not in known]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
    for d, n in days.items():
        if not n:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {part(d)}")
        elif str(d) in known:
            spark.sql(f"ALTER TABLE {table} {part(d)} SET {place(d)}")
    return changed


def changed_days(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """``(stored_day, rows_written)`` of days whose rows differ; ``rows_written`` counts the fresh ones.

    Rows are paired by all columns but the doubles.  Repeated ones are paired in the order of
    their doubles, which may differ by a relative 1e-9.
    """
    doubles = [f.name for f in fresh.schema if f.dataType.simpleString() == "double"]
    exact = [c for c in fresh.columns if c not in doubles]
    both = fresh.withColumn("_fresh", F.lit(True)).unionByName(stored.withColumn("_fresh", F.lit(False)))
    # One shuffle serves the numbering and the pairing.
    order = Window.partitionBy(*exact, "_fresh").orderBy(*(doubles or exact))
    pairs = both.repartition(*exact).withColumn("_n", F.row_number().over(order)).groupBy(*exact, "_n").agg(
        F.count("*").alias("_sides"), F.max("_fresh").alias("_written"),
        *(F.expr(f"max(CASE WHEN _fresh = {side} THEN `{c}` END)").alias(f"{side}_{c}")
          for c in doubles for side in ("true", "false")))
    near = "({0} <=> {1} OR coalesce(abs({0} - {1}) <= {2}D * greatest(abs({0}), abs({1})), false))"
    same = " AND ".join(["_sides = 2", *(near.format(f"`true_{c}`", f"`false_{c}`", TOLERANCE) for c in doubles)])
    return pairs.groupBy(DAY).agg(F.expr(f"bool_and({same})").alias("_same"),
                                  F.expr("count_if(_written)").alias("rows_written")).where("NOT _same").drop("_same")


_STORED = {
    "all_markets": (f"SELECT * FROM ({ALL_MARKETS_SQL}) WHERE hour IS NOT NULL", "CAST(hour AS DATE)"),
    "supply_rate_index": (SUPPLY_RATE_INDEX_SQL, "CAST(hour AS DATE)"),
    "borrow_rate_index": (BORROW_RATE_INDEX_SQL, "CAST(hour AS DATE)"),
    "rate_breakdown": (RATE_BREAKDOWN_SQL, "day"),
    "index_by_stablecoin_daily": (INDEX_BY_STABLECOIN_DAILY_SQL, "day"),
}

# What the first run reports, when nothing is stored yet (DuckDB dialect).
DASHBOARD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {day} AS day, count(*) AS rows_written FROM ({sql}) GROUP BY 2"
    for name, (sql, day) in _STORED.items())
