"""The hourly block calendar: rebuild, extend and audit it from block headers.

The calendar maps every UTC hour to the first block at or after it.  An hour
with no block of its own takes the next block, so several hours may share a
block.  The first block of an hour is the minimum block over all later
hours, computed from one per-hour aggregate of the block feed (the raw feed
is aggregated map-side first) and a bucketed suffix minimum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lending_rates.functions.ordered import hour_spine, suffix_min


def _one_hour():
    return F.expr("INTERVAL 1 HOUR")


def _hourly_min_block(blocks: DataFrame) -> DataFrame:
    """Smallest block per UTC hour of block time."""
    return blocks.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.min("block").alias("hour_min_block"))


def _first_blocks(blocks: DataFrame) -> DataFrame:
    """Per whole hour from the first to the last block's hour: ``first_block``,
    the smallest block with ts at or after it."""
    hourly = _hourly_min_block(blocks)
    bounds = hourly.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = hour_spine(bounds, "lo", "hi").join(hourly, "hour", "left")
    return suffix_min(grid, "hour", {"hour_min_block": "first_block"})


def _calendar_rows(df: DataFrame) -> DataFrame:
    return df.select(
        F.unix_seconds(F.col("hour")).alias("timestamp"),
        F.col("hour").cast("timestamp").alias("hour"),
        F.col("first_block").cast("bigint").alias("first_block"),
    )


def rebuild_calendar(tables) -> DataFrame:
    """The whole calendar from the first to the last block's hour."""
    return _calendar_rows(_first_blocks(tables.chain_blocks))


def latest_stored_hour(tables) -> dt.datetime | None:
    return tables.hourly_blocks.agg(F.max("hour")).first()[0]


def extend_calendar(tables, as_of: dt.datetime | str = "2025-02-28 23:59:59",
                    start: dt.datetime | str | None = None) -> DataFrame:
    """Calendar rows for the hours after the latest stored hour, up to ``as_of``.

    Only hours that some block is at or after are returned; later hours are
    added by a later run.  An empty calendar needs ``start``.  Earlier holes are
    not repaired.
    """
    latest = latest_stored_hour(tables)
    if latest is None and start is None:
        raise ValueError("the calendar is empty; pass the first hour as start")
    first = (F.date_trunc("hour", F.lit(latest).cast("timestamp")) + _one_hour() if latest is not None
             else F.date_trunc("hour", F.lit(start).cast("timestamp")))
    stop = F.date_trunc("hour", F.lit(as_of).cast("timestamp"))
    blocks = tables.chain_blocks.filter(F.col("ts") >= first)
    hourly = _hourly_min_block(blocks)
    bounds = hourly.agg(F.max("hour").alias("hi")).select(first.alias("lo"), "hi")
    grid = hour_spine(bounds, "lo", "hi").join(hourly, "hour", "left")
    rows = suffix_min(grid, "hour", {"hour_min_block": "first_block"})
    return _calendar_rows(rows.filter((F.col("hour") <= stop) & F.col("first_block").isNotNull()))


def _whole_hours(cal: DataFrame) -> DataFrame:
    return cal.filter(F.col("hour") == F.date_trunc("hour", "hour"))


def calendar_gaps(tables) -> DataFrame:
    """Whole hours strictly between the first and last stored hour with no row."""
    stored = _whole_hours(tables.hourly_blocks).select("hour").distinct()
    bounds = stored.agg((F.min("hour") + _one_hour()).alias("lo"), (F.max("hour") - _one_hour()).alias("hi"))
    return hour_spine(bounds, "lo", "hi").join(stored, "hour", "left_anti")


def calendar_audit(tables) -> DataFrame:
    """Stored calendar against the one recomputed from block headers."""
    stored = tables.hourly_blocks.select("hour", F.col("first_block").alias("stored_block"))
    whole = _whole_hours(stored)
    bounds = whole.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    spine = hour_spine(bounds, "lo", "hi")
    hourly = _hourly_min_block(tables.chain_blocks)
    # Recomputed first blocks over the stored range plus every later block hour.
    all_hours = spine.unionByName(hourly.select("hour")).distinct()
    computed = suffix_min(all_hours.join(hourly, "hour", "left"), "hour",
                          {"hour_min_block": "computed_block"}).select("hour", "computed_block")
    audit = spine.join(whole, "hour", "left").join(computed, "hour", "left")
    issue = (F.when(F.col("stored_block").isNull(), F.lit("missing"))
             .when(F.col("computed_block").isNull(), F.lit("unverifiable"))
             .when(F.col("stored_block") != F.col("computed_block"), F.lit("mismatch")))
    return (audit.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("hour", "stored_block", "computed_block", "issue"))


def chain_halts(tables) -> DataFrame:
    """Maximal runs of whole hours with no block, and the block that ends each run."""
    hourly = _hourly_min_block(tables.chain_blocks)
    bounds = hourly.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = hour_spine(bounds, "lo", "hi").join(hourly, "hour", "left").withColumn(
        "_busy_hour", F.when(F.col("hour_min_block").isNotNull(), F.col("hour")))
    marked = suffix_min(grid, "hour", {"_busy_hour": "_next_busy", "hour_min_block": "_next_block"})
    empty = marked.filter(F.col("hour_min_block").isNull())
    runs = empty.groupBy("_next_busy").agg(
        F.min("hour").alias("halt_start"), F.max("hour").alias("halt_end"),
        F.count(F.lit(1)).alias("hours"))
    ends = marked.filter(F.col("hour_min_block").isNotNull()).select(
        F.col("hour").alias("_next_busy"), F.col("_next_block").alias("next_block"))
    return runs.join(ends, "_next_busy", "left").select(
        "halt_start", "halt_end", F.col("hours").cast("bigint"), "next_block")


def shared_block_hours(tables) -> DataFrame:
    """Blocks that are the first block of two or more calendar hours."""
    agg = tables.hourly_blocks.groupBy("first_block").agg(
        F.sort_array(F.collect_list("hour")).alias("hours"),
        F.count(F.lit(1)).cast("int").alias("hour_count"))
    return agg.filter(F.col("hour_count") >= 2)


# Reference SQL (DuckDB dialect) for the queries above.
_HOURLY = "SELECT date_trunc('hour', ts) AS hour, min(block) AS m FROM chain_blocks GROUP BY 1"

REBUILD_CALENDAR_SQL = f"""WITH b AS ({_HOURLY}),
s AS (SELECT unnest(generate_series((SELECT min(hour) FROM b), (SELECT max(hour) FROM b), INTERVAL 1 HOUR)) AS hour)
SELECT CAST(epoch(s.hour) AS BIGINT) AS timestamp, s.hour,
       min(b.m) OVER (ORDER BY s.hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS first_block
FROM s LEFT JOIN b USING (hour)
"""

EXTEND_CALENDAR_SQL = f"""WITH b AS ({_HOURLY}),
lo AS (SELECT max(hour) + INTERVAL 1 HOUR AS lo FROM hourly_blocks),
s AS (SELECT unnest(generate_series((SELECT lo FROM lo), (SELECT max(hour) FROM b), INTERVAL 1 HOUR)) AS hour),
c AS (SELECT s.hour, min(b.m) OVER (ORDER BY s.hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS first_block
      FROM s LEFT JOIN b USING (hour))
SELECT CAST(epoch(hour) AS BIGINT) AS timestamp, hour, first_block FROM c
WHERE hour <= TIMESTAMP '2025-02-28 23:00:00' AND first_block IS NOT NULL
"""

CALENDAR_GAPS_SQL = """WITH w AS (SELECT DISTINCT hour FROM hourly_blocks WHERE hour = date_trunc('hour', hour)),
s AS (SELECT unnest(generate_series((SELECT min(hour) FROM w) + INTERVAL 1 HOUR,
                                    (SELECT max(hour) FROM w) - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour)
SELECT hour FROM s WHERE hour NOT IN (SELECT hour FROM w)
"""

CALENDAR_AUDIT_SQL = f"""WITH b AS ({_HOURLY}),
st AS (SELECT hour, first_block FROM hourly_blocks WHERE hour = date_trunc('hour', hour)),
s AS (SELECT unnest(generate_series((SELECT min(hour) FROM st), (SELECT max(hour) FROM st), INTERVAL 1 HOUR)) AS hour),
a AS (SELECT hour FROM s UNION SELECT hour FROM b),
c AS (SELECT a.hour, min(b.m) OVER (ORDER BY a.hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS cb
      FROM a LEFT JOIN b USING (hour)),
j AS (SELECT s.hour, st.first_block AS stored_block, c.cb AS computed_block
      FROM s LEFT JOIN st USING (hour) LEFT JOIN c USING (hour))
SELECT hour, stored_block, computed_block,
       CASE WHEN stored_block IS NULL THEN 'missing' WHEN computed_block IS NULL THEN 'unverifiable'
            WHEN stored_block <> computed_block THEN 'mismatch' END AS issue
FROM j WHERE stored_block IS NULL OR computed_block IS NULL OR stored_block <> computed_block
"""

CHAIN_HALTS_SQL = f"""WITH b AS ({_HOURLY}),
s AS (SELECT unnest(generate_series((SELECT min(hour) FROM b), (SELECT max(hour) FROM b), INTERVAL 1 HOUR)) AS hour),
g AS (SELECT s.hour, b.m, min(CASE WHEN b.m IS NOT NULL THEN s.hour END)
             OVER (ORDER BY s.hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nb,
             min(b.m) OVER (ORDER BY s.hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nblock
      FROM s LEFT JOIN b USING (hour))
SELECT min(hour) AS halt_start, max(hour) AS halt_end, count(*) AS hours,
       (SELECT min(g2.nblock) FROM g g2 WHERE g2.hour = g.nb) AS next_block
FROM g WHERE m IS NULL GROUP BY nb
"""

SHARED_BLOCK_HOURS_SQL = """
SELECT first_block, list_sort(list(hour)) AS hours, CAST(count(*) AS INT) AS hour_count
FROM hourly_blocks GROUP BY first_block HAVING count(*) >= 2
"""
