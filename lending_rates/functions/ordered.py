"""Order-dependent computations over an hourly axis, kept distributed.

A window with no partition key sends every row to one task.  The hourly axis
is split into month buckets instead: the work is done inside each bucket in
parallel, and only one value per bucket (a few per year) crosses buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_month"


def _bucket(col: str) -> Column:
    return F.date_trunc("month", F.col(col))


def suffix_min(df: DataFrame, order_col: str, values: dict[str, str]) -> DataFrame:
    """For each row, the minimum of each value column over rows at or after it.

    ``values`` maps an input column to its output column.  NULL inputs are
    ignored; the output is NULL when no later row has a value.
    """
    df = df.withColumn(_BUCKET, _bucket(order_col))
    inside = Window.partitionBy(_BUCKET).orderBy(order_col).rowsBetween(0, Window.unboundedFollowing)
    for src, dst in values.items():
        df = df.withColumn(f"_in_{dst}", F.min(src).over(inside))
    per_bucket = df.groupBy(_BUCKET).agg(*[F.min(src).alias(f"_bm_{dst}") for src, dst in values.items()])
    later = Window.orderBy(_BUCKET).rowsBetween(1, Window.unboundedFollowing)
    per_bucket = per_bucket.select(
        _BUCKET, *[F.min(f"_bm_{dst}").over(later).alias(f"_after_{dst}") for dst in values.values()])
    out = df.join(per_bucket, _BUCKET, "left")
    for dst in values.values():
        out = out.withColumn(dst, F.least(F.col(f"_in_{dst}"), F.col(f"_after_{dst}")))
    return out.drop(_BUCKET, *[f"_in_{d}" for d in values.values()],
                    *[f"_after_{d}" for d in values.values()])


def ordinal(df: DataFrame, order_col: str, out: str = "ordinal") -> DataFrame:
    """1-based rank of each row by ``order_col`` (values assumed distinct)."""
    df = df.withColumn(_BUCKET, _bucket(order_col))
    inside = Window.partitionBy(_BUCKET).orderBy(order_col)
    df = df.withColumn("_rn", F.row_number().over(inside))
    counts = df.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(_BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (df.join(counts, _BUCKET, "left")
            .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop(_BUCKET, "_rn", "_offset"))


def hour_spine(bounds: DataFrame, lo: str, hi: str, out: str = "hour") -> DataFrame:
    """Every whole hour from ``lo`` through ``hi`` of a one-row bounds frame.

    Empty when ``lo`` is after ``hi`` or either is NULL (``sequence`` would fail).
    """
    seq = F.when(F.col(lo) <= F.col(hi),
                 F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 HOUR")))
    return bounds.select(F.explode(seq).alias(out))
