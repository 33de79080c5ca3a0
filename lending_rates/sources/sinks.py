"""Writes to the Parquet tables of a data folder.

Tables are plain Parquet folders, so the write rules are kept here:

* **Append** stages the new rows once under the checkpoint root, then appends
  the staged files to the table in one job.  The caller gets the staged rows,
  which stay stable after the append (re-running the job's plan would find
  nothing left to add).  Jobs compute what to append with an anti-join
  against the table itself, so a rerun appends nothing.
* **Replace** writes the new version to a sibling folder and swaps folders
  with two renames; between them the table is missing for a moment.  Where
  readers must not notice, use a catalog table (``sources/catalog.py``).
  The previous version is kept beside the table, never deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lending_rates.session import run_folder
from lending_rates.sources.catalog import append_missing
from lending_rates.sources.tables import BLOCK_COLUMN, conform, table_path


# Columns whose equal rows are appended whole or not at all.
WHOLE = {**{table: (column,) for table, column in BLOCK_COLUMN.items()}, "fluid_api_raw": ("ingest_timestamp", "page")}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` once under the checkpoint root and read it back."""
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def append_rows(rows: DataFrame, root: str, table: str) -> DataFrame:
    """Append ``rows`` (projected onto ``table``'s schema) to ``root/table``; return them."""
    staged = stage(conform(rows, table), f"append/{table}")
    append_staged(staged, root, table)
    return staged


def append_staged(staged: DataFrame, root: str, table: str) -> None:
    """Append rows that are already saved elsewhere.

    All rows of a block go to one file, so a stop during the commit cannot leave
    part of a block; so do those of an API page, and the calendar's new hours, which must
    not have gaps.  Nothing is written to an existing table when there are no rows.
    """
    target = table_path(root, table)
    if not staged.isEmpty() or not exists(staged.sparkSession, target):
        if table == "hourly_blocks":
            staged = staged.coalesce(1)
        elif table in WHOLE:
            staged = staged.repartition(*WHOLE[table])
        staged.write.mode("append").parquet(target)
        now = table_path(root, table)
        if now != target:
            # The table moved to another location meanwhile, maybe without these rows.
            append_missing(staged, now)


def replace_table(df: DataFrame, root: str, table: str) -> str:
    """Replace ``root/table`` by ``df``; returns the folder holding the previous version."""
    spark = df.sparkSession
    target = table_path(root, table)
    tag = uuid.uuid4().hex
    fresh = f"{target}.new-{tag}"
    previous = f"{target}.previous-{tag}"
    df.write.mode("errorifexists").parquet(fresh)
    fs, t, jvm = _fs(spark, target)
    new_path = jvm.org.apache.hadoop.fs.Path(fresh)
    old_path = jvm.org.apache.hadoop.fs.Path(previous)
    if fs.exists(t) and not fs.rename(t, old_path):
        raise RuntimeError(f"could not move {target} aside")
    if not fs.rename(new_path, t):
        fs.rename(old_path, t)
        raise RuntimeError(f"could not move the new version of {table} into place")
    return previous
