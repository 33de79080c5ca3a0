"""Tables of a catalog schema, whose data is replaced by switching a location.

A Parquet folder cannot be replaced in one step, so a reader may find it half written or
missing.  A catalog table can: the new version is written to a folder of its own, and
then one change of the table's (or partition's) location shows it.  Earlier versions are
kept, so readers that have begun finish on the files they listed.

Jobs read and append to such tables under the root ``catalog:<schema>``.  The catalog has to
outlive the session (a Hive metastore, for instance), or the tables are only known to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lending_rates.sources.tables import CATALOG_ROOT, table_path


def register_tables(spark: SparkSession, root: str, schema: str, names: Iterable[str]) -> str:
    """Make tables of the data folder ``root`` known to ``schema``; return the root to reach them by.

    Tables that the schema knows already keep their location.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    for name in names:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{schema}`.`{name}` USING parquet LOCATION '{table_path(root, name)}'")
    return f"{CATALOG_ROOT}{schema}"


def _whole(spark: SparkSession, path: str) -> DataFrame:
    """All columns that any file of ``path`` has, also those that no job declares."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def _file_names(rows: DataFrame) -> set[str]:
    """Names of the files that ``rows`` reads; Spark gives every file it writes a name of its own."""
    return {path.rsplit("/", 1)[1] for path in rows.inputFiles()}


def _added_since(rows: DataFrame, path: str) -> DataFrame | None:
    """Rows of files that came to ``path`` after ``rows`` was read from it."""
    now = _whole(rows.sparkSession, path)
    added = _file_names(now) - _file_names(rows)
    return now.where(F.col("_metadata.file_name").isin(*added)) if added else None


def append_missing(rows: DataFrame, path: str) -> None:
    """Append the distinct rows that ``path`` lacks."""
    there = _whole(rows.sparkSession, path)
    for c in set(there.columns) - set(rows.columns):
        rows = rows.withColumn(c, F.lit(None).cast(there.schema[c].dataType))
    for c in set(rows.columns) - set(there.columns):
        there = there.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    rows.subtract(there.select(rows.columns)).write.mode("append").parquet(path)


def compact_table(spark: SparkSession, root: str, name: str) -> tuple[int, int]:
    """Replace a catalog table by its distinct rows; return how many rows it had and has.

    Rows appended while this runs are taken over after the switch, and an append that ends
    later moves its rows itself (see ``sinks.append_staged``).  The counts are without them.
    """
    schema = root.removeprefix(CATALOG_ROOT)
    old = table_path(root, name)
    rows = _whole(spark, old)
    new = f"{old.rsplit('/', 1)[0]}/{name}-{uuid.uuid4().hex}.parquet"
    rows.distinct().write.parquet(new)
    counts = rows.count(), spark.read.parquet(new).count()
    spark.sql(f"ALTER TABLE `{schema}`.`{name}` SET LOCATION '{new}'")
    added = _added_since(rows, old)
    if added is not None:
        append_missing(added, new)
    return counts
