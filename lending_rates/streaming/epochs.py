"""Epoch-versioned output folders for foreachBatch sinks.

A micro-batch writes its result to ``<folder>/epoch=<id>``.  A replay of the
same epoch after a restart rewrites that folder, which the job itself
created, so output is exactly once per epoch.  Readers take the latest epoch
(for state tables) or all epochs (for reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def epochs(spark: SparkSession, folder: str) -> list[int]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("epoch="):
            ok = fs.exists(status.getPath().suffix("/_SUCCESS"))
            if ok:
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_epoch(df: DataFrame, folder: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/epoch={epoch_id}")


def read_latest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    done = epochs(spark, folder)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/epoch={done[-1]}")


def read_all(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    done = epochs(spark, folder)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/epoch={e}" for e in done])


# Landed rows are laid out by block range, so a micro-batch reads back only
# the ranges its blocks fall in.
BLOCK_RANGE = 100_000


def land(df: DataFrame, folder: str, epoch_id: int, block_col: str) -> None:
    """Append a micro-batch to a landed table partitioned by (block_range, epoch).

    Dynamic partition overwrite replaces only this epoch's partitions, so a
    replayed epoch rewrites its own rows and never duplicates them.  A task sorts
    its rows before it writes them, so they are first dealt out by range, in
    amounts that do not depend on how large the arriving files are.
    """
    from pyspark.sql import functions as F

    keyed = df.withColumns({"block_range": F.floor(F.col(block_col) / BLOCK_RANGE).cast("bigint"),
                            "epoch": F.lit(epoch_id).cast("bigint")})
    (keyed.hint("rebalance", F.col("block_range")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("block_range", "epoch").parquet(folder))


def read_landed(spark: SparkSession, folder: str, schema: str, ranges: list[int] | None = None) -> DataFrame:
    """Landed rows, pruned to ``ranges`` of blocks when given."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, block_range bigint, epoch bigint").parquet(folder)
    if ranges is not None:
        df = df.where(df["block_range"].isin(ranges) if ranges else "false")
    return df.drop("block_range", "epoch")
