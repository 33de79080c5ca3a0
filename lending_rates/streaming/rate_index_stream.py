"""Hourly supply and borrow rate indexes kept current as raw snapshot rows land.

Each raw table is read as a file stream.  A micro-batch lands its rows (by
block range and epoch; a replay rewrites its own epoch), finds the calendar hours its
blocks serve, recomputes the indexes of just those hours from every landed
row of the blocks serving them (so a late vault row updates its hour's Fluid
borrow side), and writes the merged index as a new epoch.  No lateness limit
applies: an old hour is recomputed whenever one of its rows arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lending_rates.operators.indexes import rate_indexes
from lending_rates.operators.protocols import all_markets
from lending_rates.sources.tables import BLOCK_COLUMN, RAW_TABLES, Tables, spark_schema
from lending_rates.streaming.epochs import BLOCK_RANGE, epochs, land, read_landed, read_latest, write_epoch

INDEX_SCHEMA = ("hour timestamp, supply_rate_index double, total_supply double, "
                "borrow_rate_index double, total_borrow double")


def _landed(spark: SparkSession, state: str, table: str, ranges: list[int]) -> DataFrame:
    return read_landed(spark, f"{state}/landed/{table}", spark_schema(table), ranges)


def _refresh(spark: SparkSession, static: Tables, state: str, output: str, batch_blocks: DataFrame,
             epoch_tag: int) -> None:
    cal = static.hourly_blocks.select(F.col("first_block").alias("block"), "hour")
    hours = cal.join(batch_blocks, "block", "left_semi").select("hour").distinct()
    blocks = cal.join(hours, "hour", "left_semi").select("block").distinct()
    # The blocks serving the touched hours fall in a few block ranges; only
    # those partitions of the landed tables are read.
    ranges = [r[0] for r in blocks.select(F.floor(F.col("block") / BLOCK_RANGE).cast("bigint")).distinct().collect()]
    frames = {}
    for table in RAW_TABLES:
        rows = _landed(spark, state, table, ranges)
        col = BLOCK_COLUMN[table]
        frames[table] = rows.join(blocks.withColumnRenamed("block", col), col, "left_semi")
    fresh = rate_indexes(static.with_tables(**frames), markets=all_markets(static.with_tables(**frames)))
    previous = read_latest(spark, output, INDEX_SCHEMA)
    merged = previous.join(hours, "hour", "left_anti").unionByName(fresh)
    write_epoch(merged, output, epoch_tag)


def run_streaming_rate_index(spark: SparkSession, static_root: str, landing: dict[str, str], state: str,
                             output: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every landed file of each raw table and return the current indexes.

    ``landing`` maps raw table names to their landing folders; calendar,
    registry and silo list are read from ``static_root``.
    """
    static = Tables(spark, static_root)
    for table in RAW_TABLES:
        reader = spark.readStream.schema(spark_schema(table))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(landing[table])
        col = BLOCK_COLUMN[table]

        def process(batch: DataFrame, epoch_id: int, table=table, col=col) -> None:
            land(batch, f"{state}/landed/{table}", epoch_id, col)
            # Output epochs are ordered across all six streams by a shared counter.
            tag = (max(epochs(spark, output)) + 1) if epochs(spark, output) else 0
            _refresh(spark, static, state, output, batch.select(F.col(col).alias("block")).distinct(), tag)

        query = (stream.writeStream.foreachBatch(process)
                 .option("checkpointLocation", f"{state}/checkpoints/{table}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return read_latest(spark, output, INDEX_SCHEMA)
