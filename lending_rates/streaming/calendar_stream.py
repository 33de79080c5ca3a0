"""The hourly calendar maintained from a stream of block headers.

The stream is aggregated to the smallest block per UTC hour of block time —
Spark keeps that state in its state store, one row per hour, with no
watermark, so a late block still lowers its hour's minimum.  Each micro-batch
receives the complete per-hour aggregate and recomputes the calendar (first
block at or after every hour) with the bucketed suffix minimum, then writes
it as a new epoch of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lending_rates.functions.ordered import hour_spine, suffix_min
from lending_rates.sources.tables import spark_schema
from lending_rates.streaming.epochs import read_latest, write_epoch

CALENDAR_SCHEMA = "timestamp bigint, hour timestamp, first_block bigint"


def calendar_from_hourly(hourly: DataFrame) -> DataFrame:
    bounds = hourly.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = hour_spine(bounds, "lo", "hi").join(hourly, "hour", "left")
    rows = suffix_min(grid, "hour", {"hour_min_block": "first_block"})
    return rows.selectExpr("unix_seconds(hour) AS timestamp", "hour", "first_block")


def run_streaming_calendar(spark: SparkSession, blocks_folder: str, output: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every block file landed so far (``availableNow``) and return the calendar."""
    reader = spark.readStream.schema(spark_schema("chain_blocks"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    blocks = reader.parquet(blocks_folder)
    hourly = blocks.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.min("block").alias("hour_min_block"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(calendar_from_hourly(batch), output, epoch_id)

    query = (hourly.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_latest(spark, output, CALENDAR_SCHEMA)
