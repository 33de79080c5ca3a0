"""All five protocol ingests run over landing contract reads.

``call_results`` is read as a file stream, whose batches only land their reads by
block range.  Once a run has taken in all that arrived, the ingests decode the
landed reads of every pending block.  So a block is judged by all its reads,
however they were spread over batches: a page that failed late, or a read repeated
with another value, counts as in one batch run.

The completed rows are saved first, with a report on them, and then appended.  A
run that stops in between is finished by the next one from what was saved.
Fluid's token list and vault pages can also arrive in different runs.  Its finished
blocks are therefore those of the vault table before the stream first ran; the
others get what each table still lacks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lending_rates.operators import backfill, ingest
from lending_rates.session import prepare_session
from lending_rates.sources.sinks import append_staged, exists
from lending_rates.sources.tables import BLOCK_COLUMN, RAW_TABLES, Tables, conform, spark_schema
from lending_rates.streaming.epochs import BLOCK_RANGE, epochs, land, read_all, read_landed

REPORT_SCHEMA = "table_name string, block bigint, rows_written bigint, rows_before bigint, folder string"


def _fluid_done(spark: SparkSession, target_root: str, state: str) -> DataFrame:
    """Blocks that the vault table had before the stream first ran, kept in ``state`` for restarts."""
    folder = f"{state}/fluid_done"
    if not epochs(spark, folder):
        # Appending suits a start that stopped halfway: repeated blocks change nothing.
        blocks = Tables(spark, target_root).fluid_vault_raw.select("block").distinct()
        blocks.write.mode("append").parquet(f"{folder}/epoch=0")
    return read_all(spark, folder, "block bigint")


def _pending_ranges(tables, fluid_done: DataFrame) -> list[int]:
    """The block ranges that hold pending blocks; a range spans hours, so a year has about a thousand."""
    pending = [backfill.aave_pending(tables), backfill.compound_pending(tables), backfill.dolomite_pending(tables),
               backfill.fluid_pending(tables, done=fluid_done), backfill.silo_pending(tables)]
    blocks = pending[0].select("block")
    for work in pending[1:]:
        blocks = blocks.union(work.select("block"))
    return [r[0] for r in blocks.selectExpr(f"block div {BLOCK_RANGE}").distinct().collect()]


def _counts(rows: DataFrame, table: str, name: str) -> DataFrame:
    return rows.groupBy(F.col(BLOCK_COLUMN[table]).alias("block")).agg(F.count("*").alias(name))


def save_completed(spark: SparkSession, static_root: str, target_root: str, state: str) -> None:
    """Save the rows that the landed reads complete, then the report on them, which makes them count."""
    target = Tables(spark, target_root)
    tables = Tables(spark, static_root).with_tables(**{name: target.read(name) for name in RAW_TABLES})
    done = _fluid_done(spark, target_root, state)
    calls = read_landed(spark, f"{state}/landed_calls", spark_schema("call_results"), _pending_ranges(tables, done))
    tables = tables.with_tables(call_results=calls)
    tokens, vaults = ingest.fluid_ingest_rows(tables, done=done)
    rows = {"aave_raw": ingest.aave_ingest_rows(tables), "compound_raw": ingest.compound_ingest_rows(tables),
            "dolomite_raw": ingest.dolomite_ingest_rows(tables), "silo_raw": ingest.silo_ingest_rows(tables),
            "fluid_ftoken_raw": tokens, "fluid_vault_raw": vaults}
    folder = uuid.uuid4().hex
    reports = []
    for table, frame in rows.items():
        conform(frame, table).write.parquet(f"{state}/completed/{folder}/{table}")
        new = _counts(_saved(spark, state, folder, table), table, "rows_written")
        before = _counts(target.read(table), table, "rows_before")
        reports.append(new.join(before, "block", "left").selectExpr(
            f"'{table}' AS table_name", "block", "rows_written", "coalesce(rows_before, 0L) AS rows_before",
            f"'{folder}' AS folder"))
    report = reports[0]
    for part in reports[1:]:
        report = report.unionByName(part)
    # One file, so that the report is there whole or not at all.
    report.coalesce(1).write.mode("append").parquet(f"{state}/reports")


def _saved(spark: SparkSession, state: str, folder: str, table: str) -> DataFrame:
    return spark.read.schema(spark_schema(table)).parquet(f"{state}/completed/{folder}/{table}")


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder) if exists(spark, folder) else spark.createDataFrame([], schema)


def append_saved(spark: SparkSession, target_root: str, state: str) -> None:
    """Append saved rows that are not in their tables yet.

    A block of which a table has as many rows as before the save was not reached by an earlier, stopped append.
    """
    report = _read(spark, f"{state}/reports", REPORT_SCHEMA)
    finished = _read(spark, f"{state}/finished", "folder string")
    for (folder,) in report.select("folder").distinct().join(finished, "folder", "left_anti").collect():
        for table in RAW_TABLES:
            column = BLOCK_COLUMN[table]
            now = _counts(Tables(spark, target_root).read(table), table, "rows_now")
            left = (report.where((F.col("folder") == folder) & (F.col("table_name") == table)).join(now, "block", "left")
                    .where("coalesce(rows_now, 0) = rows_before").select(F.col("block").alias(column)))
            append_staged(_saved(spark, state, folder, table).join(left, column, "left_semi"), target_root, table)
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(f"{state}/finished")


def run_ingest_stream(spark: SparkSession, static_root: str, calls_folder: str, target_root: str, state: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every call file landed so far, append the completed blocks and return the rows written per table and block.

    The result covers all runs with this ``state``.
    """
    prepare_session(spark)
    append_saved(spark, target_root, state)
    reader = spark.readStream.schema(spark_schema("call_results"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(calls_folder).writeStream
             .foreachBatch(lambda batch, epoch_id: land(batch, f"{state}/landed_calls", epoch_id, "block"))
             .option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    save_completed(spark, static_root, target_root, state)
    append_saved(spark, target_root, state)
    return _read(spark, f"{state}/reports", REPORT_SCHEMA).groupBy("table_name", "block").agg(
        F.sum("rows_written").alias("rows_written"))
