"""Exact deduplication with the keyed state of a stream.

Each arriving text is reduced to a digest.  The stream's state, kept on disk and
never expired, holds for every digest the document that stays, where its content
lies, and how many copies came.  Texts whose digest came more than once are then
read again from the files that hold them and compared in full, so that equal digests
alone never merge two documents.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lending_rates.llm.common import new_folder, read_table, saved

WHITE_SPACE = " \t\n\x0b\x0c\r"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Else every partition of the state reserves megabytes for logs, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
FILES_PER_BATCH = 10_000
# With more files to read than this, all are read: Spark would have to look each one up in a longer list.
LISTED_FILES = 10_000


def without_white_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _file(docs: DataFrame) -> Column:
    """The file each row comes from; empty for rows that Spark computed."""
    try:
        docs.select("_metadata.file_path")
    except AnalysisException:
        return F.lit("")
    return F.col("_metadata.file_path")


def arrivals(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """What the state needs of each document: its digest, id, length in code points and the file that holds it."""
    return docs.select(
        digest(without_white_space(F.col("text"))).alias("digest"), "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).alias("chars"), _file(docs).alias("file"))


def _in_files(docs: DataFrame, files: DataFrame) -> DataFrame:
    """``docs`` without the files that ``files`` doesn't name, as far as a list of names can tell Spark to skip them."""
    names = [r["file"] for r in files.select("file").distinct().limit(LISTED_FILES + 1).collect()]
    return docs if len(names) > LISTED_FILES else docs.where(_file(docs).isin(names))


def _add_arrivals(docs: DataFrame, folder: str, digest: Callable[[Column], Column]) -> None:
    """Write the arrivals of those files that ``folder`` has no arrivals of yet.

    All arrivals of a file are written to one file, so a stopped write never leaves some of them.
    """
    spark = docs.sparkSession
    arrivals(docs.limit(0), digest).write.mode("ignore").parquet(folder)
    files = docs.select(_file(docs).alias("file")).distinct()
    new = saved(files.join(spark.read.parquet(folder), "file", "left_anti"))
    if not new.where("file = ''").isEmpty():
        raise ValueError("a state can only go on with documents that are read straight from files")
    if not new.isEmpty():
        came = arrivals(_in_files(docs, new), digest).join(new, "file", "left_semi")
        came.select("digest", "doc_id", "chars", "file").repartition("file").write.mode("append").parquet(folder)


def _best() -> Column:
    """The longest original text, then the smallest doc_id."""
    return F.max(F.struct("chars", (-F.col("doc_id")).alias("rank"), "file"))


def update_state(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """Add the arrivals in ``folder`` that ``state`` has not seen; return ``(digest, keep_id, file, copies)``.

    Later calls go on with the same state: only new files are read.
    """
    with _settings(spark, STATE_STORE):
        stream = (spark.readStream.schema(spark.read.parquet(folder).schema)
                  .option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(folder))
        (stream.groupBy("digest").agg(_best().alias("best"), F.count("*").alias("copies"))
         .writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
        rows = spark.read.format("statestore").load(state)
        best, copies = (f"value.`{c}`" for c in rows.schema["value"].dataType.names)
        return saved(rows.selectExpr("key.digest AS digest", f"-{best}.rank AS keep_id", f"{best}.file AS file",
                                     f"{copies} AS copies"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256,
                     state: str | None = None) -> DataFrame:
    """``(doc_id, digest, keep_id, group_size, kept)`` for every document.

    Texts are equal when they agree after white space is deleted; null counts
    as empty.  Of equal texts the one with the most code points stays, then the
    smallest doc_id.  Rows that repeat a doc_id count as copies each.  A text
    that has no doc_id stays only where no copy has one.

    ``state`` names a folder for a table that grows: each call takes the whole table, and
    digests only the files that earlier calls with this folder have not seen.
    """
    spark = docs.sparkSession
    home = (state or new_folder(spark, "dedup")).rstrip("/")
    folder = f"{home}/arrivals"
    if state:
        _add_arrivals(docs, folder, digest)
    else:
        arrivals(docs, digest).write.parquet(folder)
    came = spark.read.parquet(folder)
    classes = update_state(spark, folder, f"{home}/state")
    rows = came.join(classes.drop("file"), "digest").selectExpr("doc_id", "digest", "keep_id", "copies AS group_size")
    different = _collisions(docs, came, classes, digest)
    if not different.isEmpty():
        rows = rows.join(different, ["doc_id", "digest"], "left").selectExpr(
            "doc_id", "digest", "coalesce(exact_id, keep_id) AS keep_id", "coalesce(exact_size, group_size) AS group_size")
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def _collisions(docs: DataFrame, came: DataFrame, classes: DataFrame, digest) -> DataFrame:
    """``(doc_id, digest, exact_id, exact_size)`` of documents that share a digest with a different text."""
    spark = docs.sparkSession
    folder = new_folder(spark, "hits")
    (came.join(classes.where("copies > 1"), "digest", "left_semi").select("doc_id", "file").distinct()
     .write.parquet(folder))
    found = spark.read.parquet(folder)
    text = without_white_space(F.col("text"))
    hits = (_in_files(docs, found).select("doc_id", "text").join(found, "doc_id", "left_semi")
            .select("doc_id", digest(text).alias("digest"), text.alias("content"),
                    F.coalesce(F.length("text"), F.lit(0)).alias("chars"), F.lit("").alias("file")))
    texts = hits.groupBy("digest", "content").agg((-_best()["rank"]).alias("exact_id"), F.count("*").alias("exact_size"))
    shared = saved(texts.groupBy("digest").count().where("count > 1").select("digest"))
    return (hits.join(shared, "digest", "left_semi").join(texts.join(shared, "digest", "left_semi"), ["digest", "content"])
            .select("doc_id", "digest", "exact_id", "exact_size").distinct())


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, also where rows repeat a doc_id or have none."""
    spark = docs.sparkSession
    rows = saved(exact_duplicates(docs).select("doc_id", "digest", "kept"))
    unclear = saved(rows.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id"))
    folder = new_folder(spark, "dropped")
    rows.where("NOT kept").select("doc_id").union(unclear).distinct().write.parquet(folder)
    left = (docs.where("doc_id IS NOT NULL").join(spark.read.parquet(folder), "doc_id", "left_anti")
            .select(docs.columns))
    if unclear.isEmpty():
        return left
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    kept = rows.where("kept").selectExpr("doc_id AS _id", "digest AS _kept_digest")
    again = (docs.join(unclear.selectExpr("doc_id AS _id"), same("doc_id", "_id"), "left_semi")
             .withColumn("_digest", sha256(without_white_space(F.col("text"))))
             .join(kept, same("doc_id", "_id") & same("_digest", "_kept_digest"), "left_semi"))
    return left.union(again.dropDuplicates(["doc_id", "_digest"]).select(docs.columns))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    return exact_duplicates(read_table(spark, root, "documents")).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256")
