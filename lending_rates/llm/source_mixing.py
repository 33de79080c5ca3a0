"""Mixing document sources to target weights by Poisson replication.

A source's weight and size give the mean number of times its documents should
appear.  Each document inverts the Poisson distribution of that mean at a number
hashed from its id, appears that many times, and all copies are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lending_rates.llm.common import new_folder, read_table, unit_hash

SMOOTHING = 0.7


def smoothed_weights(docs: DataFrame, power: float = SMOOTHING) -> DataFrame:
    """``(source, weight)`` with weights that grow with a power of the source's size, so that small sources gain."""
    return docs.groupBy("source").agg(F.pow(F.count("*").cast("double"), F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, rows: float | None = None) -> DataFrame:
    """``(source, rate)``: the mean copies a document of each source needs for a mix of ``rows`` rows.

    ``rows`` defaults to the number of documents.  Sources without a positive weight get the rate 0.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("size"))
    given = weights.select(F.col("source").alias("_source"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    joined = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").na.fill(0.0, ["weight"])
    totals = joined.agg(F.sum("weight").alias("all_weight"), F.sum("size").alias("all_rows"))
    wanted = F.lit(rows).cast("double") if rows is not None else F.col("all_rows")
    rate = F.coalesce(F.try_divide(F.col("weight") * wanted, F.col("all_weight") * F.col("size")), F.lit(0.0))
    return joined.join(F.broadcast(totals)).select("source", rate.alias("rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """``(source, steps)``: the cumulative Poisson probabilities of 0, 1, 2 ... copies, up to where they reach 1."""
    counts = rates.selectExpr(
        "source", "rate", "explode(sequence(0L, if(rate > 0, ceil(rate + 12 * sqrt(rate)) + 20, 0L))) AS k")
    upto = Window.partitionBy("source").orderBy("k")
    log_p = F.sum(F.expr("if(k = 0, -rate, ln(rate / k))")).over(upto)
    return (counts.withColumn("p", F.exp(log_p)).withColumn("upto", F.sum("p").over(upto))
            .groupBy("source").agg(F.array_sort(F.collect_list("upto")).alias("steps")))


def mix_sources(docs: DataFrame, weights: DataFrame, rows: float | None = None, seed: int = 1,
                copy: str = "copy") -> DataFrame:
    """``docs`` in random order with the copies that bring its sources to ``weights(source, weight)``.

    The column named by ``copy`` counts a document's copies from 1 and replaces one of that name.  Documents whose draw is 0 are absent.
    Null is a source like any other.  The same seed gives the same mix; rows that repeat
    a doc_id draw the same number of copies.
    """
    folder = new_folder(docs.sparkSession, "mix-steps")
    poisson_steps(repetition_rates(docs, weights, rows)).write.parquet(folder)
    steps = docs.sparkSession.read.parquet(folder).select(
        F.col("source").alias("_mix_source"), F.col("steps").alias("_mix_steps"))
    draw = unit_hash("doc_id", seed=seed)
    copies = F.expr("sequence(1, size(_mix_steps))")
    wanted = F.filter(copies, lambda k: F.element_at("_mix_steps", k) <= draw)
    order = F.xxhash64("doc_id", copy, F.lit(seed + 1))
    return (docs.join(steps, F.col("source").eqNullSafe(F.col("_mix_source")))
            .select(*(c for c in docs.columns if c != copy), F.explode(wanted).alias(copy))
            .repartition(order).sortWithinPartitions(order))


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The whole corpus mixed to smoothed source weights, as many rows as it has documents."""
    docs = read_table(spark, root, "documents")
    return mix_sources(docs, smoothed_weights(docs))
