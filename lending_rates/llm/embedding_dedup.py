"""Near-duplicate vectors by cosine similarity, found with a subspace pigeonhole join.

Unit vectors with cosine c lie at squared distance 2 - 2c.  A rotation spreads
that distance over all coordinates, which are split into blocks.  If two vectors
are within the whole budget, they are within a block's proportional share of it
in at least one block.  So each block is range-joined on a grid over its first
coordinates.  What is shuffled for it are rotated vectors in whole steps of a
short integer.  They tell for nearly every pair that shares a block's budget whether
it links; pairs too near the limit for that are checked on the original vectors.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lending_rates.llm.common import read_table, saved
from lending_rates.llm.components import connected_components, spanning_links
from lending_rates.llm.tiles import meetings

MIN_COSINE = 0.98
BLOCK_DIMS = 8
TILE_ROWS = 2048
SLICE = 1 << 15
STEPS = 32_000
# More than rounding moves squared distances by that are not computed in whole numbers.
SLACK = 1e-5


def rotation(dims: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


# Rows that can link: a label and a vector of finite components, not all zero.
USABLE = """coalesce(label IS NOT NULL AND size(embedding) > 0
    AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))
    AND exists(embedding, x -> x <> 0), false)"""


def _rotated(batches):
    for batch in batches:
        vectors = batch.column("embedding").to_pylist()
        out = [None] * len(vectors)
        for dims in {len(v) for v in vectors}:
            at = [i for i, v in enumerate(vectors) if len(v) == dims]
            x = np.array([vectors[i] for i in at], np.float64)
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.sqrt((x * x).sum(1, keepdims=True))
            for i, row in zip(at, x @ rotation(dims)):
                out[i] = row
        keep = [batch.column(c) for c in ("id", "label", "copies")]
        yield pa.RecordBatch.from_arrays([*keep, pa.array(out, pa.list_(pa.float64()))],
                                         ["id", "label", "copies", "unit"])


def _grid_dims(largest_label: int) -> int:
    """Coordinates of a block that its grid cuts: about two cells a coordinate hold a label's rows."""
    return max(1, min(BLOCK_DIMS, round(math.log2(max(1, largest_label / TILE_ROWS)))))


def _error(dims: int) -> float:
    """How far rounding to whole steps can move the distance of two vectors of ``dims`` coordinates, at most."""
    return math.sqrt(dims) / STEPS


def linked(units: DataFrame, min_cosine: float, grid_dims: int) -> DataFrame:
    """Compare ``units(id, label, copies, unit)``; see :func:`near_duplicates`.

    Returns rows of three kinds: ``(a, b)`` links that connect the same vectors as
    all found links do, ``(a, n)`` counts of vectors linked to ``a``, and ``(a, b, n)``
    for ``b`` with its ``n`` copies, which may link with ``a``.
    """
    budget = 2 - 2 * min_cosine
    reach = (f"sqrt({budget}D * least({BLOCK_DIMS}, size(unit) - {BLOCK_DIMS} * block) / size(unit))"
             f" + {2 * _error(BLOCK_DIMS) + SLACK}D")
    blocks = units.selectExpr("*", f"explode(sequence(0, cast((size(unit) - 1) / {BLOCK_DIMS} AS int))) AS block") \
                  .selectExpr("*", f"{reach} AS reach", f"slice(unit, {BLOCK_DIMS} * block + 1, {grid_dims}) AS x") \
                  .selectExpr("id", "label", "copies", "block", "reach", "x", "size(unit) AS dims",
                              "transform(x, v -> floor(v / (2 * reach))) AS home",
                              f"transform(unit, v -> CAST(round({STEPS} * v) AS SHORT)) AS steps")
    key = ["label", "dims", "block", "cell"]
    large = (blocks.groupBy("label", "dims", "block", F.col("home").alias("cell")).count()
             .where(F.col("count") > TILE_ROWS).withColumn("parts", F.ceil(F.col("count") / TILE_ROWS)).drop("count"))
    corners = F.array(*(F.array(*map(F.lit, c)) for c in product((-1, 1), repeat=grid_dims)))
    visited = F.array_distinct(F.transform(corners, lambda c: F.zip_with(
        "x", F.slice(c, 1, F.size("x")), lambda v, s: F.floor((v + s * F.col("reach")) / (2 * F.col("reach"))))))
    rows = ["id", "copies", "steps"]
    residents = (blocks.withColumnRenamed("home", "cell").join(large, key, "left")
                 .selectExpr(*key, "pmod(xxhash64(id), coalesce(parts, 1L)) AS part", "0 AS visitor", *rows))
    # Of two cells, the rows of the lower one visit the other, so two vectors meet there once.
    visitors = (blocks.withColumn("cell", F.explode(visited)).where("cell >= home").join(large, key, "left")
                .selectExpr(*key, "explode(sequence(0L, coalesce(parts, 1L) - 1)) AS part",
                            "if(cell = home, 1, 2) AS visitor", *rows))
    tile = [*key, "part"]
    sorted_rows = (residents.union(visitors).repartition(*tile).sortWithinPartitions(*tile, "visitor")
                   .withColumn("tile", F.xxhash64("label", "dims", "cell")))

    def compare(batches):
        def payload(batch):
            steps = batch.column("steps")
            values, ends = steps.flatten().to_numpy(), steps.offsets.to_numpy() - steps.offsets[0].as_py()
            vectors = np.empty(batch.num_rows, object)
            for i, (lo, hi) in enumerate(zip(ends, ends[1:])):
                vectors[i] = values[lo:hi]
            return (batch.column("id").to_numpy(), batch.column("copies").to_numpy(), vectors,
                    batch.column("block").to_numpy(), batch.column("visitor").to_numpy())

        held, x = None, None
        for own, others in meetings(batches, ["label", "dims", "block", "tile", "part"], payload):
            if own[0] is not held:
                held, x = own[0], np.stack(own[2])
            for i, j, sure in _pairs(own[0], x, others[0], np.stack(others[2]), int(others[3][0]), budget):
                once = others[4][j] == 2
                a = np.concatenate([own[0][i], others[0][j[once]]])
                b = np.concatenate([others[0][j], own[0][i[once]]])
                copies = np.concatenate([others[1][j], own[1][i[once]]])
                yield from _tables(a, b, copies, np.concatenate([sure, sure[once]]))

    return sorted_rows.select("label", "dims", "block", "tile", "part", "visitor", *rows).mapInArrow(
        compare, "a long, b long, n long")


def _pairs(ids, x, others, y, block, budget):
    """``(i, j, sure)``: residents and visitors that link, surely or perhaps, and that no earlier block finds."""
    dims = x.shape[1]
    starts = np.arange(0, dims, BLOCK_DIMS)
    shares = (np.sqrt(budget * np.diff([*starts, dims]) / dims) + _error(BLOCK_DIMS)) ** 2
    part = slice(starts[block], starts[block] + BLOCK_DIMS)
    own, theirs = x[:, part].astype(np.float32) / STEPS, y[:, part].astype(np.float32) / STEPS
    step = max(1, (1 << 21) // len(x))
    for at in range(0, len(y), step):
        apart = ((own ** 2).sum(1)[:, None] + (theirs[at:at + step] ** 2).sum(1)[None]
                 - 2 * own @ theirs[at:at + step].T)
        i, j = np.nonzero(apart <= shares[block] + SLACK)
        for lo in range(0, len(i), SLICE):
            a, b = i[lo:lo + SLICE], at + j[lo:lo + SLICE]
            by_block = np.add.reduceat((x[a].astype(np.int64) - y[b]) ** 2, starts, axis=1) / STEPS ** 2
            near = by_block <= shares
            apart_in_all = np.sqrt(by_block.sum(1)) - math.sqrt(budget)
            keep = (near.argmax(1) == block) & near[:, block] & (ids[a] != others[b]) & (
                apart_in_all <= _error(dims) + SLACK)
            if keep.any():
                yield a[keep], b[keep], apart_in_all[keep] < -_error(dims) - SLACK


def _tables(a, b, copies, sure):
    """Sure pairs as spanning links and as counts, the others as they are."""
    def table(a, b, n):
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(a), pa.int64()) if x is None else pa.array(x, pa.int64()) for x in (a, b, n)], ["a", "b", "n"])

    yield table(a[~sure], b[~sure], copies[~sure])
    a, b, copies = a[sure], b[sure], copies[sure]
    who, at = np.unique(a, return_inverse=True)
    yield table(who, None, np.bincount(at, copies, len(who)).astype(np.int64))
    yield table(*spanning_links(a, b), None)


def cosine(x: str, y: str) -> str:
    """SQL: the cosine of two vectors in double precision.  Scaling by powers of two keeps squares finite and loses nothing."""
    def scaled(v):
        return f"transform({v}, c -> c * pow(2D, -floor(log2(array_max(transform({v}, c -> abs(CAST(c AS DOUBLE))))))))"

    def dot(a, b):
        return f"aggregate(zip_with({a}, {b}, (p, q) -> p * q), 0D, (total, v) -> total + v)"

    x, y = scaled(x), scaled(y)
    return f"{dot(x, y)} / sqrt({dot(x, x)} * {dot(y, y)})"


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, label, embedding)``.

    Vectors link when their labels are equal and their cosine is at least
    ``min_cosine``.  Equal vectors of a label are compared once and linked with each
    other.  Vectors without a label, and vectors that are null, zero, empty or hold
    null or non-finite components, link with nothing; nor do vectors of different lengths.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    vectors = vectors.select("vec_id", "label", "embedding")
    distinct = vectors.where(USABLE).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).where("id IS NOT NULL")
    distinct = saved(distinct)
    units = saved(distinct.select("id", "label", "copies", "embedding").mapInArrow(
        _rotated, f"id long, label {dict(distinct.dtypes)['label']}, copies long, unit array<double>"))
    largest = units.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    found = saved(linked(units, min_cosine, _grid_dims(largest)))
    vector = lambda id, name: distinct.selectExpr(f"id AS {id}", f"embedding AS {name}")
    checked = saved(found.where("b IS NOT NULL AND n IS NOT NULL").join(vector("a", "x"), "a").join(vector("b", "y"), "b")
                    .where(f"{cosine('x', 'y')} >= {min_cosine}D").select("a", "b", "n"))
    counts = found.where("b IS NULL").select("a", "n").union(checked.select("a", "n")).groupBy(
        F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    components = connected_components(found.where("n IS NULL").select("a", "b").union(checked.select("a", "b")))
    classes = distinct.join(counts, "id", "left").join(components, "id", "left").selectExpr(
        "label", "embedding", "copies - 1 + coalesce(n, 0) AS n_links", "coalesce(component_id, id) AS component_id")
    return (vectors.where(USABLE).join(classes, ["label", "embedding"], "left")
            .select("vec_id", "n_links", "component_id")
            .union(vectors.where(f"NOT {USABLE}").selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def vector_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Number of near duplicates and group of every vector."""
    return near_duplicates(read_table(spark, root, "embeddings"))
