"""Merkle manifests and whitened embeddings against plain computations.  All rows are made up for the tests."""

import hashlib
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from lending_rates.llm import embedding_whitening, merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, tree string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row[0], row[3], row[2], row[4], row[1]]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes, fanout):
    """The root of ``nodes`` and each one's siblings, from its own level up."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        proofs = [p + "".join(nodes[j] for j in range(i - i % fanout, min(len(nodes), i - i % fanout + fanout)) if j != i)
                  for p, i in zip(proofs, at)]
        nodes = [h(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], proofs


def expected(rows, fanout=2):
    name = lambda r: (r[2] is not None, (r[2] or "").encode())
    trees = [sorted(g, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for _, g in groupby(sorted(rows, key=name), name)]
    inner = [tree([leaf(r) for r in g], fanout) for g in trees]
    root, outer = tree([subroot for subroot, _ in inner], fanout)
    return Counter((r[0], leaf(r), subroot, root, h(proof + above))
                   for g, (subroot, proofs), above in zip(trees, inner, outer) for r, proof in zip(g, proofs))


@pytest.fixture()
def docs():
    rows = [(i, f"text {i} é", ["en", "fr", None, "zz", "é", "-", "="][min(i % 11, 6)], "s", i) for i in range(60)]
    rows += [(None, None, None, None, None), (7, "", "", "", 0), (8, "", "one", None, 3), (9, "same", "en", "s", 1),
             (9, "same", "en", "s", 1), (10, "x" * 300_000, "en", None, None)]
    return [(*r, "a", "b") for r in rows]


def test_manifest_equals_a_plain_tree(spark, docs, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "read_table", lambda *_: spark.createDataFrame(docs, SCHEMA).repartition(5))
    rows = merkle_manifest.manifest_report(spark, "").collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows) == expected(docs)
    changed = {d[0] for d in docs if d[0] is not None and zlib.crc32(str(d[0]).encode()) % 7 == 0 and d[4] is not None}
    assert changed and all(r.verified == (r.doc_id not in changed) for r in rows)
    monkeypatch.setattr(merkle_manifest, "read_table", lambda *_: spark.createDataFrame([], SCHEMA))
    assert merkle_manifest.manifest_report(spark, "").count() == 0


def test_manifest_with_wider_runs(spark, docs):
    frame = spark.createDataFrame([(d[2] and "=" + d[2] or ("-" if d[2] is None else "="), d[0], leaf(d)) for d in docs],
                                  "tree string, doc_id long, digest string")
    rows = merkle_manifest.with_proofs(frame, "doc_id", fanout=3).withColumn(
        "folded", merkle_manifest.folded(F.col("digest"))).collect()
    assert all(r.folded == r.root for r in rows)
    got = Counter((r.doc_id, r.digest, r.subroot, r.root, h("".join(
        (s.left.hex() + s.right.hex()) for s in r.path))) for r in rows)
    assert got == expected(docs, 3)


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12)) * np.geomspace(1, 1e-3, 12) + 5
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(7, x[7].tolist(), "x")]
    odd = [(900, None, "x"), (901, [float("nan")] * 12, "x"), (902, [None] * 12, "x"), (903, [], "x"), (904, [1.0], "x"),
           (905, [float("inf")] * 12, "x"), (906, [1e300] * 12, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n string")
    found = embedding_whitening.whiten(frame).collect()
    whole = np.floor(1024 * np.array([r[1] for r in rows])).astype(np.int64) + 100_000
    variances, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    variances, axes = variances[::-1], axes[:, ::-1]
    white = (whole - whole.mean(0)) @ axes / np.sqrt(np.abs(variances))
    n = len(rows)
    assert len(found) == 8 * n and {r.vec_id for r in found} == set(range(500))
    signs = {r.component: np.sign(r.whitened * white[3, r.component - 1]) for r in found if r.vec_id == 3}
    for r in found:
        k = r.component - 1
        assert np.isclose(r.whitened * signs[r.component], white[r.vec_id, k], atol=1e-7)
        assert np.isclose(r.explained, variances[k] / variances.sum(), rtol=1e-6)
        assert r.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(whole[r.vec_id], whole.sum(0)))
        assert r.n == n and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert embedding_whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert embedding_whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 3.0]) for i in range(9)], schema)
    rows = embedding_whitening.whiten(line).collect()
    assert {r.component for r in rows} == {1} and len(rows) == 9
    assert all(abs(r.explained - 1) < 1e-9 for r in rows)
