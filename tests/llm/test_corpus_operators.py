"""Operators that compare, mix or deal out the rows of a corpus.  All rows are made up for the tests."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lending_rates.llm import embedding_dedup, exact_dedup, sharding, simhash_dedup, source_mixing

SCHEMA = "doc_id long, text string, source string, digest string"
DOCS = [(3, "a b", "x", "-"), (1, "a  b", "x", "-"), (2, "ab ", None, "-"), (4, "c", "y", "-"), (5, None, "y", "-"),
        (6, "", "y", "-"), (7, "c", "x", "-"), (7, "c", "x", "-"), (None, "d", "x", "-"), (None, "d", "x", "-")]


def components(ids, near):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            low = min(root[j] for j in ids if near(i, j))
            if low < root[i]:
                root[i], changed = low, True
    return root


def test_exact_duplicates(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert rows == {(3, 1, 3, False), (1, 1, 3, True), (2, 1, 3, False), (4, 4, 3, True), (7, 4, 3, False),
                    (5, 5, 2, True), (6, 5, 2, False), (None, None, 2, True)}
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, None])
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_equal_digests_of_different_texts_do_not_merge(spark):
    docs = spark.createDataFrame([(i, f"text {i % 6}") for i in range(12)], "doc_id long, text string")
    weak = lambda text: F.crc32(text.cast("binary")) % 2
    rows = exact_dedup.exact_duplicates(docs, weak).collect()
    assert all(r.keep_id == r.doc_id % 6 and r.group_size == 2 for r in rows)


def test_near_duplicate_texts_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 500, 200)) for _ in range(20)]
    texts = [t + " tail" * int(rng.integers(0, 4)) for t in base for _ in range(8)] + [None, "", "ONE two", "one TWO"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    bits = {i: simhash_dedup.fingerprint(t) for i, t in enumerate(texts)}
    expected = components(list(bits), lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 2)
    assert all(rows[i].component_id == expected[i] and int(rows[i].fingerprint, 16) == bits[i] for i in bits)
    assert simhash_dedup.drop_near_duplicates(docs).count() == len(set(expected.values()))
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_drop_by_text_where_doc_ids_repeat_or_lack(spark):
    rows = [(1, "red fox"), (7, "RED fox"), (7, "blue whale sings"), (8, "Blue whale sings"), (9, "nine lives"),
            (None, "green tea"), (None, "GREEN tea"), (None, "Nine lives"), (5, "old oak"), (5, "OLD oak")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash_dedup.drop_near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.text.lower()) for r in kept) == Counter(
        [(1, "red fox"), (7, "blue whale sings"), (9, "nine lives"), (None, "green tea"), (5, "old oak")])
    found = {(r.doc_id, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert found == {(1, 1), (7, 1), (7, 7), (8, 7), (9, 9), (None, None), (None, 9), (5, 5)}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 20))
    x = np.concatenate([c + 0.1 * rng.standard_normal((25, 20)) for c in centres])
    x[10] = x[11]
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, 0, None), (901, 0, [0.0] * 20), (902, None, x[0].tolist()), (903, 0, [float("nan")] * 20),
           (904, 0, [None] * 20), (905, 0, []), (906, 0, x[0][:5].tolist())]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(vectors).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    expected = components(range(len(x)), lambda i, j: i == j or near[i, j])
    assert near.sum() > 2 * len(x)
    assert all(found[i].n_links == near[i].sum() - 1 and found[i].component_id == expected[i] for i in range(len(x)))
    assert all(found[i].n_links == 0 and found[i].kept for i, *_ in odd)


def test_vectors_at_the_limit_link(spark):
    exact = [[1, 0, 0, 0], [49, 7, 7, 1], [49, 1, 7, 7], [49, -7, 7, 1], [0, 1, 0, 0], [7, 49, 1, 7], [7, 49, 7, -1]]
    below = [[0, 0, 1, 0], [7, 7, 48.999999, 1]]
    rows = [(i, 1, [float(x) * scale for x in v]) for scale, base in ((1.0, 0), (3.0, 100), (2.0 ** 600, 200))
            for i, v in enumerate(exact + below, base)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(vectors).collect()}
    x = np.array([exact + below][0])
    dots = x @ x.T
    near = dots / np.sqrt(np.outer(np.diag(dots), np.diag(dots))) >= 0.98
    assert near[0, 1:4].all() and near[4, 5:7].all() and not near[7, 8]
    assert all(found[base + i].n_links == 3 * near[i].sum() - 1 for base in (0, 100, 200) for i in range(len(x)))


def test_mix_reaches_its_weights_and_repeats(spark):
    docs = spark.range(8000).selectExpr("id AS doc_id", "if(id % 4 = 0, 'small', 'large') AS source", "'mine' AS copy")
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0)], "source string, weight double")
    first, again = (source_mixing.mix_sources(docs, weights, rows=10_000).collect() for _ in range(2))
    assert sorted(first) == sorted(again)
    rows = Counter(r.source for r in first)
    assert abs(rows["small"] - 5000) < 300 and abs(rows["large"] - 5000) < 300
    assert max(r.copy for r in first) > 4
    nothing = source_mixing.mix_sources(spark.createDataFrame(DOCS, SCHEMA), weights.limit(0))
    assert nothing.count() == 0


def test_shards_follow_weights_and_a_new_shard_only_takes(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "if(id % 9 = 0, NULL, 'é') AS text")
    rows = sharding.shard_documents(docs, (1.0, 1.0, 2.0)).collect()
    sizes = Counter(r.shard for r in rows)
    assert abs(sizes[2] - 3000) < 200
    assert all(r.grown_shard in (r.shard, 3) for r in rows) and any(r.grown_shard == 3 for r in rows)
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert {r.size for r in rows} == {1, 3}
    assert sharding.shard_documents(spark.createDataFrame(DOCS, SCHEMA)).count() == len(DOCS)
