"""Exact deduplication against a plain grouping in Python, at once and over a table that grows."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lending_rates.llm import exact_dedup
from lending_rates.llm.common import new_folder

SCHEMA = "doc_id bigint, text string, _file string"


def made_up_texts(first, n, seed):
    rng = random.Random(seed)
    parts = ["a", "b", "é", " ", "\t", "\n", " ", ""]
    return [(first + i, rng.choice([None, "x" * 100_000, "".join(rng.choices(parts, k=3))]), "mine") for i in range(n)]


def expected(docs):
    groups = defaultdict(list)
    for doc_id, text, _ in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted((doc_id, min(g)[1], len(g), doc_id == min(g)[1]) for g in groups.values() for _, doc_id in g)


def found(rows):
    return sorted(map(tuple, rows.select("doc_id", "keep_id", "group_size", "kept").collect()))


# A digest of one bit makes different texts meet, which only the comparison in full can part.
@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: (F.length(text) % 2).cast("string").cast("binary")])
def test_growing_table_goes_on_with_its_state(spark, digest):
    table, state = new_folder(spark, "documents"), new_folder(spark, "state")
    first, second = made_up_texts(0, 150, 1), made_up_texts(150, 80, 2)
    spark.createDataFrame(first, SCHEMA).repartition(3).write.parquet(table)
    assert found(exact_dedup.exact_duplicates(spark.read.parquet(table), digest, state)) == expected(first)
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(table)
    for _ in range(2):  # The last call finds no new file.
        assert found(exact_dedup.exact_duplicates(spark.read.parquet(table), digest, state)) == expected(first + second)
    assert found(exact_dedup.exact_duplicates(spark.read.parquet(table), digest)) == expected(first + second)


def test_only_files_with_hits_are_read_again(spark):
    table = new_folder(spark, "documents")
    for doc_id, text in enumerate(["one", "two", "o n e", "three"]):
        spark.createDataFrame([(doc_id, text, "")], SCHEMA).coalesce(1).write.mode("append").parquet(table)
    docs = spark.read.parquet(table)
    hits = docs.where("doc_id IN (0, 2)").select(exact_dedup._file(docs).alias("file"))
    read = exact_dedup._in_files(docs, hits)
    assert sorted(r.doc_id for r in read.collect()) == [0, 2]
    assert ".file_path IN" in read._jdf.queryExecution().optimizedPlan().toString()


def test_computed_rows_cannot_go_on(spark):
    with pytest.raises(ValueError):
        exact_dedup.exact_duplicates(spark.createDataFrame(made_up_texts(0, 3, 3), SCHEMA), state=new_folder(spark, "state"))
