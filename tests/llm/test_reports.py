"""Every corpus report and the whole pipeline on odd tables.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lending_rates.llm import (
    byte_bpe, embedding_dedup, embedding_whitening, exact_dedup, language_id, merkle_manifest, personal_data, secrets,
    sharding, simhash_dedup, source_mixing, token_counts, toxicity)

# Names that the operators use for columns of their own.
CLASHING = ("share", "copy", "score", "digest", "size", "id", "label2", "unit", "steps", "part", "slot", "path", "copies")
REPORTS = {
    "documents": [byte_bpe.encoding_report, exact_dedup.duplicate_report, language_id.language_report,
                  merkle_manifest.manifest_report, personal_data.personal_data_report, secrets.secret_report,
                  sharding.shard_report, simhash_dedup.near_duplicate_report, token_counts.token_count_report,
                  toxicity.toxicity_report],
    "embeddings": [embedding_dedup.vector_duplicate_report],
}


@pytest.fixture()
def tables(spark, folder):
    docs = [(i, f"the text number {'abcdefghij'[i % 10]} of {'klmnopqrst'[i // 10]} " * 9, "en" if i % 2 else "fr",
             None if i % 3 else "s") for i in range(100)]
    docs += [(200, None, "en", "s"), (201, "", None, None), (202, "12 34", "en", "s")]
    vectors = [(i, [float(i % 7), 1.0, float(i % 3)], i % 2) for i in range(50)] + [(90, None, 1), (91, [], None)]

    def write(name, rows, schema):
        frame = spark.createDataFrame(rows, schema)
        clashing = {c: F.lit("extra") for c in CLASHING}
        frame.withColumns(clashing).write.parquet(f"{folder}/full/{name}.parquet")
        frame.withColumns(clashing).limit(0).write.parquet(f"{folder}/empty/{name}.parquet")

    write("documents", docs, "doc_id long, text string, lang string, source string")
    write("labels", [(i, i % 2, int(i % 10 == 0)) for i in range(0, 100, 2)], "doc_id long, quality int, toxic int")
    write("embeddings", vectors, "vec_id long, embedding array<float>, label int")
    return folder, {"documents": len(docs), "embeddings": len(vectors)}


def with_n_chars(spark, root, name):
    """The table with the column that only the manifest reads."""
    frame = spark.read.parquet(f"{root}/{name}.parquet")
    return frame.withColumn("n_chars", F.length("text").cast("long")) if name == "documents" else frame


def test_reports_take_clashing_columns_and_empty_tables(spark, tables, monkeypatch):
    folder, sizes = tables
    monkeypatch.setattr(merkle_manifest, "read_table", with_n_chars)
    for table, reports in REPORTS.items():
        for report in reports:
            assert report(spark, f"{folder}/full").count() == sizes[table], report
            assert report(spark, f"{folder}/empty").count() == 0, report
    assert source_mixing.mixed_corpus(spark, f"{folder}/full").count() > 0
    assert source_mixing.mixed_corpus(spark, f"{folder}/empty").count() == 0
    assert embedding_whitening.whitening_report(spark, f"{folder}/full").count() == 2 * 50  # one of the three entries is the same everywhere
    assert embedding_whitening.whitening_report(spark, f"{folder}/empty").count() == 0


def test_pipeline_keeps_other_columns(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/full/documents.parquet")
    rows = corpus_pipeline.run(spark, f"{folder}/full")
    assert rows.columns[:len(docs.columns)] == docs.columns
    found = rows.collect()
    assert found and all(r["copy"] == r["share"] == "extra" and r.doc_id < 200 for r in found)
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0
