"""Ingest jobs append each complete block once; a rerun or a resumed run adds nothing twice."""

import pytest

from lending_rates import Tables
from lending_rates.operators import ingest
from lending_rates.sources.sinks import append_rows
from lending_rates.sources.tables import RAW_TABLES, table_path


@pytest.fixture()
def target(spark, sf_small, folder):
    for t in RAW_TABLES:
        spark.read.parquet(table_path(sf_small, t)).write.parquet(table_path(folder, t))
    return folder


@pytest.mark.parametrize("run,table", [
    (ingest.run_compound_ingest, "compound_raw"),
    (ingest.run_dolomite_ingest, "dolomite_raw"),
    (ingest.run_silo_ingest, "silo_raw"),
])
def test_rerun_appends_nothing(spark, sf_small, target, run, table):
    before = Tables(spark, target).read(table).count()
    first = run(Tables(spark, sf_small), target).count()
    assert first > 0
    assert Tables(spark, target).read(table).count() == before + first
    assert run(Tables(spark, sf_small), target).count() == 0


def test_fluid_resumes_after_a_partial_write(spark, sf_small, target):
    t = Tables(spark, sf_small)
    tokens, _ = ingest.fluid_ingest_rows(t.with_tables(**{n: Tables(spark, target).read(n)
                                                          for n in ("fluid_ftoken_raw", "fluid_vault_raw")}))
    # A run that stopped after its first append: lending-token rows only.
    written = append_rows(tokens, target, "fluid_ftoken_raw").count()
    assert written > 0
    before_tokens = Tables(spark, target).fluid_ftoken_raw.count()
    report = {(r["table_name"], r["block"]): r["rows_written"] for r in ingest.run_fluid_ingest(t, target).collect()}
    assert report and all(name == "fluid_vault_raw" for name, _ in report)
    assert Tables(spark, target).fluid_ftoken_raw.count() == before_tokens
    assert ingest.run_fluid_ingest(t, target).count() == 0
