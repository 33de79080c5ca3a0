"""Published views: replaced on every call, and pruned by a protocol filter."""

from lending_rates import Tables
from lending_rates.plans import views


def test_views_are_published_and_pruned(spark, sf_small):
    t = Tables(spark, sf_small)
    names = views.publish_views(t, prefix="t_")
    assert names[-1] == "t_all_markets"
    total = spark.sql("SELECT count(*) FROM t_all_markets").first()[0]
    parts = sum(spark.sql(f"SELECT count(*) FROM {n}").first()[0] for n in names[:-1])
    assert total == parts
    # A second call replaces the definitions.
    views.publish_views(t, prefix="t_")
    plan = spark.sql("SELECT * FROM t_all_markets WHERE protocol = 'silo'")._jdf.queryExecution().executedPlan().toString()
    assert "silo_raw" in plan and "aave_raw" not in plan and "compound_raw" not in plan
