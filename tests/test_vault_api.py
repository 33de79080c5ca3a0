"""Vault API field tracking against a brute-force flattening in Python."""

import json
from collections import defaultdict

from lending_rates import Tables
from lending_rates.operators import vault_api


def leaves(obj, prefix=""):
    for k, v in obj.items():
        name = f"{prefix}_{k}" if prefix else k
        if isinstance(v, dict):
            yield from leaves(v, name)
        else:
            yield name, v


def test_schema_drift_matches_brute_force(spark, odd_dir):
    t = Tables(spark, odd_dir)
    stats = defaultdict(lambda: [None, None, 0, 0])
    for r in t.vault_api_responses.collect():
        if r["status"] != 200:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for obj in body:
            if not isinstance(obj, dict):
                continue
            for name, value in leaves(obj):
                s = stats[name]
                s[0] = r["fetched_at"] if s[0] is None else min(s[0], r["fetched_at"])
                s[1] = r["fetched_at"] if s[1] is None else max(s[1], r["fetched_at"])
                s[2] += 1
                s[3] += value is None
    got = {r["field"]: [r["first_seen"], r["last_seen"], r["objects"], r["null_objects"]]
           for r in vault_api.fluid_api_schema_drift(t).collect()}
    assert got == {k: v for k, v in stats.items()}


def test_rejected_responses_are_set_aside(spark, odd_dir):
    t = Tables(spark, odd_dir)
    rejected = vault_api.rejected_responses(t).collect()
    assert rejected and all(r["status"] != 200 or r["reason"] == "not_an_array" for r in rejected)
    kept = vault_api.fluid_api_rows(t).select("fetched_at", "page").distinct().count()
    assert kept + len(rejected) == t.vault_api_responses.count()


def test_one_bad_element_costs_no_other(spark, odd_dir):
    """The bodies are made up for the test."""
    bodies = ['[{"id": 2, "address": "0xa", "limits": {"borrowable": "1"}}, 5, null, {"id": 3}]', '[{"id": 4}] tail',
              '[{"id": 5}], [{"id": 6}]', '{"id": 7}', '[]', '[{"id": 8}', "5", ""]
    feed = spark.createDataFrame([(page, 200, body) for page, body in enumerate(bodies)],
                                 "page int, status int, body string").selectExpr(
        "timestamp_seconds(1735689600) AS fetched_at", "*")
    t = Tables(spark, odd_dir).with_tables(vault_api_responses=feed)
    rows = vault_api.fluid_api_rows(t).collect()
    assert sorted((r.id, r.limits_borrowable) for r in rows) == [(2, "1"), (3, None)]
    assert {r.field: r.objects for r in vault_api.fluid_api_schema_drift(t).collect()} == {
        "id": 2, "address": 1, "limits_borrowable": 1}
    assert {r.page for r in vault_api.rejected_responses(t).collect()} == {1, 2, 3, 5, 6, 7}


def test_fields_of_any_depth_keep_their_names(spark, odd_dir):
    """The bodies are made up for the test."""
    deep = {"value": 1}
    for level in range(12, 0, -1):
        deep = {f"l{level}": deep}
    objects = [{"id": 1, "type": '{"k":1}', "list": [{"a": 1}, 2], "none": None, "empty": {}, "void": []}, deep,
               {"id": None, "type": {"k": None}}, "text", None, 5, []]
    feed = spark.createDataFrame([(0, 200, json.dumps(objects)), (1, 200, '[{"twice": 1, "twice": null}]')],
                                 "page int, status int, body string").selectExpr(
        "timestamp_seconds(1735689600) AS fetched_at", "*")
    rows = vault_api.fluid_api_schema_drift(Tables(spark, odd_dir).with_tables(vault_api_responses=feed)).collect()
    name = "_".join(f"l{level}" for level in range(1, 13)) + "_value"
    assert {r.field: (r.objects, r.null_objects) for r in rows} == {
        "id": (2, 1), "type": (1, 0), "list": (1, 0), "none": (1, 1), "void": (1, 0), "type_k": (1, 1), name: (1, 0),
        "twice": (1, 1)}
