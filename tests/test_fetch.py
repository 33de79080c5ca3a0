"""Fetching through a transport: every attempt is landed, failures are retried, and a later run asks for the rest."""

import datetime as dt

from lending_rates import Tables, jobs
from lending_rates.operators import fetch

from tests.fixtures import BLOCK, SILO, USDC, base_folder, write

REQUEST = "block bigint, contract string, method string, args string"


def fixed_clock():
    return dt.datetime(2025, 1, 1)


class FlakyTransport:
    """Made-up node for the test: one read in three fails once, and the whole call for block 7."""

    def __init__(self):
        self.seen = set()

    def read(self, block, requests):
        assert {r["block"] for r in requests} == {block}
        if block == 7:
            raise TimeoutError("timeout after 10s")
        replies = []
        for r in requests:
            fails = r["method"] == "c" and (block, r["method"]) not in self.seen
            self.seen.add((block, r["method"]))
            # The number of requests that came together.
            replies.append((None, None, "busy") if fails else (f"0x{len(requests):064x}", None, None))
        return replies


def test_a_block_is_read_in_one_call_and_failures_again(spark):
    requests = spark.createDataFrame([(b, "0xC", m, "") for b in range(10) for m in ("a", "b", "c")], REQUEST)
    rows = fetch.fetch(requests, FlakyTransport, concurrency=3, max_retries=2, retry_delay_s=0.0,
                       clock=fixed_clock).collect()
    found = {(r.method, r.error, r.result_hex and int(r.result_hex, 16)) for r in rows if r.block != 7}
    assert found == {("a", None, 3), ("b", None, 3), ("c", "busy", None), ("c", None, 1)}
    lost = [r for r in rows if r.block == 7]
    assert len(lost) == 9 and all(r.error == "TimeoutError: timeout after 10s" for r in lost)
    assert len(rows) == 9 * 4 + 9


class Node:
    """Made-up node for the test: three vault pages, one kind of read that is down, everything else answers 5."""

    def read(self, block, requests):
        return [self.reply(r["method"], r["args"]) for r in requests]

    def reply(self, method, args):
        if method == "getVaultsEntireData":
            return None, '[["0xA"]]' if int(args) <= 2 else "[]", None
        if method == "getFTokensEntireData":
            return None, "[]", None
        return (None, None, "down") if method == "depositAPY" else (f"0x{5:064x}", None, None)


class MendedNode(Node):
    def reply(self, method, args):
        assert method == "depositAPY"
        return f"0x{6:064x}", None, None


def test_attempts_land_and_the_next_run_asks_for_the_rest(spark, folder):
    base_folder(spark, folder)
    t = Tables(spark, folder)
    resolvers = [("fluid", kind, f"0x{i:040x}", None, None, None, None, None)
                 for i, kind in enumerate(("lending_resolver", "vault_resolver"), 1)]
    registry = [tuple(r) for r in t.market_registry.collect()] + resolvers
    write(spark, folder, "market_registry", registry)
    write(spark, folder, "silo_markets", [(SILO, "one", None, 1)])
    first = jobs.fetch_calls(spark, folder, Node, concurrency=2, max_retries=1, retry_delay_s=0.0).collect()
    assert sorted(r.args for r in first if r.method == "getVaultsEntireData") == ["0", "1", "2", "3"]
    assert sorted((r.method, r.args) for r in first if r.method.endswith("Rate") and r.args) == [
        ("getBorrowRate", "5"), ("getSupplyRate", "5")]
    assert [r.args for r in first if r.method == "getPrice"] == [USDC]
    assert [r.error for r in first if r.method == "depositAPY"] == ["down", "down"]
    assert Tables(spark, folder).call_results.count() == len(first)
    again = jobs.fetch_calls(spark, folder, MendedNode, concurrency=2, max_retries=1, retry_delay_s=0.0).collect()
    assert [(r.block, r.method, r.error) for r in again] == [(BLOCK, "depositAPY", None)]
    assert jobs.silo_ingest(spark, folder).count() == 1


def test_all_pending_work_is_listed_once_a_run(spark, folder, monkeypatch):
    base_folder(spark, folder)
    resolver = ("fluid", "vault_resolver", f"0x{2:040x}", None, None, None, None, None)
    write(spark, folder, "market_registry", [*map(tuple, Tables(spark, folder).market_registry.collect()), resolver])
    # Made up for the test: one silo listed with two launch blocks.
    write(spark, folder, "silo_markets", [(SILO, "one", None, 1), (SILO, "one again", None, 2)])
    listed, real = [], fetch.call_requests
    monkeypatch.setattr(fetch, "call_requests", lambda *args: listed.append(args) or real(*args))
    rows = jobs.fetch_calls(spark, folder, Node, concurrency=2, max_retries=0, retry_delay_s=0.0).collect()
    assert len(listed) == 1
    assert sorted(r.args for r in rows if r.method == "getVaultsEntireData") == ["0", "1", "2", "3"]
    assert len([r for r in rows if r.method == "borrowAPY"]) == 1
    assert len({(r.contract, r.method, r.args) for r in rows}) == len(rows)
