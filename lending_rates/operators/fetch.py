"""Reading contracts at pending blocks and landing every attempt.

``outstanding_requests`` lists the reads that pending work still needs, as (block,
contract, method, args) rows: those that have not succeeded yet.  ``fetch_calls`` sends
them through a caller-supplied transport inside ``mapInPandas``, a block's reads
in one call.  The number of partitions bounds how many readers run at once, and each
partition opens its transport once.  Every attempt, failed or not, becomes a row with
its own ``fetched_at``, and failed reads are retried up to ``max_retries`` times.

Some reads follow from the results of others: Compound's rates from the utilization of
the same block, and a vault page from the one before it, until one is empty.  So each
round's attempts are landed before the next round is worked out.  A run that stops is
continued by the next one, which asks only for what is still missing.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lending_rates.functions.words import json_records
from lending_rates.operators import backfill, snapshots
from lending_rates.sources.registry import Registry, registry, sql_in, sql_literal, sql_map
from lending_rates.sources.sinks import append_rows, stage
from lending_rates.sources.tables import SCHEMAS, Tables

REQUEST_COLUMNS = ["block", "contract", "method", "args"]
ATTEMPT_SCHEMA = ", ".join(f"{c} {t}" for c, t in SCHEMAS["call_results"])


class Transport(Protocol):
    def read(self, block: int, requests: list[dict]) -> list[tuple[str | None, str | None, str | None]]:
        """Read contracts at one block; ``(result_hex, result_json, error)`` of each request, in order.

        May raise instead, which counts as a failure of every request.
        """


def _requests(rows: DataFrame, specs: list[tuple[str, str, str, int]]) -> DataFrame:
    """Each work row with the (contract, method, args) SQL expressions of ``specs`` whose first block it has reached."""
    listed = ", ".join(f"named_struct('contract', {c}, 'method', {m}, 'args', {a}, 'start', {start}L)"
                       for c, m, a, start in specs)
    return rows.selectExpr("block", f"explode(filter(array({listed}), s -> block >= s.start)) AS r").selectExpr(
        "block", "r.contract AS contract", "r.method AS method", "r.args AS args")


def call_requests(tables, reg: Registry | None = None) -> DataFrame:
    """Reads for all pending work that need no other read's result."""
    reg = reg or registry(tables)
    pool = sql_literal(reg.one("aave", "pool").address)
    tokens = reg.of("aave", "deposit_token") + reg.of("aave", "debt_token")
    aave = []
    for e in reg.of("aave", "reserve"):
        aave.append((pool, "'getReserveData'", sql_literal(e.address), e.start_block or 0))
        aave += [(sql_literal(t.address), "'totalSupply'", "''", e.start_block or 0)
                 for t in tokens if t.underlying and t.underlying.lower() == e.key]
    # A market's price is asked for by its token.
    token = sql_map("contract_address", {e.address: e.underlying for e in reg.of("compound", "comet")})
    comet = [("contract_address", sql_literal(m), f"coalesce({token}, '')" if m == "getPrice" else "''", 0)
             for m in snapshots.COMPOUND_METHODS if m not in ("getSupplyRate", "getBorrowRate")]
    margin = sql_literal(reg.one("dolomite", "margin").address)
    dolomite = [(margin, "'getEarningsRate'", "''", 0)] + [
        (margin, sql_literal(m), sql_literal(str(e.market_id)), 0) for e in reg.of("dolomite", "market")
        for m in ("getMarketWithInfo", "getMarketCachedIndex", "getMarketTotalPar")]
    fluid = [(sql_literal(e.address), m, a, 0) for kind, m, a in (
        ("lending_resolver", "'getFTokensEntireData'", "''"), ("vault_resolver", "'getVaultsEntireData'", "'0'"))
        for e in reg.of("fluid", kind)]
    lens = reg.one("silo", "lens")
    silo = [(sql_literal(lens.address), sql_literal(m), f"concat(silo_address, ',', {sql_literal(lens.underlying)})", 0)
            for m in snapshots.SILO_METHODS]
    work = [(backfill.aave_pending(tables), aave), (backfill.compound_pending(tables, reg), comet),
            (backfill.dolomite_pending(tables), dolomite), (backfill.fluid_pending(tables), fluid)]
    parts = [_requests(rows, specs) for rows, specs in work if specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Most reads are those of silos.  Their pending list has no repeats and no other
    # protocol uses their methods, so they need no comparison.
    return out.distinct().unionByName(_requests(backfill.silo_pending(tables), silo))


# Methods whose requests can follow from landed reads.
DEPENDENT_METHODS = ("getSupplyRate", "getBorrowRate", "getVaultsEntireData")


def dependent_requests(tables, reg: Registry) -> DataFrame:
    """Reads at pending blocks that follow from landed ones: Compound's rates, and the page after each vault page with records."""
    comets = backfill.compound_pending(tables, reg).selectExpr("block", "contract_address AS contract")
    rates = snapshots.compound_rate_requests(tables, reg).join(comets, ["block", "contract"], "left_semi")
    read = tables.call_results.where("method = 'getVaultsEntireData' AND error IS NULL").join(
        backfill.fluid_pending(tables), "block", "left_semi")
    pages = read.where(f"size({json_records('result_json')}) > 0").selectExpr(
        "block", "contract", "method", "CAST(CAST(args AS BIGINT) + 1 AS STRING) AS args")
    return rates.select(*REQUEST_COLUMNS).unionByName(pages.distinct())


def _except_calls(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """``requests`` without those in ``calls``.  Calls are the same whatever the case of their addresses."""
    made = calls.selectExpr("block AS _block", "lower(contract) AS _contract", "method AS _method", "lower(args) AS _args")
    return requests.join(made, F.expr("block = _block AND lower(contract) = _contract AND method = _method "
                                      "AND lower(args) = _args"), "left_anti")


def outstanding_requests(tables, reg: Registry | None = None) -> DataFrame:
    """Every read that pending work needs and that has no landed success."""
    reg = reg or registry(tables)
    needed = call_requests(tables, reg).unionByName(dependent_requests(tables, reg))
    return _except_calls(needed, tables.call_results.where("error IS NULL"))


def _attempts(transport: Transport, block: int, requests: list[dict], max_retries: int, retry_delay_s: float,
              clock: Callable[[], dt.datetime]) -> Iterator[dict]:
    """Every attempt at the requests of one block.  Only those that failed are sent again."""
    for attempt in range(max_retries + 1):
        fetched_at = clock()
        try:
            replies = transport.read(block, requests)
            if len(replies) != len(requests):
                raise ValueError(f"{len(replies)} replies to {len(requests)} requests")
        except Exception as exc:  # every failure is landed as an attempt row
            replies = [(None, None, f"{type(exc).__name__}: {exc}")] * len(requests)
        for request, (result_hex, result_json, error) in zip(requests, replies):
            yield {**{c: request[c] for c in REQUEST_COLUMNS}, "result_hex": result_hex, "result_json": result_json,
                   "error": error, "fetched_at": fetched_at}
        requests = [request for request, reply in zip(requests, replies) if reply[2] is not None]
        if not requests:
            return
        if attempt < max_retries and retry_delay_s:
            time.sleep(retry_delay_s)


def fetch(requests: DataFrame, transport_factory: Callable[[], Transport], concurrency: int = 8,
          max_retries: int = 3, retry_delay_s: float = 3.0, reads_per_call: int = 500,
          clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
          ) -> DataFrame:
    """Send ``requests`` through the transport with at most ``concurrency`` readers at once.

    The requests of a block go to one reader, which hands them over together, at most
    ``reads_per_call`` at once.  Columns beside those of a request are handed over too.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        rows = (request for pdf in batches for request in pdf.to_dict("records"))
        for block, of_block in groupby(rows, key=itemgetter("block")):
            while some := list(islice(of_block, reads_per_call)):
                yield pd.DataFrame(_attempts(transport, block, some, max_retries, retry_delay_s, clock),
                                   columns=[c for c, _ in SCHEMAS["call_results"]])

    # Newest blocks first within each reader, as backfills catch up from the present.
    ordered = requests.repartition(concurrency, "block").sortWithinPartitions(F.col("block").desc())
    return ordered.mapInPandas(run, ATTEMPT_SCHEMA)


def fetch_calls(tables, transport_factory: Callable[[], Transport], target_root: str | None = None,
                reg: Registry | None = None, prepare: Callable[[DataFrame], DataFrame] = lambda requests: requests,
                **options) -> DataFrame:
    """Fetch and land all reads that pending work still needs; returns this run's attempts.

    Attempts are appended to ``call_results`` in ``target_root`` (by default the tables' own folder).
    ``prepare`` may add columns to the requests, for transports that need more than a request.
    Vault pages are read until one comes back empty, so the transport has to answer a page past
    the last one with an empty list.  A read that failed every time is left for the next run.
    """
    reg = reg or registry(tables)
    root = target_root or tables.root
    made = tables.spark.createDataFrame([], ATTEMPT_SCHEMA)
    landed = Tables(tables.spark, root).call_results
    requests = stage(outstanding_requests(tables.with_tables(call_results=landed), reg), "fetch/requests")
    while not requests.isEmpty():
        attempts = append_rows(fetch(prepare(requests), transport_factory, **options), root, "call_results")
        made = made.unionByName(attempts)
        # All else was asked for already: only reads that came back just now can lead to more.
        following = dependent_requests(tables.with_tables(call_results=attempts), reg)
        done = landed.where(f"error IS NULL AND {sql_in('method', DEPENDENT_METHODS)}").unionByName(made)
        requests = stage(_except_calls(following, done), "fetch/requests")
    return made
