"""Landed contract reads (``call_results``) to raw snapshot rows.

``call_results`` holds one row per read attempt.  For every read the latest
successful attempt (greatest ``fetched_at``) wins; ties are exact copies.  A
snapshot row is built only when all the reads it needs succeeded and every
word it uses fits DECIMAL(38,0); otherwise the block (or market) yields
nothing and stays pending.

Plans: the attempts of one block are brought together by one hash shuffle on
``block``; every later step — pivoting methods into columns, checking
completeness, picking positions — is a projection, or an aggregate or window
keyed by ``block`` first, over that same partitioning, so no further shuffle
is needed.  A block's attempts are bounded by the markets read per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lending_rates.functions.words import (
    hex_word_to_decimal, is_word_hex, json_array, json_int, json_records, word_address,
    word_count, word_text, word_value,
)
from lending_rates.sources.registry import Registry, registry, sql_in, sql_literal, sql_map
from lending_rates.sources.tables import conform

E = F.expr


def _calls(tables, blocks: DataFrame | None) -> DataFrame:
    calls = tables.call_results.withColumn("_contract", E("lower(contract)"))
    if blocks is not None:
        calls = calls.join(blocks.select("block").distinct(), "block", "left_semi")
    return calls


def _latest(cond: str, value: str = "result_hex") -> str:
    """Latest successful attempt among rows matching ``cond``: struct(fetched_at, v)."""
    return f"max(CASE WHEN ({cond}) AND error IS NULL THEN struct(fetched_at, {value} AS v) END)"


def _all_set(exprs) -> str:
    return " AND ".join(f"({e}) IS NOT NULL" for e in exprs) or "true"


def _block_window_all(flag: str) -> str:
    """True when ``flag`` holds on every row of the block."""
    return f"min(CAST(coalesce({flag}, false) AS INT)) OVER (PARTITION BY block) = 1"


# ---------------------------------------------------------------- generic decoding

def decode_call_results(tables) -> DataFrame:
    """Every word of every successful fixed-layout result, as exact decimals."""
    c = tables.call_results.where(f"error IS NULL AND result_hex IS NOT NULL AND {is_word_hex('result_hex')}")
    rows = c.selectExpr("block", "contract", "method", "args", "fetched_at", "result_hex",
                        f"explode(sequence(0, {word_count('result_hex')} - 1)) AS word_index")
    value = hex_word_to_decimal(word_text("result_hex", "word_index"))
    return rows.selectExpr("block", "contract", "method", "args", "fetched_at",
                           "CAST(word_index AS INT) AS word_index", f"{value} AS value",
                           f"({value}) IS NULL AS too_wide")


# Words each fixed layout reads, and how many words it needs.
LAYOUT_WORDS = {
    "getReserveData": (5, (1, 2, 3, 4)),
    "getMarketWithInfo": (19, (18,)),  # word 0 is an address and is not range-checked
    "getMarketCachedIndex": (3, (0, 1, 2)),
    "getMarketTotalPar": (2, (0, 1)),
}
DEFAULT_LAYOUT = (1, (0,))


def quarantine_bad_results(tables) -> DataFrame:
    """Successful attempts whose result cannot be decoded, with the first failing check."""
    h = "result_hex"

    def wide(used):
        return " OR ".join(f"({word_value(h, i)}) IS NULL" for i in used)

    needed = "CASE " + " ".join(f"WHEN method = {sql_literal(m)} THEN {n}" for m, (n, _) in LAYOUT_WORDS.items()) \
        + f" ELSE {DEFAULT_LAYOUT[0]} END"
    too_wide = "CASE " + " ".join(f"WHEN method = {sql_literal(m)} THEN {wide(u)}" for m, (_, u) in LAYOUT_WORDS.items()) \
        + f" ELSE {wide(DEFAULT_LAYOUT[1])} END"
    reason = (f"CASE WHEN {h} IS NULL AND result_json IS NULL THEN 'empty' "
              f"WHEN {h} IS NOT NULL AND NOT {is_word_hex(h)} THEN 'bad_hex' "
              f"WHEN {h} IS NOT NULL AND {word_count(h)} < {needed} THEN 'word_count' "
              f"WHEN {h} IS NOT NULL AND ({too_wide}) THEN 'too_wide' "
              f"WHEN result_json IS NOT NULL AND {json_array('result_json')} IS NULL THEN 'bad_json' END")
    c = tables.call_results.where("error IS NULL").selectExpr(
        "block", "contract", "method", "args", "fetched_at", f"{reason} AS reason")
    return c.where("reason IS NOT NULL")


def failed_blocks(tables, reg: Registry | None = None) -> DataFrame:
    """Per protocol and block, calls that have no successful attempt yet."""
    reg = reg or registry(tables)
    c = tables.call_results.withColumn("_contract", E("lower(contract)"))
    per_call = c.groupBy("block", "_contract", "method", "args").agg(
        E("max(CAST(error IS NULL AS INT))").alias("_ok"),
        # Latest attempt first, then the smallest error text.
        E("min(struct(-unix_micros(fetched_at) AS t, error AS e))").alias("_last"),
    ).where("_ok = 0")
    owner = sql_map("_contract", reg.protocol_of_contract())
    per_call = per_call.withColumn("protocol", E(f"coalesce({owner}, 'unknown')"))
    agg = per_call.groupBy("protocol", "block").agg(
        E("count(1)").alias("failed_calls"), E("min(_last)").alias("_last"))
    return agg.selectExpr("protocol", "block", "CAST(failed_calls AS BIGINT) AS failed_calls",
                          "_last.e AS last_error")


# ---------------------------------------------------------------- Aave

def _live(entries, key: str, block: str, strict: bool) -> str:
    """SQL: the registry market ``key`` is live at ``block``."""
    start = sql_map(key, {e.key: e.start_block for e in entries})
    op = ">" if strict else ">="
    return f"({start} IS NOT NULL AND {block} {op} {start})"


def _live_count(entries, block: str, strict: bool) -> str:
    """SQL: number of registry markets already live at ``block``."""
    op = ">" if strict else ">="
    parts = [f"CAST({block} {op} {e.start_block}L AS INT)" for e in entries if e.start_block is not None]
    return " + ".join(parts) or "0"


def aave_snapshot(tables, reg: Registry | None = None, blocks: DataFrame | None = None) -> DataFrame:
    """Aave raw rows for every block where all live reserves' reads succeeded."""
    reg = reg or registry(tables)
    pool = reg.one("aave", "pool").key
    reserves = reg.of("aave", "reserve")
    # A token whose reserve is unknown cannot complete any reserve; it is skipped.
    deposit = {e.key: e.underlying.lower() for e in reg.of("aave", "deposit_token") if e.underlying}
    debt = {e.key: e.underlying.lower() for e in reg.of("aave", "debt_token") if e.underlying}
    c = _calls(tables, blocks).where(sql_in("_contract", [pool, *deposit, *debt])).repartition("block")
    is_reserve = f"_contract = {sql_literal(pool)} AND method = 'getReserveData'"
    is_supply = f"{sql_in('_contract', deposit)} AND method = 'totalSupply'"
    is_debt = f"{sql_in('_contract', debt)} AND method = 'totalSupply'"
    reserve = (f"CASE WHEN {is_reserve} THEN lower(args) WHEN {is_supply} THEN {sql_map('_contract', deposit)} "
               f"WHEN {is_debt} THEN {sql_map('_contract', debt)} END")
    per = c.withColumn("_reserve", E(reserve)).groupBy("block", "_reserve").agg(
        E(_latest(is_reserve)).alias("_rd"), E(_latest(is_supply)).alias("_ts"), E(_latest(is_debt)).alias("_td"))
    values = {
        "liquidityIndex": word_value("_rd.v", 1), "liquidityRate": word_value("_rd.v", 2),
        "variableBorrowIndex": word_value("_rd.v", 3), "variableBorrowRate": word_value("_rd.v", 4),
        "totalSupply": word_value("_ts.v", 0), "totalVariableDebt": word_value("_td.v", 0),
    }
    per = per.selectExpr("block", "_reserve", *[f"{v} AS {k}" for k, v in values.items()],
                         f"{_live(reserves, '_reserve', 'block', False)} AS _live")
    good = f"_live AND {_all_set(values)}"
    per = per.selectExpr(
        "*", f"sum(CAST({good} AS INT)) OVER (PARTITION BY block) AS _n_good")
    complete = per.where(f"_live AND _n_good = {_live_count(reserves, 'block', False)}")
    symbol = sql_map("_reserve", {e.key: e.symbol for e in reserves})
    return conform(complete.selectExpr(
        "*", f"{sql_map('_reserve', {e.key: e.address for e in reserves})} AS underlyingAsset",
        f"concat('Aave Lending ', upper({symbol})) AS name", f"{symbol} AS symbol",
        f"{sql_map('_reserve', {e.key: e.decimals for e in reserves})} AS decimals"), "aave_raw")


# ---------------------------------------------------------------- Compound

# call_results method name to compound_raw column, in table order.
COMPOUND_METHODS = {
    "totalBorrow": "total_borrow", "totalSupply": "total_supply",
    "trackingIndexScale": "tracking_index_scale", "borrowKink": "borrow_kink",
    "getUtilization": "get_utilization", "baseIndexScale": "base_index_scale",
    "baseTrackingBorrowSpeed": "base_tracking_borrow_speed",
    "baseTrackingSupplySpeed": "base_tracking_supply_speed",
    "getSupplyRate": "get_supply_rate", "getBorrowRate": "get_borrow_rate", "getPrice": "get_price",
}


def compound_market_reads(tables, reg: Registry, blocks: DataFrame | None = None) -> DataFrame:
    """Per (block, comet market) with any attempt: the eleven decoded metrics, a
    ``_good`` flag that all are present, and ``_live`` (after the launch block)."""
    comets = reg.of("compound", "comet")
    c = _calls(tables, blocks).where(sql_in("_contract", [e.key for e in comets]))
    per = c.groupBy("block", "_contract").agg(
        *[E(_latest(f"method = {sql_literal(m)}")).alias(f"_{col}") for m, col in COMPOUND_METHODS.items()])
    values = {col: word_value(f"_{col}.v", 0) for col in COMPOUND_METHODS.values()}
    per = per.selectExpr("block", "_contract", *[f"{v} AS {k}" for k, v in values.items()],
                         f"{_live(comets, '_contract', 'block', True)} AS _live",
                         f"{sql_map('_contract', {e.key: e.address for e in comets})} AS market",
                         "block AS block_number")
    return per.withColumn("_good", E(_all_set(values.keys())))


def compound_snapshot(tables, reg: Registry | None = None) -> DataFrame:
    reg = reg or registry(tables)
    return conform(compound_market_reads(tables, reg).where("_live AND _good"), "compound_raw")


def compound_rate_requests(tables, reg: Registry | None = None) -> DataFrame:
    """Second-round rate requests from each market's latest utilization read."""
    reg = reg or registry(tables)
    comets = reg.of("compound", "comet")
    c = tables.call_results.withColumn("_contract", E("lower(contract)")).where(
        f"{sql_in('_contract', [e.key for e in comets])} AND method = 'getUtilization'")
    per = c.groupBy("block", "_contract").agg(E(_latest("true")).alias("_u"))
    per = per.selectExpr("block", "_contract", f"{word_value('_u.v', 0)} AS _uv").where("_uv IS NOT NULL")
    spell = sql_map("_contract", {e.key: e.address for e in comets})
    return per.selectExpr("block", f"{spell} AS contract",
                          "explode(array('getSupplyRate', 'getBorrowRate')) AS method",
                          "CAST(_uv AS STRING) AS args")


# ---------------------------------------------------------------- Dolomite

def dolomite_snapshot(tables, reg: Registry | None = None, blocks: DataFrame | None = None) -> DataFrame:
    """Dolomite raw rows for blocks where every market id's reads and the earnings rate succeeded."""
    reg = reg or registry(tables)
    margin = reg.one("dolomite", "margin").key
    ids = sorted({e.market_id for e in reg.of("dolomite", "market")})
    c = _calls(tables, blocks).where(f"_contract = {sql_literal(margin)}")
    aggs = [E(_latest("method = 'getEarningsRate'")).alias("_er")]
    for i in ids:
        for meth, tag in (("getMarketWithInfo", "info"), ("getMarketCachedIndex", "idx"),
                          ("getMarketTotalPar", "par")):
            aggs.append(E(_latest(f"method = '{meth}' AND args = '{i}'")).alias(f"_{tag}_{i}"))
    per = c.groupBy("block").agg(*aggs)
    fields = ["asset_address", "borrow_index", "supply_index", "last_update_index", "borrow_par",
              "supply_par", "borrow_rate_per_second", "get_earnings_rate"]
    markets = []
    for i in ids:
        markets.append(
            f"named_struct('asset_index', {i}, 'asset_address', {word_address(f'_info_{i}.v', 0)}, "
            f"'borrow_index', {word_value(f'_idx_{i}.v', 0)}, 'supply_index', {word_value(f'_idx_{i}.v', 1)}, "
            f"'last_update_index', TRY_CAST({word_value(f'_idx_{i}.v', 2)} AS BIGINT), 'borrow_par', {word_value(f'_par_{i}.v', 0)}, "
            f"'supply_par', {word_value(f'_par_{i}.v', 1)}, "
            f"'borrow_rate_per_second', {word_value(f'_info_{i}.v', 18)}, "
            f"'get_earnings_rate', {word_value('_er.v', 0)})")
    rows = per.selectExpr("block", f"array({', '.join(markets)}) AS _m").where(
        "forall(_m, r -> " + " AND ".join(f"r.{f} IS NOT NULL" for f in fields) + ")")
    rows = rows.selectExpr("block", "explode(_m) AS r").selectExpr("block", "r.*")
    return conform(rows, "dolomite_raw")


# ---------------------------------------------------------------- Silo

SILO_METHODS = {"borrowAPY": "borrow_apy", "depositAPY": "deposit_apy",
                "totalBorrowAmountWithInterest": "total_borrow_amount_with_interest",
                "totalDepositsWithInterest": "total_deposits_with_interest"}


def silo_reads(tables, reg: Registry, blocks: DataFrame | None = None) -> DataFrame:
    """Per (block, lower-cased silo): the four lens values and a ``_good`` flag."""
    lens = reg.one("silo", "lens")
    c = _calls(tables, blocks).where(f"_contract = {sql_literal(lens.key)}").selectExpr(
        "*", "split(args, ',') AS _parts")
    c = c.selectExpr("*", "lower(get(_parts, 0)) AS _silo", "lower(get(_parts, 1)) AS _asset").where(
        f"size(_parts) = 2 AND _asset = {sql_literal((lens.underlying or '').lower())}")
    per = c.groupBy("block", "_silo").agg(
        *[E(_latest(f"method = {sql_literal(m)}")).alias(f"_{col}") for m, col in SILO_METHODS.items()])
    values = {col: word_value(f"_{col}.v", 0) for col in SILO_METHODS.values()}
    per = per.selectExpr("block", "_silo", *[f"{v} AS {k}" for k, v in values.items()])
    return per.withColumn("_good", E(_all_set(values.keys())))


def silo_snapshot(tables, reg: Registry | None = None) -> DataFrame:
    reg = reg or registry(tables)
    per = silo_reads(tables, reg).where("_good").withColumn("silo_address", F.col("_silo"))
    return conform(per, "silo_raw")


# ---------------------------------------------------------------- Fluid

def fluid_ftoken_snapshot(tables, reg: Registry | None = None, blocks: DataFrame | None = None) -> DataFrame:
    """One lending-token row per record of each block's latest parseable token list."""
    c = _calls(tables, blocks).where("method = 'getFTokensEntireData'").withColumn(
        "_recs", E(json_records("result_json"))).where("_recs IS NOT NULL")
    per = c.groupBy("block").agg(E(_latest("true", "_recs")).alias("_l"))
    numeric = (7, 8, 11, 12)
    decimals = f"TRY_CAST({json_int('get(r, 5)')} AS INT)"
    ok = " AND ".join(["size(r) >= 13", f"{decimals} IS NOT NULL"] + [f"({json_int(f'get(r, {i})')}) IS NOT NULL" for i in numeric])
    rows = per.where(f"forall(_l.v, r -> {ok})").selectExpr("block", "explode(_l.v) AS r")
    return conform(rows.selectExpr(
        "get(r, 3) AS name", "get(r, 4) AS symbol", f"{decimals} AS decimals",
        "get(r, 6) AS underlying", f"{json_int('get(r, 7)')} AS totalAssets",
        f"{json_int('get(r, 8)')} AS totalSupply", f"{json_int('get(r, 11)')} AS rewardsRate",
        f"{json_int('get(r, 12)')} AS supplyRate", "block"), "fluid_ftoken_raw")


def fluid_vault_listings(tables, blocks: DataFrame | None = None) -> DataFrame:
    """Vault rows with their page and position, for blocks whose every landed page
    has a parseable successful attempt; a block with any bad value is dropped whole."""
    c = _calls(tables, blocks).where("method = 'getVaultsEntireData'").repartition("block").withColumn(
        "_recs", E(json_records("result_json")))
    per_page = c.groupBy("block", "args").agg(E(_latest("_recs IS NOT NULL", "_recs")).alias("_l"))
    per_page = per_page.withColumn("_all", E(_block_window_all("_l IS NOT NULL"))).where("_all")
    rows = per_page.selectExpr("block", "args AS _page_text", "posexplode(_l.v) AS (_pos, r)")
    out = rows.selectExpr(
        "get(r, 0) AS vault",
        f"{json_int('get_json_object(get(r, 6), ' + repr('$[1]') + ')')} AS total_borrowed",
        f"{json_int('get_json_object(get(r, 5), ' + repr('$[9]') + ')')} AS borrow_rate",
        "get_json_object(get(r, 3), '$[9][0]') AS debt_token",
        "get_json_object(get(r, 3), '$[8][0]') AS collateral_token",
        "block", "try_cast(_page_text AS BIGINT) AS _page", "_pos")
    good = ("vault IS NOT NULL AND total_borrowed IS NOT NULL AND borrow_rate IS NOT NULL "
            "AND debt_token IS NOT NULL AND collateral_token IS NOT NULL")
    return out.withColumn("_all", E(_block_window_all(good))).where("_all").drop("_all")


def fluid_vault_snapshot(tables, reg: Registry | None = None, blocks: DataFrame | None = None) -> DataFrame:
    """One vault row per record of each block's vault pages; a block with a page
    that has no parseable successful attempt is dropped whole."""
    return conform(fluid_vault_listings(tables, blocks), "fluid_vault_raw")


# Reference SQL (DuckDB dialect) for the queries above.  DuckDB reads a
# 128-bit hex word as UHUGEINT directly, an independent route to the same values.
_TEN38 = "CAST('100000000000000000000000000000000000000' AS UHUGEINT)"


def _duck_word(w: str) -> str:
    low = f"CAST('0x' || substr({w}, 33, 32) AS UHUGEINT)"
    return (f"CASE WHEN substr({w}, 1, 32) = '{'0' * 32}' AND {low} < {_TEN38} "
            f"THEN CAST({low} AS DECIMAL(38,0)) END")


DECODE_CALL_RESULTS_SQL = f"""
WITH c AS (SELECT * FROM call_results
           WHERE error IS NULL AND result_hex IS NOT NULL AND regexp_full_match(result_hex, '0[xX]([0-9a-fA-F]{{64}})+')),
w AS (SELECT c.*, unnest(range(0, (length(result_hex) - 2) // 64)) AS word_index FROM c),
v AS (SELECT *, substr(result_hex, 3 + 64 * word_index, 64) AS wt FROM w)
SELECT block, contract, method, args, fetched_at, CAST(word_index AS INT) AS word_index,
       {_duck_word('wt')} AS value, ({_duck_word('wt')}) IS NULL AS too_wide
FROM v
"""

FAILED_BLOCKS_SQL = """
WITH owner AS (SELECT k, first(protocol ORDER BY protocol = 'asset', protocol, kind) AS protocol
               FROM (SELECT lower(address) AS k, protocol, kind FROM market_registry) GROUP BY k),
calls AS (SELECT block, lower(contract) AS c, method, args FROM call_results
          GROUP BY ALL HAVING count(CASE WHEN error IS NULL THEN 1 END) = 0),
a AS (SELECT coalesce(o.protocol, 'unknown') AS protocol, r.block, lower(r.contract) AS c, r.method, r.args,
             r.error, r.fetched_at
      FROM call_results r JOIN calls k ON r.block = k.block AND lower(r.contract) = k.c
        AND r.method = k.method AND r.args = k.args
      LEFT JOIN owner o ON o.k = lower(r.contract))
SELECT protocol, block, count(DISTINCT (c, method, args)) AS failed_calls,
       first(error ORDER BY fetched_at DESC, error) AS last_error
FROM a GROUP BY protocol, block
"""

COMPOUND_RATE_REQUESTS_SQL = f"""
WITH m AS (SELECT address, lower(address) AS k FROM market_registry WHERE protocol = 'compound' AND kind = 'comet'),
u AS (SELECT r.block, m.address AS contract,
             first(r.result_hex ORDER BY r.fetched_at DESC, r.result_hex DESC) AS h
      FROM call_results r JOIN m ON lower(r.contract) = m.k
      WHERE r.method = 'getUtilization' AND r.error IS NULL GROUP BY 1, 2),
d AS (SELECT block, contract,
             CASE WHEN regexp_full_match(h, '0[xX]([0-9a-fA-F]{{64}})+') THEN {_duck_word('substr(h, 3, 64)')} END AS uv
      FROM u)
SELECT block, contract, unnest(['getSupplyRate', 'getBorrowRate']) AS method, CAST(uv AS VARCHAR) AS args
FROM d WHERE uv IS NOT NULL
"""


def _duck_word_of(h: str, i: int) -> str:
    """Word ``i`` of a fixed-layout result in DuckDB; NULL if too wide, malformed or absent."""
    ok = f"regexp_full_match({h}, '0[xX]([0-9a-fA-F]{{64}})+') AND (length({h}) - 2) // 64 > {i}"
    return f"CASE WHEN {ok} THEN {_duck_word(f'substr({h}, {3 + 64 * i}, 64)')} END"


_LATEST = "first(result_hex ORDER BY fetched_at DESC, result_hex DESC)"

COMPOUND_SNAPSHOT_SQL = f"""
WITH m AS (SELECT address, lower(address) AS k, start_block FROM market_registry
           WHERE protocol = 'compound' AND kind = 'comet'),
l AS (SELECT r.block, m.address AS market, m.start_block, r.method, {_LATEST} AS h
      FROM call_results r JOIN m ON lower(r.contract) = m.k WHERE r.error IS NULL GROUP BY ALL),
w AS (SELECT *, {_duck_word_of('h', 0)} AS v FROM l),
p AS (SELECT block, market, start_block,
             {', '.join(f"max(CASE WHEN method = '{m}' THEN v END) AS {c}" for m, c in COMPOUND_METHODS.items())}
      FROM w GROUP BY ALL)
SELECT market, total_borrow, total_supply, tracking_index_scale, borrow_kink, get_utilization, base_index_scale,
       base_tracking_borrow_speed, base_tracking_supply_speed, get_supply_rate, get_borrow_rate, get_price,
       block AS block_number
FROM p WHERE block > start_block AND {' AND '.join(f'{c} IS NOT NULL' for c in COMPOUND_METHODS.values())}
"""

SILO_SNAPSHOT_SQL = f"""
WITH lens AS (SELECT lower(address) AS k, lower(underlying) AS u FROM market_registry
              WHERE protocol = 'silo' AND kind = 'lens'),
c AS (SELECT r.*, lower(split_part(r.args, ',', 1)) AS silo, lower(split_part(r.args, ',', 2)) AS asset,
             len(string_split(r.args, ',')) AS parts
      FROM call_results r JOIN lens ON lower(r.contract) = lens.k),
l AS (SELECT c.block, c.silo, c.method, {_LATEST} AS h FROM c JOIN lens ON c.asset = lens.u
      WHERE c.parts = 2 AND c.error IS NULL GROUP BY ALL),
w AS (SELECT *, {_duck_word_of('h', 0)} AS v FROM l),
p AS (SELECT block, silo, {', '.join(f"max(CASE WHEN method = '{m}' THEN v END) AS {c}" for m, c in SILO_METHODS.items())}
      FROM w GROUP BY ALL)
SELECT silo AS silo_address, borrow_apy, deposit_apy, total_borrow_amount_with_interest,
       total_deposits_with_interest, block
FROM p WHERE {' AND '.join(f'{c} IS NOT NULL' for c in SILO_METHODS.values())}
"""

DOLOMITE_SNAPSHOT_SQL = f"""
WITH mg AS (SELECT lower(address) AS k FROM market_registry WHERE protocol = 'dolomite' AND kind = 'margin'),
ids AS (SELECT DISTINCT market_id AS id FROM market_registry WHERE protocol = 'dolomite' AND kind = 'market'),
c AS (SELECT r.* FROM call_results r JOIN mg ON lower(r.contract) = mg.k),
blocks AS (SELECT DISTINCT block FROM c),
l AS (SELECT block, method, args, {_LATEST} AS h FROM c WHERE error IS NULL GROUP BY ALL),
er AS (SELECT block, {_LATEST} AS h FROM c WHERE error IS NULL AND method = 'getEarningsRate' GROUP BY 1),
r AS (SELECT b.block, ids.id AS asset_index,
             CASE WHEN regexp_full_match(info.h, '0[xX]([0-9a-fA-F]{{64}})+')
                  THEN '0x' || lower(substr(info.h, 27, 40)) END AS asset_address,
             {_duck_word_of('idx.h', 0)} AS borrow_index, {_duck_word_of('idx.h', 1)} AS supply_index,
             CAST({_duck_word_of('idx.h', 2)} AS BIGINT) AS last_update_index,
             {_duck_word_of('par.h', 0)} AS borrow_par, {_duck_word_of('par.h', 1)} AS supply_par,
             {_duck_word_of('info.h', 18)} AS borrow_rate_per_second, {_duck_word_of('er.h', 0)} AS get_earnings_rate
      FROM blocks b CROSS JOIN ids
      LEFT JOIN l info ON info.block = b.block AND info.method = 'getMarketWithInfo' AND info.args = CAST(ids.id AS VARCHAR)
      LEFT JOIN l idx ON idx.block = b.block AND idx.method = 'getMarketCachedIndex' AND idx.args = CAST(ids.id AS VARCHAR)
      LEFT JOIN l par ON par.block = b.block AND par.method = 'getMarketTotalPar' AND par.args = CAST(ids.id AS VARCHAR)
      LEFT JOIN er ON er.block = b.block),
g AS (SELECT *, bool_and(asset_address IS NOT NULL AND borrow_index IS NOT NULL AND supply_index IS NOT NULL
                         AND last_update_index IS NOT NULL AND borrow_par IS NOT NULL AND supply_par IS NOT NULL
                         AND borrow_rate_per_second IS NOT NULL AND get_earnings_rate IS NOT NULL)
                OVER (PARTITION BY block) AS complete FROM r)
SELECT asset_index, asset_address, block, borrow_index, supply_index, last_update_index, borrow_par, supply_par,
       borrow_rate_per_second, get_earnings_rate
FROM g WHERE complete
"""

AAVE_SNAPSHOT_SQL = f"""
WITH res AS (SELECT DISTINCT lower(address) AS k, address, symbol, decimals, start_block FROM market_registry
             WHERE protocol = 'aave' AND kind = 'reserve'),
tok AS (SELECT lower(address) AS k, lower(underlying) AS r, kind FROM market_registry
        WHERE protocol = 'aave' AND kind IN ('deposit_token', 'debt_token') AND underlying IS NOT NULL),
pool AS (SELECT lower(address) AS k FROM market_registry WHERE protocol = 'aave' AND kind = 'pool'),
c AS (SELECT r.*, CASE WHEN lower(r.contract) IN (SELECT k FROM pool) AND r.method = 'getReserveData' THEN 'rd'
                       WHEN t.kind = 'deposit_token' AND r.method = 'totalSupply' THEN 'ts'
                       WHEN t.kind = 'debt_token' AND r.method = 'totalSupply' THEN 'td' END AS field,
             CASE WHEN lower(r.contract) IN (SELECT k FROM pool) AND r.method = 'getReserveData' THEN lower(r.args)
                  ELSE t.r END AS reserve
      FROM call_results r LEFT JOIN tok t ON lower(r.contract) = t.k
      WHERE lower(r.contract) IN (SELECT k FROM pool) OR t.k IS NOT NULL),
blocks AS (SELECT DISTINCT block FROM c),
l AS (SELECT block, reserve, field, {_LATEST} AS h FROM c WHERE error IS NULL AND field IS NOT NULL GROUP BY ALL),
r AS (SELECT b.block, res.*, {_duck_word_of('rd.h', 1)} AS liquidityIndex, {_duck_word_of('rd.h', 2)} AS liquidityRate,
             {_duck_word_of('rd.h', 3)} AS variableBorrowIndex, {_duck_word_of('rd.h', 4)} AS variableBorrowRate,
             {_duck_word_of('ts.h', 0)} AS totalSupply, {_duck_word_of('td.h', 0)} AS totalVariableDebt
      FROM blocks b JOIN res ON b.block >= res.start_block
      LEFT JOIN l rd ON rd.block = b.block AND rd.reserve = res.k AND rd.field = 'rd'
      LEFT JOIN l ts ON ts.block = b.block AND ts.reserve = res.k AND ts.field = 'ts'
      LEFT JOIN l td ON td.block = b.block AND td.reserve = res.k AND td.field = 'td'),
g AS (SELECT *, bool_and(liquidityIndex IS NOT NULL AND liquidityRate IS NOT NULL AND variableBorrowIndex IS NOT NULL
                         AND variableBorrowRate IS NOT NULL AND totalSupply IS NOT NULL
                         AND totalVariableDebt IS NOT NULL) OVER (PARTITION BY block) AS complete FROM r)
SELECT address AS underlyingAsset, 'Aave Lending ' || upper(symbol) AS name, symbol, decimals, liquidityIndex,
       variableBorrowIndex, liquidityRate, variableBorrowRate, totalSupply, totalVariableDebt, block
FROM g WHERE complete
"""

_JSON_RECORDS = ("json_valid(result_json) AND json_type(CAST(result_json AS JSON)) = 'ARRAY' AND "
                 "list_bool_and(list_transform(CAST(json_extract(result_json, '$[*]') AS JSON[]), "
                 "lambda x: json_type(x) = 'ARRAY'))")


def _duck_int(text: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({text}), '[0-9]{{1,38}}') THEN CAST(trim({text}) AS DECIMAL(38,0)) END"


FLUID_FTOKEN_SNAPSHOT_SQL = f"""
WITH c AS (SELECT * FROM call_results WHERE method = 'getFTokensEntireData' AND error IS NULL
           AND result_json IS NOT NULL AND {_JSON_RECORDS}),
l AS (SELECT block, first(result_json ORDER BY fetched_at DESC, result_json DESC) AS j FROM c GROUP BY 1),
r AS (SELECT block, unnest(CAST(json_extract(j, '$[*]') AS JSON[])) AS rec FROM l),
v AS (SELECT block, json_array_length(rec) AS n, json_extract_string(rec, '$[3]') AS name,
             json_extract_string(rec, '$[4]') AS symbol, {_duck_int("json_extract_string(rec, '$[5]')")} AS decimals,
             json_extract_string(rec, '$[6]') AS underlying,
             {_duck_int("json_extract_string(rec, '$[7]')")} AS totalAssets,
             {_duck_int("json_extract_string(rec, '$[8]')")} AS totalSupply,
             {_duck_int("json_extract_string(rec, '$[11]')")} AS rewardsRate,
             {_duck_int("json_extract_string(rec, '$[12]')")} AS supplyRate FROM r),
g AS (SELECT *, bool_and(n >= 13 AND decimals IS NOT NULL AND totalAssets IS NOT NULL AND totalSupply IS NOT NULL
                         AND rewardsRate IS NOT NULL AND supplyRate IS NOT NULL) OVER (PARTITION BY block) AS ok FROM v)
SELECT name, symbol, CAST(decimals AS INT) AS decimals, underlying, totalAssets, totalSupply, rewardsRate,
       supplyRate, block
FROM g WHERE ok
"""

FLUID_VAULT_SNAPSHOT_SQL = f"""
WITH c AS (SELECT * FROM call_results WHERE method = 'getVaultsEntireData'),
pages AS (SELECT block, args, first(CASE WHEN error IS NULL AND result_json IS NOT NULL AND {_JSON_RECORDS}
                                         THEN result_json END
                                    ORDER BY (error IS NULL AND result_json IS NOT NULL AND {_JSON_RECORDS}) DESC,
                                             fetched_at DESC, result_json DESC) AS j
          FROM c GROUP BY 1, 2),
b AS (SELECT block FROM pages GROUP BY 1 HAVING count(*) = count(j)),
r AS (SELECT p.block, unnest(CAST(json_extract(p.j, '$[*]') AS JSON[])) AS rec FROM pages p JOIN b USING (block)),
v AS (SELECT json_extract_string(rec, '$[0]') AS vault,
             {_duck_int("json_extract_string(rec, '$[6][1]')")} AS total_borrowed,
             {_duck_int("json_extract_string(rec, '$[5][9]')")} AS borrow_rate,
             json_extract_string(rec, '$[3][9][0]') AS debt_token,
             json_extract_string(rec, '$[3][8][0]') AS collateral_token, block FROM r),
g AS (SELECT *, bool_and(vault IS NOT NULL AND total_borrowed IS NOT NULL AND borrow_rate IS NOT NULL
                         AND debt_token IS NOT NULL AND collateral_token IS NOT NULL)
                OVER (PARTITION BY block) AS ok FROM v)
SELECT vault, total_borrowed, borrow_rate, debt_token, collateral_token, block FROM g WHERE ok
"""


def _duck_wide(used) -> str:
    return " OR ".join(f"({_duck_word_of('result_hex', i)}) IS NULL" for i in used)


QUARANTINE_BAD_RESULTS_SQL = f"""
WITH n AS (SELECT *, CASE method {' '.join(f"WHEN '{m}' THEN {c}" for m, (c, _) in LAYOUT_WORDS.items())}
                     ELSE {DEFAULT_LAYOUT[0]} END AS need,
                  CASE method {' '.join(f"WHEN '{m}' THEN {_duck_wide(u)}" for m, (_, u) in LAYOUT_WORDS.items())}
                     ELSE {_duck_wide(DEFAULT_LAYOUT[1])} END AS wide
           FROM call_results WHERE error IS NULL),
r AS (SELECT *, CASE WHEN result_hex IS NULL AND result_json IS NULL THEN 'empty'
                     WHEN result_hex IS NOT NULL AND NOT regexp_full_match(result_hex, '0[xX]([0-9a-fA-F]{{64}})+')
                       THEN 'bad_hex'
                     WHEN result_hex IS NOT NULL AND (length(result_hex) - 2) // 64 < need THEN 'word_count'
                     WHEN result_hex IS NOT NULL AND wide THEN 'too_wide'
                     WHEN result_json IS NOT NULL AND NOT coalesce(json_valid(result_json)
                          AND json_type(CAST(result_json AS JSON)) = 'ARRAY', false) THEN 'bad_json' END AS reason
      FROM n)
SELECT block, contract, method, args, fetched_at, reason FROM r WHERE reason IS NOT NULL
"""
