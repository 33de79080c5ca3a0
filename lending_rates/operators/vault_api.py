"""The hourly vault API feed: flatten, stamp, track its fields, reconcile with the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lending_rates.functions.words import json_array, json_int
from lending_rates.operators.snapshots import fluid_vault_listings
from lending_rates.sources.sinks import stage

# Shape of one vault object; nested objects are flattened to '_'-joined names.
VAULT_OBJECT = (
    "struct<id:bigint,address:string,type:string,"
    "supplyToken:struct<token0:struct<address:string,decimals:bigint>>,"
    "borrowToken:struct<token0:struct<address:string,decimals:bigint>>,"
    "totalBorrow:string,borrowRate:struct<vault:struct<rate:bigint>>,"
    "limits:struct<withdrawable:string,borrowable:string>,"
    "rewards:struct<rate:bigint,token:string>>"
)
API_COLUMNS = [
    ("id", "id"), ("address", "address"), ("type", "type"),
    ("supplyToken_token0_address", "supplyToken.token0.address"),
    ("supplyToken_token0_decimals", "supplyToken.token0.decimals"),
    ("borrowToken_token0_address", "borrowToken.token0.address"),
    ("borrowToken_token0_decimals", "borrowToken.token0.decimals"),
    ("totalBorrow", "totalBorrow"), ("borrowRate_vault_rate", "borrowRate.vault.rate"),
    ("limits_withdrawable", "limits.withdrawable"), ("limits_borrowable", "limits.borrowable"),
    ("rewards_rate", "rewards.rate"), ("rewards_token", "rewards.token"),
]


def usable(responses: DataFrame) -> F.Column:
    return F.expr(f"status = 200 AND {json_array('body')} IS NOT NULL")


def _objects(responses: DataFrame, shape: str) -> DataFrame:
    """``(fetched_at, page, o)``: every object of the usable responses' arrays, parsed one by one.

    Elements that are not objects are left out and cost no other element.
    """
    elements = responses.where("status = 200").selectExpr("fetched_at", "page", f"explode({json_array('body')}) AS text")
    return elements.where("startswith(ltrim(text), '{')").selectExpr(
        "fetched_at", "page", f"from_json(text, '{shape}') AS o")


def rejected_responses(tables) -> DataFrame:
    """Failed or unparsable responses, set aside with a reason."""
    r = tables.vault_api_responses
    return r.filter(~F.coalesce(usable(r), F.lit(False))).withColumn(
        "reason", F.when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("not_an_array")))


def fluid_api_rows(tables) -> DataFrame:
    """One stamped row per vault object of every usable response."""
    return _objects(tables.vault_api_responses, VAULT_OBJECT).select(
        *[F.col(f"o.{path}").alias(name) for name, path in API_COLUMNS],
        F.col("page"), F.unix_seconds("fetched_at").alias("ingest_timestamp"),
        F.col("fetched_at"))


def fluid_api_ingest(tables) -> DataFrame:
    """Rows to append to the API table: responses not already stamped in it."""
    rows = fluid_api_rows(tables).drop("fetched_at")
    if tables.has("fluid_api_raw"):
        done = tables.read("fluid_api_raw").select("ingest_timestamp", "page").distinct()
        rows = rows.join(done, ["ingest_timestamp", "page"], "left_anti")
    return rows.select(*[n for n, _ in API_COLUMNS], "page", "ingest_timestamp")


def _leaves(values: DataFrame, levels: int) -> DataFrame:
    """``(fetched_at, field, value)``: the parts of every object in ``values``, down to ``levels`` levels.

    A part that is no object stays as it is.  Names are joined by '_'.
    """
    rows = values.selectExpr("fetched_at", "CAST(NULL AS STRING) AS field", "value")
    for level in range(levels):
        parts = values.sparkSession.tvf.variant_explode_outer(F.col("value").outer()).toDF("pos", "key", "part")
        # Only objects have keys.  An array gives a row per element, of which one is kept.
        rows = rows.lateralJoin(parts).where("key IS NOT NULL" if not level else "key IS NOT NULL OR coalesce(pos, 0) = 0")
        rows = rows.selectExpr("fetched_at", "if(key IS NULL, field, concat_ws('_', field, key)) AS field",
                               "if(key IS NULL, value, part) AS value")
    return rows


def fluid_api_schema_drift(tables, levels: int = 4) -> DataFrame:
    """Every leaf field of the vault objects: first and last seen, presence and nulls.

    Values keep their JSON types, so text that looks like an object stays text.  Objects are
    taken apart ``levels`` levels deep at first, and twice as deep while any is left.
    """
    elements = tables.vault_api_responses.where("status = 200").selectExpr(
        "fetched_at", f"explode({json_array('body')}) AS text")
    values = elements.selectExpr("fetched_at", "try_parse_json(text) AS value")
    while True:
        leaves = _leaves(values, levels).selectExpr("*", "schema_of_variant(value) AS shape").where("shape <> 'OBJECT<>'")
        fields = stage(leaves.groupBy("field").agg(
            F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
            F.count(F.lit(1)).alias("objects"), F.count_if(F.expr("is_variant_null(value)")).alias("null_objects"),
            F.bool_or(F.expr("startswith(shape, 'OBJECT')")).alias("deeper")), "api_fields")
        if fields.where("deeper").isEmpty():
            return fields.drop("deeper")
        levels *= 2


def fluid_api_reconcile(tables) -> DataFrame:
    """API-reported vault rate and debt against the chain snapshot of the same hour."""
    api = fluid_api_rows(tables).withColumns({
        "hour": F.date_trunc("hour", "fetched_at"), "vault": F.lower("address")})
    w = Window.partitionBy("hour", "vault", "page").orderBy(F.col("fetched_at").desc())
    api = api.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    cal = tables.hourly_blocks.select("hour", F.col("first_block").alias("block"))
    api = api.join(cal, "hour")
    chain = fluid_vault_listings(tables).withColumn("vault", F.lower("vault"))
    wc = Window.partitionBy("block", "vault").orderBy("_page", "_pos")
    chain = chain.withColumn("_rn", F.row_number().over(wc)).filter(F.col("_rn") == 1)
    j = api.join(chain.select("block", "vault", "total_borrowed", "borrow_rate"), ["block", "vault"])
    api_rate = F.col("borrowRate_vault_rate")
    return j.select(
        "hour", "vault", "page", api_rate.alias("api_rate"),
        F.col("borrow_rate").alias("chain_rate"),
        (api_rate.cast("decimal(38,0)") - F.col("borrow_rate")).cast("decimal(38,0)").alias("rate_diff"),
        F.expr(json_int("totalBorrow")).alias("api_debt"),
        F.col("total_borrowed").alias("chain_debt"))


# Reference SQL (DuckDB dialect): the rows the API ingest appends to an empty table.
FLUID_API_INGEST_SQL = """
WITH ok AS (SELECT * FROM vault_api_responses WHERE status = 200 AND json_valid(body)
            AND json_type(CAST(body AS JSON)) = 'ARRAY'),
o AS (SELECT fetched_at, page, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS o FROM ok)
SELECT TRY_CAST(json_extract_string(o, '$.id') AS BIGINT) AS id, json_extract_string(o, '$.address') AS address,
       json_extract_string(o, '$.type') AS type,
       json_extract_string(o, '$.supplyToken.token0.address') AS supplyToken_token0_address,
       TRY_CAST(json_extract_string(o, '$.supplyToken.token0.decimals') AS BIGINT) AS supplyToken_token0_decimals,
       json_extract_string(o, '$.borrowToken.token0.address') AS borrowToken_token0_address,
       TRY_CAST(json_extract_string(o, '$.borrowToken.token0.decimals') AS BIGINT) AS borrowToken_token0_decimals,
       json_extract_string(o, '$.totalBorrow') AS totalBorrow,
       TRY_CAST(json_extract_string(o, '$.borrowRate.vault.rate') AS BIGINT) AS borrowRate_vault_rate,
       json_extract_string(o, '$.limits.withdrawable') AS limits_withdrawable,
       json_extract_string(o, '$.limits.borrowable') AS limits_borrowable,
       TRY_CAST(json_extract_string(o, '$.rewards.rate') AS BIGINT) AS rewards_rate,
       json_extract_string(o, '$.rewards.token') AS rewards_token,
       page, CAST(epoch(fetched_at) AS BIGINT) AS ingest_timestamp
FROM o
"""

FLUID_API_RECONCILE_SQL = f"""
WITH api AS ({FLUID_API_INGEST_SQL.replace("page, CAST(epoch(fetched_at) AS BIGINT) AS ingest_timestamp",
                                           "page, fetched_at")}),
a AS (SELECT DISTINCT ON (hour, vault, page) date_trunc('hour', fetched_at) AS hour, lower(address) AS vault, page,
             borrowRate_vault_rate AS api_rate, totalBorrow
      FROM api ORDER BY hour, vault, page, fetched_at DESC),
pages AS (SELECT block, args,
                 first(CASE WHEN error IS NULL AND result_json IS NOT NULL AND json_valid(result_json)
                                 AND json_type(CAST(result_json AS JSON)) = 'ARRAY' THEN result_json END
                       ORDER BY (error IS NULL AND result_json IS NOT NULL AND json_valid(result_json)
                                 AND json_type(CAST(result_json AS JSON)) = 'ARRAY') DESC,
                                fetched_at DESC, result_json DESC) AS j
          FROM call_results WHERE method = 'getVaultsEntireData' GROUP BY 1, 2),
b AS (SELECT block FROM pages GROUP BY 1 HAVING count(*) = count(j)),
r AS (SELECT p.block, TRY_CAST(p.args AS BIGINT) AS pg, unnest(range(CAST(json_array_length(p.j) AS BIGINT))) AS pos, p.j
      FROM pages p JOIN b USING (block)),
v AS (SELECT block, pg, pos, json_extract(j, '$[' || pos || ']') AS rec FROM r),
l AS (SELECT block, pg, pos, lower(json_extract_string(rec, '$[0]')) AS vault,
             CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$[6][1]')), '[0-9]{{1,38}}')
                  THEN CAST(trim(json_extract_string(rec, '$[6][1]')) AS DECIMAL(38,0)) END AS total_borrowed,
             CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$[5][9]')), '[0-9]{{1,38}}')
                  THEN CAST(trim(json_extract_string(rec, '$[5][9]')) AS DECIMAL(38,0)) END AS borrow_rate,
             json_extract_string(rec, '$[3][9][0]') AS debt_token,
             json_extract_string(rec, '$[3][8][0]') AS collateral_token FROM v),
ok AS (SELECT * FROM (SELECT *, bool_and(vault IS NOT NULL AND total_borrowed IS NOT NULL AND borrow_rate IS NOT NULL
                                         AND debt_token IS NOT NULL AND collateral_token IS NOT NULL)
                                OVER (PARTITION BY block) AS good FROM l) WHERE good),
chain AS (SELECT DISTINCT ON (block, vault) block, vault, total_borrowed, borrow_rate FROM ok
          ORDER BY block, vault, pg, pos)
SELECT a.hour, a.vault, a.page, a.api_rate, c.borrow_rate AS chain_rate,
       CAST(CAST(a.api_rate AS DECIMAL(38,0)) - c.borrow_rate AS DECIMAL(38,0)) AS rate_diff,
       CASE WHEN regexp_full_match(trim(a.totalBorrow), '[0-9]{{1,38}}') THEN CAST(trim(a.totalBorrow) AS DECIMAL(38,0)) END
         AS api_debt,
       c.total_borrowed AS chain_debt
FROM a JOIN hourly_blocks h ON h.hour = a.hour JOIN chain c ON c.block = h.first_block AND c.vault = a.vault
"""
