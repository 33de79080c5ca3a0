"""Typed access to the tables of one data folder.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``).
Reading goes through :class:`Tables`, which applies the declared column types
(timestamps without a zone become session-zone timestamps) and keeps only the
declared columns, so that Catalyst prunes the scan to the columns a job uses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

U = "decimal(38,0)"

# Declared schema of every table the jobs read or write, in column order.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "market_registry": [
        ("protocol", "string"), ("kind", "string"), ("address", "string"),
        ("symbol", "string"), ("underlying", "string"), ("decimals", "int"),
        ("market_id", "int"), ("start_block", "bigint"),
    ],
    "chain_blocks": [("block", "bigint"), ("ts", "timestamp")],
    "hourly_blocks": [("timestamp", "bigint"), ("hour", "timestamp"), ("first_block", "bigint")],
    "aave_raw": [
        ("underlyingAsset", "string"), ("name", "string"), ("symbol", "string"),
        ("decimals", "int"), ("liquidityIndex", U), ("variableBorrowIndex", U),
        ("liquidityRate", U), ("variableBorrowRate", U), ("totalSupply", U),
        ("totalVariableDebt", U), ("block", "bigint"),
    ],
    "compound_raw": [
        ("market", "string"), ("total_borrow", U), ("total_supply", U),
        ("tracking_index_scale", U), ("borrow_kink", U), ("get_utilization", U),
        ("base_index_scale", U), ("base_tracking_borrow_speed", U),
        ("base_tracking_supply_speed", U), ("get_supply_rate", U),
        ("get_borrow_rate", U), ("get_price", U), ("block_number", "bigint"),
    ],
    "dolomite_raw": [
        ("asset_index", "int"), ("asset_address", "string"), ("block", "bigint"),
        ("borrow_index", U), ("supply_index", U), ("last_update_index", "bigint"),
        ("borrow_par", U), ("supply_par", U), ("borrow_rate_per_second", U),
        ("get_earnings_rate", U),
    ],
    "fluid_ftoken_raw": [
        ("name", "string"), ("symbol", "string"), ("decimals", "int"),
        ("underlying", "string"), ("totalAssets", U), ("totalSupply", U),
        ("rewardsRate", U), ("supplyRate", U), ("block", "bigint"),
    ],
    "fluid_vault_raw": [
        ("vault", "string"), ("total_borrowed", U), ("borrow_rate", U),
        ("debt_token", "string"), ("collateral_token", "string"), ("block", "bigint"),
    ],
    "silo_markets": [
        ("silo_address", "string"), ("silo_name", "string"),
        ("asset_symbol", "string"), ("block_live", "bigint"),
    ],
    "silo_raw": [
        ("silo_address", "string"), ("borrow_apy", U), ("deposit_apy", U),
        ("total_borrow_amount_with_interest", U), ("total_deposits_with_interest", U),
        ("block", "bigint"),
    ],
    "call_results": [
        ("block", "bigint"), ("contract", "string"), ("method", "string"),
        ("args", "string"), ("result_hex", "string"), ("result_json", "string"),
        ("error", "string"), ("fetched_at", "timestamp"),
    ],
    "fluid_api_raw": [
        ("id", "bigint"), ("address", "string"), ("type", "string"),
        ("supplyToken_token0_address", "string"), ("supplyToken_token0_decimals", "bigint"),
        ("borrowToken_token0_address", "string"), ("borrowToken_token0_decimals", "bigint"),
        ("totalBorrow", "string"), ("borrowRate_vault_rate", "bigint"),
        ("limits_withdrawable", "string"), ("limits_borrowable", "string"),
        ("rewards_rate", "bigint"), ("rewards_token", "string"), ("page", "int"),
        ("ingest_timestamp", "bigint"),
    ],
    "vault_api_responses": [
        ("fetched_at", "timestamp"), ("page", "int"), ("status", "int"), ("body", "string"),
    ],
}

SCHEMAS["audit_reads"] = SCHEMAS["call_results"]

RAW_TABLES = (
    "aave_raw", "compound_raw", "dolomite_raw",
    "fluid_ftoken_raw", "fluid_vault_raw", "silo_raw",
)

# The block column of each raw snapshot table.
BLOCK_COLUMN = {
    "aave_raw": "block", "compound_raw": "block_number", "dolomite_raw": "block",
    "fluid_ftoken_raw": "block", "fluid_vault_raw": "block", "silo_raw": "block",
}


# Roots that start so name a schema of the session's catalog instead of a data folder.
CATALOG_ROOT = "catalog:"


def table_path(root: str, name: str) -> str:
    """The folder of a table; for a table of a catalog schema, its location at this moment."""
    if not root.startswith(CATALOG_ROOT):
        return f"{root.rstrip('/')}/{name}.parquet"
    schema = root.removeprefix(CATALOG_ROOT)
    described = SparkSession.active().sql(f"DESCRIBE TABLE EXTENDED `{schema}`.`{name}`")
    return described.where("col_name = 'Location'").first()["data_type"]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def spark_schema(name: str) -> str:
    """DDL string of a declared schema, for streaming readers."""
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


# Parsed registries by file version; one entry is kept.
_REGISTRY_CACHE: dict = {}


class Tables:
    """The tables of one data folder, read lazily with their declared types.

    Each table is read once per instance (with its declared schema, so no
    footer inference) and the same DataFrame is reused, which lets Spark
    reuse one scan or broadcast wherever a job needs the table twice.
    ``overrides`` replaces named tables by given DataFrames; jobs use it to
    run over a micro-batch or over a table staged by an earlier step.
    """

    def __init__(self, spark: SparkSession, root: str,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._overrides = dict(overrides or {})
        self._read: dict[str, DataFrame] = {}
        self._registry = None

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._read:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(spark_schema(name))
            self._read[name] = reader.parquet(self.path(name))
        return self._read[name]

    @property
    def registry(self):
        """The market registry as a literal dimension, read once.

        The parsed registry is also kept per file version (path, modification
        time and length), so jobs over the same folder skip re-reading it
        while a changed file is always read again.
        """
        if self._registry is None:
            from lending_rates.sources.registry import Registry
            if "market_registry" in self._overrides:
                self._registry = Registry.from_frame(self.read("market_registry"))
            else:
                version = self._version("market_registry")
                if version is None or version not in _REGISTRY_CACHE:
                    reg = Registry.from_frame(self.read("market_registry"))
                    if version is not None:
                        _REGISTRY_CACHE.clear()
                        _REGISTRY_CACHE[version] = reg
                    self._registry = reg
                else:
                    self._registry = _REGISTRY_CACHE[version]
        return self._registry

    def _version(self, name: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return None
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        return (self.path(name), status.getModificationTime(), summary.getLength(), summary.getFileCount())

    def has(self, name: str) -> bool:
        """True when the table is overridden or its folder exists."""
        if name in self._overrides:
            return True
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._overrides)
        merged.update(frames)
        out = Tables(self.spark, self.root, merged)
        out._read = {k: v for k, v in self._read.items() if k not in frames}
        out._registry = self._registry if "market_registry" not in frames else None
        return out
