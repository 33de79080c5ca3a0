"""Hourly stablecoin lending-market analytics on Spark.

The package turns hourly snapshots of five on-chain lending protocols into one
canonical table of balances and interest rates, derives supply and borrow rate
indexes from it, and runs the jobs that keep the hourly calendar and the raw
snapshot tables complete.  Every job is a DataFrame plan: the work is done by
Spark, not on the driver.
"""

from lending_rates.session import prepare_session
from lending_rates.sources.tables import Tables

__all__ = ["Tables", "prepare_session"]
