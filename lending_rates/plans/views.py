"""The protocol summaries and their union as named views for ad hoc SQL.

Views are temporary views of the session, replaced on every call, so a
reader of ``all_markets`` always sees the current definition.  A filter on
the literal ``protocol`` column of the union removes the other four
branches from the plan.
"""

from __future__ import annotations


from lending_rates.operators import protocols
from lending_rates.sources.registry import registry

VIEW_NAMES = [f"{p}_summary" for p in protocols.SUMMARIES] + ["all_markets"]


def publish_views(tables, prefix: str = "") -> list[str]:
    reg = registry(tables)
    for name, fn in protocols.SUMMARIES.items():
        fn(tables, reg).createOrReplaceTempView(f"{prefix}{name}_summary")
    protocols.all_markets(tables, reg).createOrReplaceTempView(f"{prefix}all_markets")
    return [f"{prefix}{v}" for v in VIEW_NAMES]
