"""Query-level plans: named views for ad hoc SQL and presentation order."""
