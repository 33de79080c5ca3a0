"""DataFrame operators: each takes a :class:`~lending_rates.Tables` and returns a plan."""
