"""Generic DataFrame operators: dedup, series windows, aggregation, matching,
reshaping, state and quality checks. They take column names; jobs bind them to
the domain."""
