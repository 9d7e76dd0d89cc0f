"""DataFrame-to-DataFrame operators: conform, dedup, star schema, profiling and quality checks."""
