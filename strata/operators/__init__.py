"""Generic DataFrame operators: projections, deduplication, aggregates, quality checks, history."""
