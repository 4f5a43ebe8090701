"""Data quality checks: constraints, batch quality gates, freshness and pass rates."""
