"""Gold layer: aggregated tables for dashboards and analysts."""
