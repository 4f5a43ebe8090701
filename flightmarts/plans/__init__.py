"""End-to-end pipeline jobs and the lazy plans that connect the data layers."""
