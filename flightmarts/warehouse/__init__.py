"""The star schema: dimension and fact tables with fixed schemas."""
