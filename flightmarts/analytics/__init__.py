"""Analytical queries over the warehouse and marts whose results are not persisted as marts."""
