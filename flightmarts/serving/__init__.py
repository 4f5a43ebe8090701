"""Serving layer for warehouse consumers: serving tables, static exports and SQL access."""
