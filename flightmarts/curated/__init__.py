"""Lightweight alternative pipeline that curates raw exports into date-partitioned tables."""
