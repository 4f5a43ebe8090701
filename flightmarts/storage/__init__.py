"""Idempotent writes for tables, append-only logs and file exports."""
