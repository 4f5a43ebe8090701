"""Parsers that convert provider responses into canonical records for downstream layers."""
