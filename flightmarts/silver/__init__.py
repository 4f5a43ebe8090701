"""Silver layer: one clean, valid, current row per natural key. Invalid rows are quarantined."""
