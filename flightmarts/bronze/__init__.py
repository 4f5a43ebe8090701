"""Bronze layer: raw, unvalidated records ingested once into immutable files."""
