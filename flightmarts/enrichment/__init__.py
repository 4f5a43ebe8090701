"""Position report enrichment: aircraft identity, emissions and routes."""
