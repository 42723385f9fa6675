"""Column expressions for dates, captions, fingerprints, coordinates and aggregates."""
