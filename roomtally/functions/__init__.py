"""Column expressions for timestamps, strings, delimited fields, fingerprints and statistics."""
