"""Column expressions: calendar parts, casts, lookups, hashing and statistics."""
