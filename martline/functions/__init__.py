"""Column expressions for JSON access, null-safe conditions, TIMESTAMP_NTZ arithmetic and text normalization."""
