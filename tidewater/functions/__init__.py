"""Column expressions used by the operators; no I/O here."""
