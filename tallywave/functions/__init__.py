"""Column expressions: local time, the wire format, pseudonyms and usage values."""
