"""Column expressions for dates, strict parsing, ordering and tokenization."""
