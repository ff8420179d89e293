"""Column expressions: time parsing, text extraction and keys. No Python UDFs."""
