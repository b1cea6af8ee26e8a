"""I/O utilities: explicit schemas, Parquet and CSV tables, atomic commits and scratch space."""
