"""I/O utilities for tables, CSV files and shared cluster storage."""
