"""Tracker ingestion and export: CSV files, the stored table and subsequent releases."""
