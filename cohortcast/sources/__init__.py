"""Readers and writers for Parquet, SQLite, predictor files, CSV results and versioned tables."""
