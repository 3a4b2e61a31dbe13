"""Schemas, readers and writers for store tables, CSV files, job outputs and temporary storage."""
