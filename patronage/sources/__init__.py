"""Warehouse readers, CSV import and export, and result storage."""
