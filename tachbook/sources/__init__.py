"""Batch and streaming readers for stored tables, CSV files and storage events."""
