"""Readers for input files and datasets, and table storage."""
