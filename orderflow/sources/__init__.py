"""Readers: the order feed tables, raw CSV lines and CSV files."""
