"""Streaming load of order files as they arrive."""
