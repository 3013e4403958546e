"""Ingest landed feed responses and legacy CSV exports into the transit tables."""
