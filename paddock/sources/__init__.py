"""Scans and sinks: landed tables, JSON payloads and interchange CSV."""
