"""Readers: landed tables, delimited and JSON files, nested vendor payloads."""
