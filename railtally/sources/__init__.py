"""Readers and writers for input tables, API JSON payloads and store tables."""
