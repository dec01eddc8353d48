"""Readers of the input tables, word lists and raw feed payloads."""
