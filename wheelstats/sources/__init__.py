"""Readers of the raw and serving tables, and the table writers."""
