"""Readers for hit logs: warehouse tables, feed folders and exported files."""
