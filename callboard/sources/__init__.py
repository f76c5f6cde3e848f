"""Readers for landed feeds, stored tables and published files."""
