"""Batch jobs that change the stored state or the published files."""
