"""Structured Streaming implementations of the sync and its monitors."""
