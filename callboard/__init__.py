"""Sync a theater schedule with its upstream feed and publish it using PySpark."""

__version__ = "0.1.0"
