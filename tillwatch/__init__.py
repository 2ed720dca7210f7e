"""Merchant payment analytics on Spark: rollups, segments, failure watchlist, table maintenance."""

__version__ = "0.1.0"
