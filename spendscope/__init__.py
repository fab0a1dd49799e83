"""Addressable-market reports and purchase classifiers for procurement records, on Spark."""

__version__ = "0.1.0"
