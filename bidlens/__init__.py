"""Capture, storage and analysis of pay-per-bid auctions on Apache Spark."""

__version__ = "0.1.0"
