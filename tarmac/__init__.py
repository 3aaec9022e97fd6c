"""Tarmac: a flight delay and cancellation warehouse on Apache Spark."""

__version__ = "0.1.0"
