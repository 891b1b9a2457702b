"""Polarity scoring and opinion mining for short texts in PySpark batch and streaming jobs."""

__version__ = "0.1.0"
