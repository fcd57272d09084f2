"""Spark data processing jobs for single-cell masked language models."""

__version__ = "0.1.0"
