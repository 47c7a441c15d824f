"""Spark jobs that build and audit labelled English-German pairs for critical error detection."""

__version__ = "0.1.0"
