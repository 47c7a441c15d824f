"""Readers, writers and persistent state for any file system that Spark can access."""
