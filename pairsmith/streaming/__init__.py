"""Streaming jobs that incrementally update a persisted table.

Each job takes streaming DataFrames and a `location` for the table and the stream's checkpoint.
Without an `interval`, it processes all available input and returns the table's contents; a later run resumes
from the checkpoint. With an `interval`, such as '1 minute', it keeps running. No job drops late-arriving rows.
"""
