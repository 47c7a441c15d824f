"""Batch jobs that take input and output paths, write their results and return a run report."""
