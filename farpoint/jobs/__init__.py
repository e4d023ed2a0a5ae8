"""Batch jobs that run several operators and write their results to a folder."""
