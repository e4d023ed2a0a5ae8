"""Readers for connection records and storage utilities for job output."""
