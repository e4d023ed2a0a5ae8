"""Prepare a text corpus for training language models: filter, deduplicate, pseudonymise, tokenise and shard it.

The rest of the library does not depend on this package. Operators that add columns overwrite any existing
column with the same name and preserve all others.
"""
