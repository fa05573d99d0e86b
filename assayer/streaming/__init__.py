"""Incremental versions of the batch jobs, for continuously arriving files.

Each function starts a Structured Streaming query. A query can be stopped at any time and resumed
by calling the function with the same checkpoint directory, without losing or duplicating rows.
"""
