"""Ingestion, profiling and sales reporting jobs for store order lines and the players table."""
