"""Batch analysis of production plans, supply networks and routes, with many of each per table."""

# Values of smaller magnitude are rounding errors and are treated and reported as 0.
TOLERANCE = 0.0001


def zero_if_negligible_sql(expr: str) -> str:
    """Build SQL that replaces ``expr`` with 0 when its magnitude is below ``TOLERANCE``."""
    return f"IF(abs({expr}) < {TOLERANCE}D, 0D, {expr})"
