"""Tests for linear programming, network flow and routing analysis."""
