"""Tests for the operators and column functions."""
