"""Tests for the built-in jobs."""
