"""Tests for the models."""
