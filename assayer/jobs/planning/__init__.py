"""Jobs for linear planning models and their candidate solutions."""
