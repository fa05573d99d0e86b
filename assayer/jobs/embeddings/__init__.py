"""Jobs for high-dimensional embedding vectors."""
