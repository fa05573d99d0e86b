"""Jobs for transport networks of factories and destinations."""
