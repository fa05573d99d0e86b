"""Travelling salesman problem (TSP) jobs over multiple graphs."""
