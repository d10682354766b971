"""Operators: surrogate keys, versions, constraint checks and profiles."""
