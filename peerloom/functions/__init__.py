"""Utilities shared by the operators: column expressions, skew-safe joins and windows, and graph algorithms."""
