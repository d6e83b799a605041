"""Reusable DataFrame transformations with explicit grouping keys."""
