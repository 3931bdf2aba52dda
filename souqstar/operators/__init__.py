"""Reusable DataFrame operators: version selection, surrogate keys, date
spines, integrity checks and graph grouping."""
