"""Domain-independent distributed operators.

Each is designed for skewed data, where a single key may account for a large share of all rows.
"""
