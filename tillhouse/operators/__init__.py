"""Domain-independent DataFrame transformations.

All operators are designed for skewed data, where a single key may account for a third of all rows.
"""
