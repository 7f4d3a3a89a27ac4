"""Reusable DataFrame transformations. Operators write to scratch space only."""
