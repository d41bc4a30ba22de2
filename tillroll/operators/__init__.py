"""Relational building blocks composed from built-in DataFrame operations."""

from tillroll.operators.keys import gap_free_key
from tillroll.operators.ranking import keep_global_max, keep_group_max, latest_per_key, pct
from tillroll.operators.sketches import frequent_items

__all__ = [
    "frequent_items",
    "gap_free_key",
    "keep_global_max",
    "keep_group_max",
    "latest_per_key",
    "pct",
]
