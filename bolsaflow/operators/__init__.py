"""DataFrame operators: gap-free ids, key checks, guarded lookups, dimensions."""

from bolsaflow.operators.ids import high_water_mark, number_in_blocks, number_sorted
from bolsaflow.operators.keys import KeyViolationError, key_violations, require_keys
from bolsaflow.operators.relational import (
    broadcast_if_small,
    build_dimension,
    latest_per_key,
    lookup_unique,
    new_rows,
    one_per_group,
)

__all__ = [
    "KeyViolationError", "broadcast_if_small", "build_dimension", "high_water_mark",
    "key_violations", "latest_per_key", "lookup_unique", "new_rows", "number_in_blocks",
    "number_sorted", "one_per_group", "require_keys",
]
