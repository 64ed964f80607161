"""Reusable relational operators built from DataFrame calls, free of racing knowledge."""

from paddock.operators.ordering import numbered_top, ordered_numbering, top_k_per_group
from paddock.operators.quality import (
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
    count_not_null_failures,
    count_relationship_failures,
    count_unique_failures,
)
from paddock.operators.relational import (
    changed_rows,
    first_n_distinct,
    left_lookup,
    null_safe_join,
    project_rename,
    running_totals,
    top_one,
)

__all__ = [
    "changed_rows",
    "check_accepted_values",
    "check_not_null",
    "check_relationships",
    "check_unique",
    "count_not_null_failures",
    "count_relationship_failures",
    "count_unique_failures",
    "first_n_distinct",
    "left_lookup",
    "null_safe_join",
    "numbered_top",
    "ordered_numbering",
    "project_rename",
    "running_totals",
    "top_k_per_group",
    "top_one",
]
