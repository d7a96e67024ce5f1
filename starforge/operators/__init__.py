"""Reusable DataFrame operators.  None of them knows a table name."""

from starforge.operators.dedup import latest_per_key, not_kept_rows
from starforge.operators.validity import close_validity
from starforge.operators.surrogate import assign_surrogate_key, rank_within
from starforge.operators.lookup import (
    checked_broadcast, dimension_lookup, hashed_or_broadcast, hot_keys, left_lookup, stamp_load_time,
)
from starforge.operators.quality import (
    drop_null_keys, group_count_having, duplicate_or_null_keys, duplicated_values, distinct_sorted,
)
from starforge.operators.profile import column_profile, value_counts

__all__ = [
    "latest_per_key", "not_kept_rows", "close_validity",
    "assign_surrogate_key", "rank_within", "checked_broadcast", "dimension_lookup", "hashed_or_broadcast", "hot_keys",
    "left_lookup", "stamp_load_time",
    "drop_null_keys", "group_count_having", "duplicate_or_null_keys", "duplicated_values", "distinct_sorted",
    "column_profile", "value_counts",
]
