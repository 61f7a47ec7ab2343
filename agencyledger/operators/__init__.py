"""Generic relational building blocks used by the jobs."""

from agencyledger.operators.asof import join_back, match_status, resolve_requests
from agencyledger.operators.dense_ids import number_rows
from agencyledger.operators.setops import distinct_difference, not_in, not_in_pair
from agencyledger.operators.store import TableStore
from agencyledger.operators.versions import latest_per_key, version_flags

__all__ = [
    "join_back", "match_status", "resolve_requests", "number_rows", "distinct_difference",
    "not_in", "not_in_pair", "TableStore", "latest_per_key", "version_flags",
]
