"""Table operators that know nothing about sales: they take frames and column names."""

from dealscope.operators.changes import state_changes
from dealscope.operators.latest import earliest_per_key, extreme_per_key, latest_per_key, state_as_of
from dealscope.operators.merge import field_candidates, merge_candidates, resolve, upsert_non_null
from dealscope.operators.sequence import with_neighbour
from dealscope.operators.span import FACT_COLUMNS, Span, span_facts

__all__ = [
    "FACT_COLUMNS",
    "Span",
    "earliest_per_key",
    "extreme_per_key",
    "field_candidates",
    "latest_per_key",
    "merge_candidates",
    "resolve",
    "span_facts",
    "state_as_of",
    "state_changes",
    "upsert_non_null",
    "with_neighbour",
]
