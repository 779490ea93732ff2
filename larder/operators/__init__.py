"""Generic DataFrame operators: newest row per key, dense ids, ranking, shares."""

from larder.operators.aggregates import mean, share, violation_count
from larder.operators.keys import with_dense_id
from larder.operators.latest import latest_per_key
from larder.operators.ranking import percent_of_total, top_k

__all__ = [
    "latest_per_key",
    "mean",
    "percent_of_total",
    "share",
    "top_k",
    "violation_count",
    "with_dense_id",
]
