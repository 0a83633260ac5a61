"""Column expressions shared by the operators."""

from tripwise.functions.columns import (
    clip_rating,
    composite_rating,
    dot,
    hash_bucket,
    n_scores,
    province,
    round6,
    score_columns,
    traveler_id,
    user_or_default,
)

__all__ = [
    "clip_rating",
    "composite_rating",
    "dot",
    "hash_bucket",
    "n_scores",
    "province",
    "round6",
    "score_columns",
    "traveler_id",
    "user_or_default",
]
