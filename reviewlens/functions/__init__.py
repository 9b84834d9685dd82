"""Column expressions: labels, rounding, weighted statistics and ordering."""

from .expressions import (
    asc_nulls_last,
    desc_nulls_first,
    desc_nulls_last,
    elite_status,
    interaction_type,
    is_filled,
    percentage,
    primary_category,
    primary_compliment_type,
    rating_category,
    rating_tier,
    rating_tier_rank,
    round_half_away,
    row_fingerprint,
    sample_stddev,
    sentiment,
    total_compliments,
    user_category,
    weighted_mean,
)

__all__ = [
    "asc_nulls_last", "desc_nulls_first", "desc_nulls_last", "elite_status",
    "interaction_type", "is_filled", "percentage", "primary_category",
    "primary_compliment_type", "rating_category", "rating_tier", "rating_tier_rank",
    "round_half_away", "row_fingerprint", "sample_stddev", "sentiment", "total_compliments",
    "user_category", "weighted_mean",
]
