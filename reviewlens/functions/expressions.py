"""Column expressions shared by the marts and labels.

Every function maps Columns to a Column built from native Spark expressions,
so it stays inside whole-stage code generation. In every CASE chain the first
matching branch wins and NULL falls through to the last branch.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import COMPLIMENT_COLUMNS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_filled(c) -> Column:
    """True when a string is neither NULL nor empty (no trimming)."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def primary_category(categories) -> Column:
    """Text before the first comma (all of it if none), outer spaces removed.

    NULL or '' gives 'Unknown'; a leading comma or only spaces give ''.
    """
    c = _col(categories)
    return F.when(is_filled(c), F.trim(F.substring_index(c, ",", 1))).otherwise(F.lit("Unknown"))


def rating_category(mean_stars) -> Column:
    """Label of an observed mean rating."""
    m = _col(mean_stars)
    return (F.when(m >= 4.5, "Excellent")
            .when(m >= 4.0, "Very Good")
            .when(m >= 3.5, "Good")
            .otherwise("Average"))


# Listed-rating tiers: (lower bound, label), best first; rank is position + 1.
RATING_TIERS = [
    (4.5, "Excellent (4.5+)"),
    (4.0, "Very Good (4.0-4.4)"),
    (3.5, "Good (3.5-3.9)"),
    (3.0, "Average (3.0-3.4)"),
]
BELOW_AVERAGE_TIER = "Below Average (<3.0)"


def rating_tier(stars) -> Column:
    """Tier label of a listed rating; NULL stars fall in the last tier."""
    s = _col(stars)
    expr = None
    for bound, label in RATING_TIERS:
        expr = F.when(s >= bound, label) if expr is None else expr.when(s >= bound, label)
    return expr.otherwise(BELOW_AVERAGE_TIER)


def rating_tier_rank(tier) -> Column:
    """Sort rank 1 (best) to 5 of a tier label."""
    t = _col(tier)
    expr = None
    for rank, (_, label) in enumerate(RATING_TIERS, start=1):
        expr = F.when(t == label, rank) if expr is None else expr.when(t == label, rank)
    return expr.otherwise(len(RATING_TIERS) + 1)


def elite_status(elite) -> Column:
    """'Elite' when the elite years text is neither NULL nor '', else 'Regular'."""
    return F.when(is_filled(elite), "Elite").otherwise("Regular")


def user_category(review_count) -> Column:
    """Activity segment of a stored review counter."""
    c = _col(review_count)
    return (F.when(c >= 1000, "Power User")
            .when(c >= 500, "Active User")
            .when(c >= 100, "Regular User")
            .otherwise("Occasional User"))


def interaction_type(observed_reviews) -> Column:
    """Activity level of an observed review count."""
    c = _col(observed_reviews)
    return (F.when(c >= 100, "High Activity")
            .when(c >= 50, "Medium Activity")
            .otherwise("Low Activity"))


def sentiment(mean_stars) -> Column:
    """Star sentiment of a mean rating; NULL is 'Neutral'."""
    m = _col(mean_stars)
    return (F.when(m >= 4.0, "Positive")
            .when(m <= 2.0, "Negative")
            .otherwise("Neutral"))


def total_compliments(*counters) -> Column:
    """Row-wise sum of the compliment counters; one NULL makes it NULL."""
    cols = [_col(c) for c in (counters or COMPLIMENT_COLUMNS)]
    return functools.reduce(operator.add, cols)


# Compliment kinds checked for the first one received, in order.
PRIMARY_COMPLIMENT_ORDER = [("compliment_hot", "Hot"), ("compliment_cool", "Cool"),
                            ("compliment_funny", "Funny"), ("compliment_writer", "Writer"),
                            ("compliment_photos", "Photos")]


def primary_compliment_type() -> Column:
    """First of hot, cool, funny, writer, photos above 0 (not the largest)."""
    expr = None
    for column, label in PRIMARY_COMPLIMENT_ORDER:
        cond = F.col(column) > 0
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Other")


def round_half_away(x, places: int = 2) -> Column:
    """round(x * 10^places) / 10^places, halves away from zero.

    Scaling first and rounding to a whole number matches the decimal result
    people expect for values such as 41/40 = 1.025.
    """
    scale = 10.0 ** places
    return F.round(_col(x) * scale, 0) / scale


def percentage(part, whole) -> Column:
    """100 * part / whole rounded to 2 places; NULL when whole is 0 or NULL."""
    return round_half_away(F.try_divide(_col(part).cast("double") * 100.0, _col(whole)), 2)


def weighted_mean(total, weight) -> Column:
    """Mean from a sum and a count; NULL when the count is 0."""
    return F.try_divide(_col(total), _col(weight).cast("double"))


def sample_stddev(n, s1, s2) -> Column:
    """Sample standard deviation from count, sum and sum of squares.

    NULL under two values; the variance is floored at 0 against rounding.
    """
    n = _col(n).cast("double")
    s1, s2 = _col(s1), _col(s2)
    var = F.try_divide(s2 - F.try_divide(s1 * s1, n), n - 1.0)
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def row_fingerprint(columns) -> Column:
    """SHA-256 of a row's values (JSON of the struct, NULL fields kept), as its identity.

    Grouping by a fingerprint instead of all columns keeps wide text out of
    shuffles; a collision of 256-bit hashes is not a practical concern.
    """
    as_json = F.to_json(F.struct(*[_col(c) for c in columns]), {
        "ignoreNullFields": "false",  # timestamps keep their microseconds
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return F.sha2(as_json, 256)


def desc_nulls_first(c) -> Column:
    return _col(c).desc_nulls_first()


def desc_nulls_last(c) -> Column:
    return _col(c).desc_nulls_last()


def asc_nulls_last(c) -> Column:
    return _col(c).asc_nulls_last()
