"""Schemas of the input tables and the names of the marts."""

from __future__ import annotations

from pyspark.sql import types as T

ATTRIBUTES = T.StructType([
    T.StructField("price_range", T.LongType()),
    T.StructField("takes_cards", T.BooleanType()),
    T.StructField("wifi", T.StringType()),
    T.StructField("noise", T.StringType()),
])

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
HOURS = T.StructType([T.StructField(day, T.StringType()) for day in WEEKDAYS])

BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("attributes", ATTRIBUTES),
    T.StructField("categories", T.StringType()),
    T.StructField("hours", HOURS),
])

# The eleven compliment counters of a user profile, in stored order.
COMPLIMENT_KINDS = ["hot", "more", "profile", "cute", "list", "note", "plain",
                    "cool", "funny", "writer", "photos"]
COMPLIMENT_COLUMNS = [f"compliment_{kind}" for kind in COMPLIMENT_KINDS]

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("member_since", T.StringType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("fans", T.LongType()),
    T.StructField("elite", T.StringType()),
    T.StructField("friends", T.ArrayType(T.StringType())),
    T.StructField("average_stars", T.DoubleType()),
    *[T.StructField(c, T.LongType()) for c in COMPLIMENT_COLUMNS],
])

REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
])

TIP = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("compliment_count", T.LongType()),
])

RAW_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("delivered", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "business": BUSINESS,
    "users": USERS,
    "review": REVIEW,
    "tip": TIP,
    "raw_lines": RAW_LINES,
}

# The eleven marts computed from business, review and users, in build order.
MART_NAMES = [
    "top_businesses_all_cities",
    "city_comparison_enhanced",
    "category_analysis",
    "top_performing_cities",
    "rating_tiers_analysis",
    "user_engagement",
    "user_business_interactions",
    "user_sentiment",
    "user_compliments",
    "user_activity_timeline",
    "elite_users",
]
