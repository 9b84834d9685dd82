"""Text sentiment per city stays close to what the stars say."""

from reviewlens.operators.models import business_sentiment_by_city
from reviewlens.sources.tables import load_tables

from .compare import duckdb_views


def test_positive_share_follows_the_stars_in_large_cities(spark, sf001):
    tables = load_tables(spark, sf001)
    found = {row["city"]: row for row in business_sentiment_by_city(tables.review, tables.business).collect()}
    want = duckdb_views(sf001).execute("""
        SELECT city, count(*), (count(*) FILTER (stars >= 4) + count(*) FILTER (stars = 3) / 2) / count(stars)
        FROM review JOIN (SELECT DISTINCT business_id, city FROM business) USING (business_id) GROUP BY city""").fetchall()
    assert {city: row["reviews"] for city, row in found.items()} == {city: n for city, n, _ in want}
    large = [(found[city]["positive_share"], share) for city, n, share in want if n >= 500]
    assert large and all(abs(got - share) <= 0.15 for got, share in large)
