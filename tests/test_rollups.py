"""Dashboard roll-ups on small marts made up here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewlens.operators import rollups as D


@pytest.fixture(scope="module")
def top(spark):
    return spark.createDataFrame(
        [("b1", "Cafe", "A", "Food", 4.8, 50, "Excellent"), ("b2", "Deli", "A", "Food", 4.2, 90, "Good"),
         ("b3", "Gym", "B", "Sport", 4.8, 70, "Excellent"), ("b4", "Attic", None, None, 3.0, 20, "Average")],
        "business_id string, name string, city string, primary_category string, avg_review_rating double, total_reviews bigint, rating_category string")


def ids(df):
    return sorted(row["business_id"] for row in df.collect())


@pytest.mark.parametrize(("filters", "expected"), [
    ({}, ["b1", "b2", "b3", "b4"]), ({"city": "A"}, ["b1", "b2"]), ({"category": "Sport"}, ["b3"]), ({"min_rating": 4.5}, ["b1", "b3"]),
    ({"city": "A", "category": "Food", "min_rating": 4.5}, ["b1"]), ({"city": "C"}, [])])
def test_filter_businesses(top, filters, expected):
    assert ids(D.filter_businesses(top, **filters)) == expected


def test_every_sort_of_business_details(top):
    names = {key: [row["name"] for row in D.business_details(top, key).collect()] for key in D.BUSINESS_SORTS}
    assert names["name"] == ["Attic", "Cafe", "Deli", "Gym"]
    by_column = {"avg_review_rating": ["Cafe", "Gym", "Deli", "Attic"], "total_reviews": ["Deli", "Gym", "Cafe", "Attic"], "city": ["Cafe", "Deli", "Gym", "Attic"],
                 "name": ["Attic", "Cafe", "Deli", "Gym"]}
    for key, (column, _) in D.BUSINESS_SORTS.items():
        assert names[key] == by_column[column], key


def test_business_rollups(top):
    assert [row["name"] for row in D.top_rated_businesses(top, 3).collect()] == ["Gym", "Cafe", "Deli"]
    assert [tuple(row) for row in D.rating_category_shares(top).collect()] == [("Excellent", 2, 0.5), ("Average", 1, 0.25), ("Good", 1, 0.25)]
    assert [tuple(row) for row in D.rating_category_stats(top).collect()] == [("Average", 3.0, 20, 1), ("Excellent", 4.8, 120, 2), ("Good", 4.2, 90, 1)]
    assert [tuple(row) for row in D.filter_options(top).collect()] == [("category", "Food"), ("category", "Sport"), ("city", "A"), ("city", "B")]
    kpis = D.business_kpis(top).first()
    assert pytest.approx(4.2) in list(kpis) and 230 in list(kpis) and 4 in list(kpis) and 2 in list(kpis)


def test_city_and_user_rollups(spark):
    cities = spark.createDataFrame([("A", 100, 4.0), ("B", 300, 3.5), ("C", 200, 4.5)], "city string, total_reviews bigint, avg_business_rating double")
    assert [row["city"] for row in D.best_rated_cities(cities, 2).collect()] == ["C", "A"]
    assert [row["city"] for row in D.most_reviewed_cities(cities, 2).collect()] == ["B", "C"]
    pairs = spark.createDataFrame([("Loyal", 4, 4.0), ("Loyal", 6, 5.0), ("New", 1, 3.0)], "interaction_type string, interaction_count bigint, avg_rating double")
    assert [tuple(row) for row in D.interaction_type_counts(pairs).collect()] == [("Loyal", 2), ("New", 1)]
    assert [tuple(row) for row in D.interaction_type_stats(pairs).collect()] == [("Loyal", 5.0, 4.5), ("New", 1.0, 3.0)]
    day = dt.datetime(2020, 1, 1)
    timeline = spark.createDataFrame([(day, 1, 5, 4.0), (day, 1, 7, 2.0), (None, 1, 1, 1.0)], "activity_date timestamp_ntz, user_count bigint, review_count bigint, avg_rating double")
    assert [tuple(row) for row in D.activity_over_time(timeline).collect()] == [(day, 2, 12, 3.0)]


def test_charts_and_rankings_of_filtered_businesses(spark, top):
    rows = lambda df: [tuple(row) for row in df.collect()]
    assert sorted(rows(D.reviews_vs_rating(top)), key=str) == [("Attic", None, 20, 3.0), ("Cafe", "A", 50, 4.8), ("Deli", "A", 90, 4.2), ("Gym", "B", 70, 4.8)]
    categories, cities = D.category_stats(top), D.city_stats(top)
    assert rows(categories) == [("Food", 2, 4.5, 140), ("Sport", 1, 4.8, 70)]
    assert rows(cities) == [("A", 2, 4.5, 140), ("B", 1, 4.8, 70)]
    assert [row["category"] for row in D.top_categories_by_count(categories).collect()] == ["Food", "Sport"]
    assert [row["category"] for row in D.top_categories_by_rating(categories, 1).collect()] == ["Sport"]
    assert [row["city"] for row in D.top_cities_by_count(cities, 1).collect()] == ["A"]
    assert [row["city"] for row in D.top_cities_by_rating(cities).collect()] == ["B", "A"]
    volume = spark.createDataFrame([("A", 9, 100, 4.0)], "city string, businesses bigint, total_reviews bigint, avg_business_rating double")
    assert rows(D.city_review_volume(volume)) == [("A", 100, 4.0)]


def test_user_headlines_and_histograms(spark, top):
    users = spark.createDataFrame([("u2", "Bo", 40, 4.0, 3, 2, 1), ("u1", "Al", 40, 2.0, 1, 1, 1), ("u3", "Cy", None, 3.0, 0, 0, 0), ("u4", "Di", 100, 5.0, 9, 9, 9)],
                                  "user_id string, name string, review_count bigint, avg_rating double, useful_votes bigint, funny_votes bigint, cool_votes bigint")
    assert tuple(D.user_kpis(users, users.where("avg_rating > 3")).first()) == (4, 2, 60.0, 3.5)
    assert [row["name"] for row in D.top_elite_users(users, 3).collect()] == ["Di", "Al", "Bo"]
    found = [tuple(row) for row in D.dashboard_histograms(top, users, users.where("name = 'Bo'")).collect()]
    assert [row for row in found if row[0] == "user_reviews"] == [("user_reviews", 1, 40.0, 42.0, 2), ("user_reviews", 30, 98.0, 100.0, 1)]
    assert [row for row in found if row[0].startswith("elite")] == [("elite_reviews", 1, 40.0, 40.0, 1), ("elite_rating", 1, 4.0, 4.0, 1)]
    assert sum(row[4] for row in found if row[0] == "business_rating") == 4 and sum(row[4] for row in found if row[0] == "user_rating") == 4
