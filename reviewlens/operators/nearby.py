"""Competition between businesses that stand close to each other."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import functions as X
from .joins import skew_join

EARTH_KM = 6371.0


def arc_km(a: str, b: str) -> Column:
    """Distance along the sphere between the points of two structs (latitude, longitude)."""
    lat = [F.radians(F.col(f"{p}.latitude")) for p in (a, b)]
    lon = [F.radians(F.col(f"{p}.longitude")) for p in (a, b)]
    half = F.pow(F.sin((lat[1] - lat[0]) / 2), 2) + F.cos(lat[0]) * F.cos(lat[1]) * F.pow(F.sin((lon[1] - lon[0]) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def cube(latitude: str, longitude: str, side_km: float) -> Column:
    """The cube of space that a point on the sphere lies in.

    Points closer than a cube's side lie in the same or in touching cubes, also
    near the poles and across the date line.
    """
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*(F.floor(axis * EARTH_KM / side_km).alias(name) for name, axis in axes.items()))


def nearby_pairs(places: DataFrame, within_km: float) -> DataFrame:
    """Distinct pairs (a, b), a < b, of businesses of one category at most ``within_km`` apart.

    ``places`` has business_id, category, latitude and longitude. Every place looks
    into its own cube and half of the touching ones, so each pair is met
    from one side only. Crowded cubes are split over several tasks.
    """
    spots = places.distinct().select("business_id", F.struct("latitude", "longitude").alias("spot"), "category",
                                     cube("latitude", "longitude", within_km * 1.001).alias("cube"))
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1) if (x, y, z) >= (0, 0, 0)]
    ahead = F.array(*(F.struct(*((F.col(f"cube.{name}") + step).alias(name) for name, step in zip("xyz", step_of, strict=True))) for step_of in steps))
    looking = (spots.withColumn("seen", F.explode(ahead))
               .select(F.struct("category", "seen").alias("cell"), F.col("business_id").alias("one"), F.col("spot").alias("here"),
                       (F.col("seen") == F.col("cube")).alias("same_cube")))
    standing = spots.select(F.struct("category", F.col("cube").alias("seen")).alias("cell"), F.col("business_id").alias("other"), F.col("spot").alias("there"))
    # Within one cube both places look at each other.
    return (skew_join(looking, standing, "cell")
            .where((F.col("one") != F.col("other")) & (~F.col("same_cube") | (F.col("one") < F.col("other"))))
            .where(arc_km("here", "there") <= within_km)
            .select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct())


def nearby_competition(business: DataFrame, review: DataFrame, within_km: float = 5.0) -> DataFrame:
    """For every open business, how many rivals are nearby and how many of them are rated better.

    Rivals share the primary category and stand at most ``within_km`` apart.
    Businesses without an id, a position or a category take no part. One row per business_id
    with its mean review stars, ``rivals``, ``better_rivals`` and the mean of the rivals' mean stars.
    """
    places = (business.where((F.col("is_open") == 1) & F.col("business_id").isNotNull() & F.col("latitude").isNotNull()
                             & F.col("longitude").isNotNull() & X.is_filled("categories"))
              .select("business_id", X.primary_category("categories").alias("category"), "latitude", "longitude")
              .where(F.col("category") != ""))
    means = review.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(F.avg("stars").alias("mean_stars"))
    rated = places.select("business_id").distinct().join(means, "business_id", "left")
    pairs = nearby_pairs(places, within_km)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    rivals = (both.join(rated.select(F.col("business_id").alias("b"), F.col("mean_stars").alias("rival_stars")), "b")
              .join(rated.withColumnRenamed("business_id", "a"), "a")
              .groupBy("a").agg(F.count("*").alias("rivals"), F.count(F.when(F.col("rival_stars") > F.col("mean_stars"), 1)).alias("better_rivals"),
                                F.avg("rival_stars").alias("rivals_mean_stars")))
    return (rated.join(rivals.withColumnRenamed("a", "business_id"), "business_id", "left")
            .select("business_id", "mean_stars", F.coalesce("rivals", F.lit(0)).alias("rivals"),
                    F.coalesce("better_rivals", F.lit(0)).alias("better_rivals"), "rivals_mean_stars"))
