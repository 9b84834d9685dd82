"""Profiling: table counts, samples, frequency tables and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import functions as X
from .positions import with_running_total

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def table_counts(business: DataFrame, review: DataFrame, users: DataFrame) -> DataFrame:
    """Row counts of the three input tables, every row counted."""
    counts = [df.agg(F.count(F.lit(1)).alias(name)) for df, name in
              ((business, "total_businesses"), (review, "total_reviews"), (users, "total_users"))]
    return counts[0].crossJoin(counts[1]).crossJoin(counts[2])


def business_sample(business: DataFrame, n: int = 5) -> DataFrame:
    """The first n business rows in a fixed, checkable order."""
    return (preview(business, ["business_id", "name", "city", "stars", "review_count"], n)
            .select("name", "city", "stars", "review_count"))


def preview(df: DataFrame, order_by, n: int = 5) -> DataFrame:
    """First n rows, all columns, ascending by ``order_by`` with NULLs last."""
    return df.orderBy(*[X.asc_nulls_last(c) for c in order_by]).limit(n)


def top_cities_by_business_count(business: DataFrame, limit: int | None = 20) -> DataFrame:
    """Cities with the most business rows, reviewed or not; NULL is one city."""
    out = (business.groupBy("city").agg(F.count(F.lit(1)).alias("count"))
           .orderBy(F.col("count").desc(), X.asc_nulls_last("city")))
    return out.limit(limit) if limit else out


def review_count_by_name(df: DataFrame) -> DataFrame:
    """Names ranked by stored review counter; rows sharing a name merge."""
    return (df.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.avg("review_count").alias("review_count"),
                 F.max("review_count").alias("max_review_count"))
            .orderBy(X.desc_nulls_last("max_review_count"), X.asc_nulls_last("name")))


def stars_distribution(df: DataFrame) -> DataFrame:
    """Row count per non-NULL stars value, ascending."""
    return (df.where(F.col("stars").isNotNull())
            .groupBy("stars").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("stars"))


def numeric_columns(df: DataFrame) -> list[str]:
    """Top-level numeric columns of a frame, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def exact_quantiles(df: DataFrame, columns: list[str], probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quantiles of each column, interpolating linearly between order statistics.

    One row per column with ``p<100*q>`` columns (p25, p50, p75 by default).
    Equal values are counted first, so a frequent one is a single row. The distinct
    values of all columns are range-sorted together with their running count, and
    only those at the order statistics around each quantile are joined back, from
    a table of 2 * len(probs) rows per column.
    """
    long = (df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column"), F.col(name).cast("double").alias("x")) for name in columns]))
        .alias("v"))
        .select("v.column", "v.x")
        .where(F.col("x").isNotNull()))
    counted = long.groupBy("column", "x").agg(F.count(F.lit(1)).alias("copies"))
    ranked = with_running_total(counted, ["column", "x"], "copies", "last")
    per_column = ranked.groupBy("column").agg(F.sum("copies").alias("n"), (F.min(F.col("last") - F.col("copies")) + 1).alias("start"))
    wanted = []
    for q in probs:
        h = (F.col("n") - 1) * F.lit(float(q))
        wanted.append(F.struct(F.lit(_quantile_name(q)).alias("q"),
                               (F.floor(h) + 1).cast("long").alias("lo"),
                               (F.ceil(h) + 1).cast("long").alias("hi"),
                               (h - F.floor(h)).alias("frac")))
    needed = (per_column.select("column", "start", F.explode(F.array(*wanted)).alias("w"))
              .select("column", "start", "w.*"))
    ends = (needed.select("column", "q", "frac", F.col("start"), F.lit("lo").alias("end"), F.col("lo").alias("rank"))
            .unionByName(needed.select("column", "q", "frac", F.col("start"), F.lit("hi").alias("end"),
                                       F.col("hi").alias("rank")))
            .withColumn("position", F.col("start") + F.col("rank") - 1))
    values = (ranked.join(F.broadcast(ends.select("column", "position", "q", "end", "frac")), "column")
              .where(F.col("position").between(F.col("last") - F.col("copies") + 1, F.col("last"))))
    picked = (values.groupBy("column", "q")
              .agg(F.max(F.when(F.col("end") == "lo", F.col("x"))).alias("v_lo"),
                   F.max(F.when(F.col("end") == "hi", F.col("x"))).alias("v_hi"),
                   F.max("frac").alias("frac"))
              .select("column", "q", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("value")))
    return (picked.groupBy("column").pivot("q", [_quantile_name(q) for q in probs]).agg(F.first("value")))


def _quantile_name(q: float) -> str:
    return f"p{round(q * 100):02d}"


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric column.

    Moments come from one aggregation pass; quartiles from ``exact_quantiles``
    (linear interpolation between order statistics, so values 1..4 give 1.75,
    2.5, 3.25). A column without values has count 0 and NULL statistics.
    """
    columns = columns or numeric_columns(df)
    structs = []
    for name in columns:
        c = F.col(name).cast("double")
        structs.append(F.struct(
            F.lit(name).alias("column"),
            F.count(c).alias("count"),
            F.avg(c).alias("mean"),
            F.stddev_samp(c).alias("std"),
            F.min(c).alias("min"),
            F.max(c).alias("max")))
    moments = df.agg(F.array(*structs).alias("stats")).select(F.inline("stats"))
    quartiles = exact_quantiles(df, columns)
    return (moments.join(quartiles, "column", "left")
            .select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact counts with approximate quartiles of each column.

    ``percentile_approx`` keeps a bounded summary per column, so memory does
    not grow with the data; its rank error is about 1 / accuracy of the
    count, and every returned value occurs in the column.
    """
    structs = []
    for name in columns:
        c = F.col(name).cast("double")
        q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
        structs.append(F.struct(
            F.lit(name).alias("column"),
            F.count(c).alias("count"),
            q.getItem(0).alias("p25"),
            q.getItem(1).alias("p50"),
            q.getItem(2).alias("p75")))
    return df.agg(F.array(*structs).alias("stats")).select(F.inline("stats"))


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width frequency table of a column, one row per non-empty bin.

    Bin k spans lo + (k-1)w to lo + kw with w = (hi - lo) / bins; the maximum
    falls in the last bin and a constant column falls in bin 1. The bounds
    are a one-row aggregate joined by broadcast, so no data reaches the driver.
    """
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor(F.try_divide(F.col("x") - F.col("lo"), width)) + 1
    binned = (values.crossJoin(F.broadcast(bounds))
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1))
                          .otherwise(F.least(raw_bin, F.lit(bins))).cast("int")))
    counts = binned.groupBy("bin", "lo", "hi").agg(F.count(F.lit(1)).alias("count"))
    return (counts.select(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.col("lo"))
        .otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo"))
        .otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
        "count")
        .orderBy("bin"))


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, from one aggregation pass.

    Each pair counts the rows in which both are set (``rows``). ``correlation`` is NULL where
    one of the two holds a single value in these rows, or where there are none.
    """
    found = []
    for at, one in enumerate(columns):
        for other in columns[at:]:
            both = F.col(one).isNotNull() & F.col(other).isNotNull()
            x, y = (F.when(both, F.col(name).cast("double")) for name in (one, other))
            varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
            ratio = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
            value = F.when(varied, F.greatest(F.least(ratio, F.lit(1.0)), F.lit(-1.0)))
            found += [F.struct(F.lit(a).alias("metric"), F.lit(b).alias("other_metric"), F.count(x).alias("rows"), value.alias("correlation"))
                      for a, b in sorted({(one, other), (other, one)})]
    return df.agg(F.array(*found).alias("found")).select(F.inline("found"))
