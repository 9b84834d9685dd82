"""Rating models: reviewer-adjusted business ratings, star prediction and text sentiment.

The offset model fits stars ~ m + b[business] + u[user] by alternating
shrunken means, one pair of grouped aggregations per round. Ratings are
first reduced to (user_id, business_id) pairs with counts and sums, then
to lists of numbers per user and per business. Each round joins these lists to the current
offsets; long ones are kept in parts, so hot users and businesses
are split across tasks. The rounds are one lazy chain,
checkpointed every few rounds so a lost task replays a bounded lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import row_fingerprint
from .joins import skew_join
from ..session import checkpointed, stored
from .positions import with_position
from .trends import business_cities


def rating_pairs(ratings: DataFrame) -> DataFrame:
    """(user_id, business_id, n, s): rating count and star sum per pair."""
    return (ratings.groupBy("user_id", "business_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s")))


def numbered(pairs: DataFrame, side: str, most: int) -> DataFrame:
    """Each ``<side>_id`` of the pairs with its number ``<side>``, its totals ``n`` and ``s``, and its ``parts``: how many lists of about ``most`` pairs it needs."""
    return (pairs.groupBy(f"{side}_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.ceil(F.count(F.lit(1)) / most).alias("parts"))
            .withColumn(side, F.monotonically_increasing_id()).transform(checkpointed))


def rating_lists(links: DataFrame, side: str, other: str) -> DataFrame:
    """The ``rated`` lists of (``other``, times) for each ``side`` and ``part``."""
    part = F.pmod(F.xxhash64(other), F.col(f"{side}_parts")).alias("part")
    return links.groupBy(side, part).agg(F.collect_list(F.struct(other, "times")).alias("rated")).transform(checkpointed)


def fit_offsets(ratings: DataFrame, rounds: int = 10, shrinkage: float = 5.0, checkpoint_every: int = 5, most_listed: int = 10_000):
    """Alternating business and user offsets over ratings (user_id, business_id, stars).

    Each round sets b = sum(stars - m - u) / (shrinkage + n) over a
    business's ratings, then u = sum(stars - m - b) / (shrinkage + n) over a
    user's ratings. Returns (mean, business offsets, user offsets) where mean
    is a one-row frame with column ``m``, business offsets have business_id,
    n_b, s_b, m and b, and user offsets have user_id, n_u, s_u, m and u.

    The rounds form one lazy chain (each offset table feeds only the next
    step); every ``checkpoint_every`` rounds the user offsets are
    checkpointed, which bounds the lineage a lost task must replay.
    """
    pairs = rating_pairs(ratings).transform(checkpointed)
    mean = pairs.agg((F.sum("s") / F.sum("n")).alias("m")).transform(checkpointed)
    m = F.broadcast(mean)
    biz, usr = numbered(pairs, "business", most_listed), numbered(pairs, "user", most_listed)
    links = pairs.select("user_id", "business_id", F.col("n").alias("times"))
    for side, totals in (("business", biz), ("user", usr)):
        links = skew_join(links, totals.select(f"{side}_id", side, F.col("parts").alias(f"{side}_parts")), f"{side}_id").drop(f"{side}_id")
    links = links.transform(checkpointed)
    lists = {"business": rating_lists(links, "business", "user"), "user": rating_lists(links, "user", "business")}

    def next_offsets(totals: DataFrame, side: str, other: str, offsets: DataFrame) -> DataFrame:
        """Offsets of ``side`` from those of ``other``, both with their ``parts``."""
        spread = offsets.select(other, "offset", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
        given = (lists[other].join(spread, [other, "part"]).select("offset", F.inline("rated"))
                 .groupBy(side).agg(F.sum(F.col("times") * F.col("offset")).alias("given")))
        return (totals.join(given, side, "left").crossJoin(m)
                .select(side, "parts", ((F.col("s") - F.col("n") * F.col("m") - F.coalesce("given", F.lit(0.0)))
                                        / (F.lit(float(shrinkage)) + F.col("n"))).alias("offset")))

    u = usr.select("user", "parts", F.lit(0.0).alias("offset"))
    for i in range(rounds):
        b = next_offsets(biz, "business", "user", u)
        if i + 1 == rounds:  # both are returned, and u is made from b
            b = b.transform(checkpointed)
        u = next_offsets(usr, "user", "business", b)
        if (i + 1) % checkpoint_every == 0 and i + 1 < rounds:
            u = u.transform(checkpointed)

    def named(totals: DataFrame, side: str, offsets: DataFrame, name: str) -> DataFrame:
        return (totals.join(offsets.select(side, "offset"), side).crossJoin(m)
                .select(f"{side}_id", F.col("n").alias(f"n_{name}"), F.col("s").alias(f"s_{name}"), "m", F.col("offset").alias(name)))

    return mean, named(biz, "business", b, "b"), named(usr, "user", u, "u")


def bias_adjusted_business_ratings(review: DataFrame, rounds: int = 10,
                                   shrinkage: float = 5.0) -> DataFrame:
    """Business ratings corrected for how generous their reviewers are.

    Ratings are review rows with user_id, business_id and stars, repeats
    included. adjusted_rating is m + b after the last round.
    """
    ratings = review.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                           & F.col("stars").isNotNull()).select("user_id", "business_id", "stars")
    _, businesses, _ = fit_offsets(ratings, rounds, shrinkage)
    return businesses.select("business_id", F.col("n_b").alias("ratings"),
                             (F.col("s_b") / F.col("n_b")).alias("raw_mean"),
                             (F.col("m") + F.col("b")).alias("adjusted_rating"))


def split_every_tenth(examples: DataFrame, key: str = "review_id") -> DataFrame:
    """Examples with ``is_test``: every tenth in ascending ``key`` order is a test example.

    ``key`` is unique. Only the keys are sorted and numbered, not the columns beside them. The
    result is stored, since models read it several times.
    """
    examples = stored(examples, "examples")
    positions = with_position(examples.select(key), key)
    return stored(examples.join(positions, key)
                  .withColumn("is_test", F.col("position") % 10 == 0)
                  .drop("position"), "split-examples")


def unique_examples(review: DataFrame, required, keep) -> DataFrame:
    """Review rows with the required columns set, exact copies collapsed, keeping
    only review_ids whose rows are then one.

    A review_id qualifies when all its rows are identical, i.e. the least and
    greatest fingerprint of its rows agree. One aggregation per id carries
    only the ``keep`` columns and the 64-character fingerprint, so the
    shuffle never moves columns the model does not read.
    """
    cond = None
    for c in required:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    fp = row_fingerprint(review.columns)
    keep = [c for c in keep if c != "review_id"]
    return (review.where(cond)
            .groupBy("review_id")
            .agg(F.min(fp).alias("_lo"), F.max(fp).alias("_hi"),
                 F.min(F.struct(*[F.col(c) for c in keep])).alias("_row"))
            .where(F.col("_lo") == F.col("_hi"))
            .select("review_id", *[F.col(f"_row.{c}").alias(c) for c in keep]))


def review_star_prediction(review: DataFrame, rounds: int = 15, shrinkage: float = 5.0) -> DataFrame:
    """Predicted stars for held-out reviews from the offset model.

    Examples are reviews with review_id, user_id, business_id and stars
    (exact copies collapsed, ids kept when unique); every tenth by review_id
    is held out. The model m + b + u is fitted on the rest and clipped to
    [1, 5]; unseen users or businesses get offset 0.
    """
    examples = split_every_tenth(unique_examples(
        review, ["review_id", "user_id", "business_id", "stars"],
        keep=["user_id", "business_id", "stars"]))
    train = examples.where(~F.col("is_test"))
    test = examples.where(F.col("is_test"))
    mean, businesses, users = fit_offsets(train, rounds, shrinkage)
    predicted = (F.col("m") + F.coalesce("b", F.lit(0.0)) + F.coalesce("u", F.lit(0.0)))
    placed = skew_join(test, businesses.select("business_id", "b"), "business_id", how="left")
    return (skew_join(placed, users.select("user_id", "u"), "user_id", how="left")
            .crossJoin(F.broadcast(mean))
            .select("review_id", F.least(F.greatest(predicted, F.lit(1.0)), F.lit(5.0)).alias("predicted")))


def sentiment_examples(review: DataFrame) -> DataFrame:
    """(review_id, text, label, is_test) of reviews with an id and stars other than 3.

    Exact copies are collapsed and ids kept when unique. The label is 1 from 4 stars on. Every tenth by
    review_id is held out.
    """
    examples = (unique_examples(review.where(F.col("stars") != 3), ["review_id", "stars"],
                                keep=["stars", "text"])
                .select("review_id", F.coalesce("text", F.lit("")).alias("text"),
                        (F.col("stars") >= 4).cast("double").alias("label")))
    return split_every_tenth(examples)


def fit_sentiment(train: DataFrame, num_features: int = 1 << 18, reg_param: float = 0.01, max_iter: int = 50):
    """A text model of positive reviews, fitted to ``text`` and ``label``.

    Text is lower-cased and split into words and word pairs, hashed, IDF-weighted and fed to a
    logistic regression, all as distributed Spark ML stages. The solver stops
    when it has converged, after ``max_iter`` iterations at the latest.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer

    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter),
    ]).fit(train)


def positive_probability(model, texts: DataFrame) -> DataFrame:
    """``texts`` with the ``probability`` that each text is positive, and the columns that the model adds."""
    from pyspark.ml.functions import vector_to_array

    return model.transform(texts).withColumn("probability", vector_to_array(F.col("probability")).getItem(1))


def review_sentiment_classifier(review: DataFrame, num_features: int = 1 << 18,
                                reg_param: float = 0.01, max_iter: int = 50) -> DataFrame:
    """Probability that a held-out review is positive, learned from text alone."""
    examples = sentiment_examples(review)
    model = fit_sentiment(examples.where(~F.col("is_test")), num_features, reg_param, max_iter)
    return (positive_probability(model, examples.where(F.col("is_test")))
            .select("review_id", "probability", (F.col("probability") >= 0.5).alias("positive")))


def business_sentiment_by_city(review: DataFrame, business: DataFrame) -> DataFrame:
    """Share of each city's reviews whose text reads positive, beside the share with good stars.

    The text model of ``fit_sentiment`` scores every review. Scores are summed per
    business before they meet the cities, so a business with very many reviews is one row there.
    """
    model = fit_sentiment(sentiment_examples(review).where(~F.col("is_test")))
    rows = review.where(F.col("business_id").isNotNull()).select("business_id", "stars", F.coalesce("text", F.lit("")).alias("text"))
    clear = F.col("stars") != 3
    sums = (positive_probability(model, rows).groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count(F.when(F.col("probability") >= 0.5, 1)).alias("positive"),
                 F.count(F.when(clear, 1)).alias("clear"), F.count(F.when(clear & (F.col("stars") >= 4), 1)).alias("good")))
    return (sums.join(business_cities(business), "business_id").groupBy("city")
            .agg(F.sum("reviews").alias("reviews"), (F.sum("positive") / F.sum("reviews")).alias("positive_share"),
                 F.try_divide(F.sum("good"), F.sum("clear")).alias("star_positive_share")))


def recommend_businesses(review: DataFrame, top: int = 10, rounds: int = 15, shrinkage: float = 5.0) -> DataFrame:
    """The ``top`` businesses for every reviewer among those that they haven't reviewed.

    Learned from the training examples of ``review_star_prediction``. In its model a user's
    offset is the same for all businesses, so everyone's best ones follow one ranking, less what the user
    knows. The first ``top`` unknown places of a user who reviewed n businesses lie within the first
    ``top`` + n. So only a user's own reviews are looked at, and no pair is scored that isn't returned.
    ``predicted`` lies between 1 and 5.
    """
    examples = split_every_tenth(unique_examples(
        review, ["review_id", "user_id", "business_id", "stars"], keep=["user_id", "business_id", "stars"]))
    train = examples.where(~F.col("is_test"))
    mean, businesses, users = fit_offsets(train, rounds, shrinkage)
    users = users.transform(checkpointed)  # read several times; the rounds run once
    ranking = with_position(businesses.select("business_id", "b", (-F.col("b")).alias("worst")), ["worst", "business_id"], "place").drop("worst")
    known = train.select("user_id", "business_id").distinct()
    known = (skew_join(known, ranking.select("business_id", "place"), "business_id")
             .join(users.select("user_id", "n_u"), "user_id").where(F.col("place") <= top + F.col("n_u"))
             .groupBy("user_id").agg(F.collect_set("place").alias("known")))
    unknown = F.slice(F.array_except(F.sequence(F.lit(1), F.size("known") + top).cast("array<bigint>"), "known"), 1, top)
    best = (users.join(known, "user_id", "left").withColumn("known", F.coalesce("known", F.array().cast("array<bigint>")))
            .select("user_id", "u", F.posexplode(unknown).alias("at", "place")).transform(checkpointed))
    predicted = F.col("m") + F.col("b") + F.col("u")
    return (skew_join(best, ranking, "place").crossJoin(F.broadcast(mean))
            .select("user_id", (F.col("at") + 1).alias("rank"), "business_id", F.least(F.greatest(predicted, F.lit(1.0)), F.lit(5.0)).alias("predicted")))
