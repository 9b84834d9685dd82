"""Finding secrets in texts: candidate strings, ranked by a random forest.

A candidate is a run of 12 or more characters as keys and tokens have them, with a
digit in it, or any value assigned to a secret's name. Most such runs are harmless (numbers, file names, identifiers). A random forest
trained from labelled findings removes those: it looks at the candidate's length and character
transitions, how much of it dictionary words cover, the path it was found under
and the words beside it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import class_sample
from reviewlens.session import stored

#: Put around candidates to split a text at them; blanks replace it in the text itself.
MARK = "\x01"
#: Characters looked at before and after a candidate.
AROUND = 40

#: Words that name a secret, and words that tell of examples or other harmless strings.
SECRET_WORDS = "password|passwd|pwd|secret|token|api[_-]?key|apikey|access[_-]?key|private[_-]?key|auth|bearer|credential"
HARMLESS_WORDS = "example|sample|dummy|test|placeholder|changeme|sha1|sha256|md5|checksum|commit|revision|uuid|isbn|phone|order"
#: Parts of paths under which strings seldom are live secrets.
HARMLESS_PATHS = "test|example|sample|fixture|mock|docs?/|lock|vendor|node_modules"
#: Fixed beginnings that issuers give their keys.
ISSUED = "^(AKIA|ASIA|ghp_|gho_|ghs_|github_pat_|glpat-|xox[abprs]-|sk_live_|rk_live_|sk-|AIza|SG|npm_|pypi-)"

#: Just after a secret's name, = or :, and perhaps a quote. The short first part rules out most places at once.
ASSIGNED = (r"""(?<=[=:][ \t]{0,3}["']?)(?<=(?i:""" + SECRET_WORDS + r""")s?(?:[_\-][A-Za-z0-9_\-]{0,16})?["']?[ \t]{0,3}[=:][ \t]{0,3}["']?)""")
#: The value there: up to the closing quote or a blank, without the marks that end a phrase.
VALUE = r"""(?:(?<=")[^"\s]+|(?<=')[^'\s]+|(?<!["'])[^\s"'=:][^\s"']*(?<![,;.)\]}]))"""
#: A run of characters as keys and tokens have them, but not a secret's name right before its value.
KEY = (r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])(?!(?i:[A-Z0-9_\-]*(?:" + SECRET_WORDS + r""")[A-Z0-9_\-]*)=["']?[^\s="'])"""
       r"[A-Za-z0-9+/_\-]{12,}={0,2}")
CANDIDATE = f"{ASSIGNED}{VALUE}|{KEY}"

FEATURES = ["length", "digits", "upper", "symbols", "transitions", "distinct", "hexadecimal", "issued", "covered",
            "harmless_path", "assigned", "quoted", "secret_word", "harmless_word"]


def parts(text: Column) -> Column:
    """The text split at its candidates, which take every second place."""
    return F.split(F.regexp_replace(F.translate(text, MARK, " "), f"({CANDIDATE})", f"{MARK}$1{MARK}"), MARK)


def candidates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Every candidate: id, hash (of the text), place, value, before, after and path.

    ``place`` is its index among the parts of the text. Rows with equal id and text
    give their candidates once.
    """
    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    return (docs.where(F.col(text_col).rlike(CANDIDATE))
            .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), path.alias("path"), parts(F.col(text_col)).alias("parts"))
            .select("id", "hash", "path", F.explode(F.filter(F.transform("parts", lambda part, i: F.struct(
                i.alias("place"), part.alias("value"),
                F.substring(F.concat(F.coalesce(F.get("parts", i - 2), F.lit("")), F.get("parts", i - 1)), -AROUND, AROUND).alias("before"),
                F.substring(F.get("parts", i + 1), 1, AROUND).alias("after"))), lambda part: part["place"] % 2 == 1)).alias("part"))
            .select("id", "hash", "part.*", "path")
            .groupBy("id", "hash", "place").agg(*(F.min(c).alias(c) for c in ("value", "before", "after", "path"))))


def dictionary(docs: DataFrame, *, text_col: str = "text", least_texts: int = 5, least_share: float = 1e-5) -> DataFrame:
    """Words of four or more letters that stand in at least so many different texts, and in such a share of all rows.

    Candidates don't count: the letters of a secret that stands in many texts are no words.
    """
    least = max(least_texts, least_share * docs.count())
    texts = docs.select(F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text")).dropDuplicates(["hash"])
    words = F.array_distinct(F.split(F.lower(F.regexp_replace("text", CANDIDATE, " ")), r"[^\p{L}]+"))
    return (texts.select(F.explode(words).alias("word")).where(F.length("word") >= 4)
            .groupBy("word").count().where(F.col("count") >= least).select("word"))


def covered(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with the share of each value's characters that lie in dictionary words."""
    runs = (found.select("value").distinct()
            .select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("([a-z]{4,})"), F.lit(1))).alias("word"))
            .join(words, "word").groupBy("value").agg((F.sum(F.length("word")) / F.length(F.first("value"))).alias("covered")))
    return found.join(runs, "value", "left").fillna(0.0, ["covered"])


def features(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` (value, before, after, path) with the columns named in ``FEATURES``."""
    value = F.col("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / F.length(value)
    flag = lambda text, pattern: text.rlike(pattern).cast("double")
    beside = F.concat_ws(" ", "before", "after")
    return covered(found, words).select(
        "*", F.length(value).cast("double").alias("length"), share("[0-9]").alias("digits"), share("[A-Z]").alias("upper"),
        share("[^A-Za-z0-9]").alias("symbols"),
        share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]").alias("transitions"),
        (F.size(F.array_distinct(F.split(value, ""))) / F.length(value)).alias("distinct"),
        flag(value, "^[0-9a-fA-F]+$").alias("hexadecimal"), flag(value, ISSUED).alias("issued"),
        flag(F.col("path"), f"(?i){HARMLESS_PATHS}").alias("harmless_path"),
        flag(F.col("before"), "[=:]\\s*[\"']?$").alias("assigned"), flag(F.col("before"), "[\"']$").alias("quoted"),
        flag(beside, f"(?i){SECRET_WORDS}").alias("secret_word"), flag(beside, f"(?i)\\b({HARMLESS_WORDS})\\b").alias("harmless_word"))


#: Names of files and things: words in small letters and numbers, with marks between them.
NAME = "^([A-Za-z]?[a-z]+|[0-9]+)([-_/]([A-Za-z]?[a-z]+|[0-9]+))+$"


def clear_cases(described: DataFrame) -> DataFrame:
    """Findings that plain rules can label: 1 for keys of a known issuer and values assigned to a
    secret's name, 0 for numbers, names and values made of words. The forest judges the others,
    among them words that are assigned to a secret's name in quotes or with an equals sign."""
    value, named = F.col("value"), (F.col("assigned") == 1) & (F.col("secret_word") == 1)
    prose = ~F.col("before").rlike("[=\"']\\s*$") & value.rlike("^\\p{L}+$") & ((F.col("covered") >= 0.5) | (F.length("value") < 4))
    label = (F.when((F.col("issued") == 1) | (named & (F.col("covered") < 0.5) & ~value.rlike("^\\p{L}+$")), 1.0)
             .when((F.col("digits") == 1) | prose | (~named & (F.col("covered") >= 0.5)) | value.rlike(NAME), 0.0))
    return described.withColumn("label", label).where(F.col("label").isNotNull())


def train(labelled: DataFrame, *, per_label: int = 10_000, trees: int = 40, depth: int = 6, seed: int = 7) -> PipelineModel | None:
    """Random forest from described findings with a ``label`` of 0 or 1.

    Uses at most ``per_label`` different values of each label. None if either label is missing.
    """
    rows = labelled.select(*FEATURES, "label", F.xxhash64("value").alias("hash"))
    sample = (rows.join(F.broadcast(class_sample(rows, "label", "hash", per_label).withColumnRenamed("class", "label")), ["label", "hash"])
              .dropDuplicates(["label", "hash"]))
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="described", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="described"), forest]).fit(sample)


def scan_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None,
                 labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Every candidate in ``docs`` with the probability that it is a secret.

    ``labelled`` holds reviewed findings (value, before, after, path, label); without
    it, the findings that plain rules can label train the forest, and if they are all of one
    kind, those rules alone decide (others score 0). Returns id, hash (of the text), place, value,
    before, after, path, score and ``is_secret``. Null and empty texts have no candidates.
    """
    words = stored(dictionary(docs, text_col=text_col), "dictionary")
    described = stored(features(candidates(docs, id_col=id_col, text_col=text_col, path_col=path_col), words), "candidates")
    model = train(features(labelled, words) if labelled is not None else clear_cases(described))
    if model:
        scored = model.transform(described).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = described.join(clear_cases(described).select("id", "hash", "place", "label").toDF("i", "h", "p", "score"),
                                F.col("id").eqNullSafe(F.col("i")) & (F.col("hash") == F.col("h")) & (F.col("place") == F.col("p")), "left").fillna(0.0, ["score"])
    return scored.select("id", "hash", "place", "value", "before", "after", "path", "score", (F.col("score") >= threshold).alias("is_secret"))


def redact_secrets(docs: DataFrame, found: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", instead: str = "[secret]") -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, and its ``text`` with the secrets of ``found`` replaced."""
    places = (found.where("is_secret").groupBy(F.col("id").alias("secret_id"), F.col("hash").alias("secret_hash"))
              .agg(F.collect_set("place").alias("places")))
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    joined = keyed.join(places.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("secret_id")) & (F.col("hash") == F.col("secret_hash")), "left")
    text = F.col("row").getField(text_col)
    hidden = F.array_join(F.transform(parts(text), lambda part, i: F.when(F.array_contains("places", i), instead).otherwise(part)), "")
    return joined.select("row", F.when(F.col("places").isNull(), text).otherwise(hidden).alias("text"))
