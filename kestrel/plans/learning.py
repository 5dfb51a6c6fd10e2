"""Learned models over the ratings and the review text, with Spark ML.

* Rating prediction: a global mean plus regularised user and movie biases
  (plain grouped aggregates).  Users or movies unseen in training fall back
  to the bias terms they have, so every test row gets a prediction.
* Recommendations: biases plus what raters who like the same genre add to them;
  top movies per rater excluding those the rater already rated.
* Review classifier: hashed TF-IDF of the comment text with logistic
  regression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.parsing import valid_score
from kestrel.plans.ratings import accepted_ratings, movie_genres
from kestrel.session import job_dir, work_root
from kestrel.sources.sinks import write_table

# Ratings are half stars between these bounds; predictions are clipped to them.
RATING_MIN = 0.5
RATING_MAX = 5.0
# Copies of the ranked lists, among which the raters of one taste are spread.
SALTS = 16


def rating_test_rows(line_id: Column) -> Column:
    """Held-out split of the rating lines: line ids ending in digit 0."""
    return F.pmod(line_id, F.lit(10)) == 0


class BiasModel:
    """Global mean plus regularised user and movie offsets.

    ``b_user = sum(r - mu) / (n + reg)`` then
    ``b_movie = sum(r - mu - b_user) / (n + reg)``: two grouped aggregates
    and two joins; no per-user data is collected anywhere.
    """

    def __init__(self, reg: float = 10.0):
        self.reg = reg

    def fit(self, ratings: DataFrame) -> BiasModel:
        work_root(ratings.sparkSession)  # a checkpoint folder must exist
        self.mean = ratings.agg(F.avg("rating").alias("mu"))
        mu = self.mean.collect()[0]["mu"]
        self.mu = float(mu) if mu is not None else (RATING_MIN + RATING_MAX) / 2
        # The offset tables (one row per user / movie) are checkpointed to the
        # session's checkpoint folder: predictions then read them directly,
        # with no lineage back to the training text.
        self.user_bias = ratings.groupBy("user_id").agg(
            (F.sum(F.col("rating") - F.lit(self.mu)) / (F.count(F.lit(1)) + F.lit(self.reg)))
            .alias("b_user")).checkpoint()
        with_user = ratings.join(self.user_bias, "user_id")
        self.movie_bias = with_user.groupBy("movie_id").agg(
            (F.sum(F.col("rating") - F.lit(self.mu) - F.col("b_user"))
             / (F.count(F.lit(1)) + F.lit(self.reg))).alias("b_movie")).checkpoint()
        return self

    def baseline(self, pairs: DataFrame) -> DataFrame:
        """Add ``baseline`` = mu + b_user + b_movie (missing terms count 0)."""
        out = pairs.join(self.user_bias, "user_id", "left").join(self.movie_bias, "movie_id", "left")
        return out.withColumn("baseline", F.lit(self.mu) + F.coalesce(F.col("b_user"), F.lit(0.0))
                              + F.coalesce(F.col("b_movie"), F.lit(0.0))).drop("b_user", "b_movie")


class RatingModel:
    """Predicts ratings from the biases, within the rating bounds.

    Ids may be any long; a movie or user with many ratings is summed in parts."""

    def __init__(self, reg: float = 10.0):
        self.biases = BiasModel(reg)

    def fit(self, ratings: DataFrame) -> RatingModel:
        self.biases.fit(ratings.select("user_id", "movie_id", "rating"))
        return self

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted``, a finite rating within the rating bounds."""
        bounded = F.least(F.greatest(F.col("baseline"), F.lit(RATING_MIN)), F.lit(RATING_MAX))
        return self.biases.baseline(pairs).withColumn("predicted", bounded).drop("baseline")


def rating_prediction(lines: DataFrame) -> DataFrame:
    """Predict held-out ratings (lines whose id ends in 0) from the others."""
    ratings = accepted_ratings(lines)
    train = ratings.filter(~rating_test_rows(F.col("line_id")))
    test = ratings.filter(rating_test_rows(F.col("line_id"))).select(
        "line_id", "user_id", "movie_id", "rating")
    return RatingModel().fit(train).predict(test).select("line_id", "user_id", "movie_id", "rating", "predicted")


def movie_recommendations(lines: DataFrame, movies: DataFrame, k: int = 10, reg: float = 10.0) -> DataFrame:
    """For each rater, the ``k`` catalogue movies they have not rated that the
    model scores highest: ``user_id, rank, movie_id, title, score``.

    A rater's taste is the genre whose movies they rate highest against what
    their and the movies' biases explain.  A movie's score for a taste is its bias
    plus what raters of that taste add to it, so there is one ranked list of the
    catalogue per genre.  A rater with n rated movies needs only its first k + n
    entries.  Raters of uncatalogued movies get the list of the taste ``''``.
    """
    spark = movies.sparkSession
    work = job_dir(spark, "movie_recommendations")
    schema = "user_id bigint, movie_id bigint, rating double"
    ratings = spark.read.schema(schema).parquet(write_table(accepted_ratings(lines).select(
        F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"), F.col("rating").cast("double")), f"{work}/ratings"))
    catalogue = movies.filter("movie_id is not null").groupBy(F.col("movie_id").cast("bigint").alias("movie_id")).agg(
        F.min("title").alias("title"))
    model = BiasModel(reg).fit(ratings)
    unexplained = model.baseline(ratings).withColumn("extra", F.col("rating") - F.col("baseline"))
    offset = F.sum("extra") / (F.count(F.lit(1)) + F.lit(reg))

    rated = ratings.select("user_id", "movie_id").distinct()
    liked = unexplained.join(movie_genres(movies).select("movie_id", "genre").distinct(), "movie_id").groupBy(
        "user_id", "genre").agg(offset.alias("liking"))
    taste = liked.groupBy("user_id").agg(F.max_by("genre", F.struct("liking", "genre")).alias("taste"))
    raters = (rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rated")).join(taste, "user_id", "left")
              .withColumn("taste", F.coalesce("taste", F.lit(""))))
    raters = spark.read.schema(raters.schema).parquet(write_table(raters, f"{work}/raters"))

    # One small row per genre.
    tastes = raters.groupBy("taste").agg(F.max("n_rated").alias("most")).collect()
    if not tastes:
        return spark.createDataFrame([], "user_id bigint, rank int, movie_id bigint, title string, score double")
    wanted = F.explode(F.array(*[F.struct(F.lit(r["taste"]).alias("taste"), F.lit(r["most"] + k).alias("most")) for r in tastes]))
    added = unexplained.join(raters.hint("merge"), "user_id").groupBy("taste", "movie_id").agg(offset.alias("added"))
    scored = (catalogue.withColumn("w", wanted).select("movie_id", "title", "w.*")
              .join(model.movie_bias, "movie_id", "left").join(added, ["taste", "movie_id"], "left")
              .withColumn("liking", F.coalesce("b_movie", F.lit(0.0)) + F.coalesce("added", F.lit(0.0))))
    best = Window.partitionBy("taste").orderBy(F.desc("liking"), F.asc("movie_id"))
    lists = scored.withColumn("position", F.row_number().over(best).cast("bigint")).filter("position <= most").select(
        "taste", "position", "movie_id", "title", "liking", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))

    # Many raters share a taste, so each entry is there once per salt.  Spark takes
    # a rater's entries for one row and would broadcast them all.
    entries = raters.select("user_id", "taste", F.pmod(F.hash("user_id"), F.lit(SALTS)).alias("salt"),
                            F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n_rated") + k)).alias("position"))
    unrated = entries.hint("merge").join(lists, ["taste", "position", "salt"]).join(rated, ["user_id", "movie_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy("position")
    top = unrated.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return top.join(model.user_bias, "user_id", "left").select(
        "user_id", "rank", "movie_id", "title",
        (F.lit(model.mu) + F.coalesce("b_user", F.lit(0.0)) + F.col("liking")).alias("score"))


# ---------------------------------------------------------------- reviews

def review_test_rows(review_id: Column) -> Column:
    """Held-out split of reviews: review ids ending in hex digit 0 or 1."""
    return F.lower(F.substring(review_id, -1, 1)).isin("0", "1")


def labelled_reviews(reviews: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Distinct reviews with a valid score and comment text: ``label`` is 1
    for scores 4 and 5, else 0; ``text`` is the title and message."""
    unique = reviews.distinct().withColumn("score", valid_score(F.col("review_score"), lo, hi))
    usable = unique.filter(F.col("score").isNotNull() & F.col("review_comment_message_en").isNotNull())
    return usable.select(
        "review_id", "order_id", (F.col("score") >= 4).cast("int").alias("label"),
        F.concat_ws(" ", F.col("review_comment_title_en"), F.col("review_comment_message_en"))
        .alias("text"))


def review_classifier_pipeline(features: int = 1 << 16, reg: float = 0.01,
                               iterations: int = 50) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}']+",
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           elasticNetParam=0.0, maxIter=iterations),
    ])


def review_score_classifier(reviews: DataFrame) -> DataFrame:
    """Train on reviews outside the held-out split and score the held-out
    ones: ``review_id, order_id, label, p_positive``."""
    data = labelled_reviews(reviews)
    test_rows = review_test_rows(F.col("review_id"))
    model = review_classifier_pipeline().fit(data.filter(~test_rows))
    scored = model.transform(data.filter(test_rows))
    return scored.select("review_id", "order_id", "label",
                         vector_to_array("probability")[1].alias("p_positive"))
