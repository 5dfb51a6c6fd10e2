"""Movies that the same people rate most alike.

A rater's weight for a movie is how far they rate it above their own mean, over the
square root of the number of movies they rated.  Two movies are as similar as the
cosine of their weights.  Movies meet through common raters, so a rater of n movies
gives n² / 2 pairs.  For raters of very many movies that would be all pairs there are,
while their small weights hardly change any of them: a pair meets through such raters
only if these could matter by more than a set error.
"""

from __future__ import annotations

from math import floor, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.windows import number_rows
from kestrel.plans.ratings import accepted_ratings
from kestrel.session import job_dir
from kestrel.sources.sinks import write_table

# Raters of more movies than this are very active.
ACTIVE = 300
# Pairs of very active raters are dealt to this many tasks each.
SALTS = 16
# Pairs are dealt by the groups of both movies, so that those of one movie lie in at
# most twice as many tasks as there are groups, however many pairs there are.
GROUPS = 16
ZERO = 1e-9


def rating_weights(lines: DataFrame, min_raters: int, active: int = ACTIVE) -> DataFrame:
    """``user_id, movie_id, x, active, level`` for all non-zero weights of movies with
    enough raters, scaled to length 1 per movie.

    The part of a movie's weights that comes from very active raters is at most
    2^-``level`` long."""
    rated = accepted_ratings(lines).groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"))
    raters = rated.groupBy("user_id").agg(F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("n"))
    weight = (F.col("rating") - F.col("mean")) / F.sqrt("n")
    weighted = rated.join(raters, "user_id").select(
        "user_id", "movie_id", F.when(F.abs(weight) > ZERO, weight).otherwise(0.0).alias("w"), (F.col("n") > active).alias("active"))
    square = F.col("w") * F.col("w")
    movies = weighted.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("raters"), F.sqrt(F.sum(square)).alias("norm"),
        F.sqrt(F.sum(F.when(F.col("active"), square).otherwise(0.0))).alias("part"))
    movies = movies.filter((F.col("raters") >= min_raters) & (F.col("norm") > 0))
    level = F.when(F.col("part") > 0, F.greatest(F.lit(0), F.floor(-F.log2(F.col("part") / F.col("norm"))).cast("int")))
    return weighted.filter("w <> 0").join(movies, "movie_id").select(
        "user_id", "movie_id", (F.col("w") / F.col("norm")).alias("x"), "active", level.alias("level"))


def movie_pairs(weights: DataFrame, error: float) -> DataFrame:
    """``a, b, similarity`` (a < b) for the movies that share a rater, each at most
    ``error`` off; pairs that are not there are at most that far from 0."""
    usual = weights.filter("not active").select("user_id", "movie_id", "x")
    first, second = (usual.select("user_id", F.col("movie_id").alias(m), F.col("x").alias(f"x_{m}")) for m in "ab")
    pairs = first.join(second, "user_id")

    # Levels k and l need no pair if 2^-(k + l) is within the error.
    most = floor(log2(1 / error))
    busy = weights.filter(F.col("active") & (F.col("level") <= most))
    own = busy.select("user_id", F.explode(F.sequence(F.lit(0), F.lit(most) - F.col("level"))).alias("other"),
                      F.pmod(F.hash("movie_id"), F.lit(SALTS)).alias("salt"), F.col("movie_id").alias("a"), F.col("x").alias("x_a"))
    others = busy.select("user_id", F.col("level").alias("other"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
                         F.col("movie_id").alias("b"), F.col("x").alias("x_b"))
    busy_pairs = own.join(others, ["user_id", "other", "salt"])
    cell = F.pmod(F.hash("a"), F.lit(GROUPS)) * GROUPS + F.pmod(F.hash("b"), F.lit(GROUPS))
    columns = [cell.alias("cell"), "a", "b", (F.col("x_a") * F.col("x_b")).alias("x")]
    # Few pairs meet twice in one task: summing them before they are dealt would only spill.
    return (pairs.filter("a < b").select(*columns).unionByName(busy_pairs.filter("a < b").select(*columns))
            .repartition("cell").groupBy("cell", "a", "b").agg(F.sum("x").alias("similarity")).drop("cell"))


def similar_movies(lines: DataFrame, k: int = 10, min_raters: int = 5, error: float = 0.005,
                   active: int = ACTIVE) -> DataFrame:
    """``movie_id, rank, similar_movie_id, similarity``: the ``k`` most similar others of
    each movie that ``min_raters`` people rated and somebody not just as their average.

    Similarities are at most ``error`` off.  A movie without enough similar ones gets
    movies that nobody rated along with it, at similarity 0.
    """
    spark = lines.sparkSession
    work = job_dir(spark, "similar_movies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, f"{work}/{name}"))

    weights = stored(rating_weights(lines, min_raters, active), "weights")
    pairs = stored(movie_pairs(weights, error), "pairs")
    both = pairs.select(F.col("a").alias("movie_id"), F.col("b").alias("other"), "similarity").unionByName(
        pairs.select(F.col("b").alias("movie_id"), F.col("a").alias("other"), "similarity"))

    # Among the first n + k + 1 movies, at least k are neither the movie nor one of its n partners.
    movies = weights.select("movie_id").distinct()
    partners = both.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("similarity") >= 0).alias("alike"))
    lacking = stored(movies.join(partners, "movie_id", "left").filter(F.coalesce("alike", F.lit(0)) < k).select(
        "movie_id", (F.coalesce("n", F.lit(0)) + k + 1).alias("places")), "lacking")
    theirs = both.join(lacking.select("movie_id"), "movie_id", "left_semi")
    listed = number_rows(movies.select(F.col("movie_id").alias("other")), [F.col("other")], "place", f"{work}/places")
    places = lacking.select("movie_id", F.explode(F.sequence(F.lit(1).cast("bigint"), "places")).alias("place"))
    strangers = places.hint("merge").join(listed, "place").filter("movie_id <> other").select("movie_id", "other").join(
        theirs.select("movie_id", "other"), ["movie_id", "other"], "left_anti")

    # The others have k partners that are no less alike than strangers.
    likely = both.filter("similarity >= 0").unionByName(theirs.filter("similarity < 0"))
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "other")
    ranked = likely.unionByName(strangers.withColumn("similarity", F.lit(0.0))).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("movie_id", "rank", F.col("other").alias("similar_movie_id"), "similarity")
