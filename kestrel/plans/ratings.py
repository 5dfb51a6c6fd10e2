"""Movie-rating analyses.

Every analysis starts from the raw rating text lines (all shards read as one
input) and parses them with :func:`kestrel.functions.parsing.parse_rating_lines`.
Each one then keeps the lines whose needed fields parse, aggregates the fact
first and joins dimensions to the aggregate, so joins see one row per movie,
user or occupation rather than one per rating.  The per-movie analyses by
rater attribute (gender, age band) must join each rating to its rater; that
join is left to the planner, which picks broadcast or sort-merge from
measured sizes and splits a hot rater's partition across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import epoch_seconds_to_date
from kestrel.functions.numeric import format_decimal, round_exact
from kestrel.functions.parsing import parse_rating_lines, strip_edges
from kestrel.operators.aggregates import (
    count_by,
    distinct_count,
    labelled_counts,
    mean_count_by,
    mean_from_partials,
    partial_sums,
    pivot_mean,
    unpivot_one_row,
)
from kestrel.operators.joins import join_dimension, join_with_fallback
from kestrel.operators.windows import share_of_total

# Lower edges of the rater age bands: ages below 18, 18-34, 35-49, 50 and up.
DEFAULT_AGE_EDGES = (18, 35, 50)


# ---------------------------------------------------------------- inputs

def parsed_ratings(lines: DataFrame, *required: str) -> DataFrame:
    """Parsed rating lines whose ``required`` fields all parse."""
    parsed = parse_rating_lines(lines)
    for name in required:
        parsed = parsed.filter(F.col(name).isNotNull())
    return parsed


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per genre entry: ``movie_id, position, genre``.

    Genres are split on the literal ``|`` with no trimming, case folding or
    de-duplication; an empty element is the genre ``''``; NULL genres give
    no rows.
    """
    return (movies.filter(F.col("genres").isNotNull())
            .select("movie_id", F.posexplode(F.split("genres", r"\|", -1)).alias("pos", "genre"))
            .select("movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre"))


def age_band(age: Column, edges: Sequence[int] = DEFAULT_AGE_EDGES) -> Column:
    """Left-closed age band label (``0_18``, ``18_35``, ``35_50``, ``50_plus``).

    A NULL age stays NULL; there is deliberately no catch-all branch.
    """
    labels = age_band_labels(edges)
    expr = F.when(age < edges[0], F.lit(labels[0]))
    for i in range(1, len(edges)):
        expr = expr.when(age < edges[i], F.lit(labels[i]))
    return expr.when(age >= edges[-1], F.lit(labels[-1]))


def age_band_labels(edges: Sequence[int] = DEFAULT_AGE_EDGES) -> list[str]:
    bounds = [0, *edges]
    labels = [f"{lo}_{hi}" for lo, hi in zip(bounds, bounds[1:])]
    return labels + [f"{edges[-1]}_plus"]


def _titled(df: DataFrame, movies: DataFrame, how: str = "inner") -> DataFrame:
    return df.join(movies.select("movie_id", "title"), "movie_id", how)


# ---------------------------------------------------------------- per movie

def movie_rating_summary(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean (2 places) and count per rated movie, labelled with its title.

    Uses lines whose movie and rating parse.  Movies missing from
    ``movies`` (or with a NULL title) are labelled ``Movie <id>``.
    """
    ratings = parsed_ratings(lines, "movie_id", "rating")
    summary = mean_count_by(ratings, ["movie_id"], "rating")
    labelled = join_with_fallback(summary, movies, "movie_id", "title",
                                  F.concat(F.lit("Movie "), F.col("movie_id").cast("string")))
    return labelled.select("movie_id", "title", "avg_rating", "total_ratings")


def top_rated_movie(lines: DataFrame, movies: DataFrame, min_ratings: int = 5) -> DataFrame:
    """The best movie with at least ``min_ratings`` ratings: highest rounded
    mean, then most ratings, then lowest id.  No row when none qualifies."""
    summary = movie_rating_summary(lines, movies)
    return (summary.filter(F.col("total_ratings") >= min_ratings)
            .orderBy(F.desc("avg_rating"), F.desc("total_ratings"), F.asc("movie_id"))
            .limit(1))


def ratings_by_gender(lines: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie, the mean rating of raters whose gender is exactly ``M`` and
    of everyone else (``m``, ``X`` and NULL included), labelled with the title."""
    ratings = parsed_ratings(lines, "user_id", "movie_id", "rating")
    rated = join_dimension(ratings.select("user_id", "movie_id", "rating"),
                           users.select("user_id", "gender"), "user_id")
    male = F.col("gender").eqNullSafe("M")
    means = rated.groupBy("movie_id").agg(
        round_exact(F.avg(F.when(male, F.col("rating")))).alias("male_avg"),
        round_exact(F.avg(F.when(~male, F.col("rating")))).alias("female_avg"),
    )
    return _titled(means, movies).select("movie_id", "title", "male_avg", "female_avg")


def ratings_by_gender_lines(by_gender: DataFrame) -> DataFrame:
    """Report lines ``<title>: M <male> | F <female>`` with ``NA`` for a
    missing side; numbered by the printed title (code-point order), then id.

    The result is one line per movie and is written as a single file, so the
    numbering window runs over the aggregated rows only.
    """
    w = Window.orderBy(*gender_report_order())
    return (ratings_by_gender_printed(by_gender)
            .withColumn("line_no", F.row_number().over(w).cast("int"))
            .select("movie_id", "line_no", "line"))


def ratings_by_gender_printed(by_gender: DataFrame) -> DataFrame:
    """The report text per movie (``movie_id, printed_title, line``), not yet numbered."""
    title = F.coalesce(F.col("title"), F.concat(F.lit("Movie "), F.col("movie_id").cast("string")))
    line = F.concat(title, F.lit(": M "), _two_places_or_na(F.col("male_avg")),
                    F.lit(" | F "), _two_places_or_na(F.col("female_avg")))
    return by_gender.select("movie_id", title.alias("printed_title"), line.alias("line"))


def gender_report_order() -> list[Column]:
    """Printed title in code-point (UTF-8 byte) order, then movie id."""
    return [F.col("printed_title"), F.col("movie_id")]


def _two_places_or_na(c: Column) -> Column:
    return F.coalesce(format_decimal(c, "0.00"), F.lit("NA"))


def ratings_by_age_band(lines: DataFrame, users: DataFrame, movies: DataFrame,
                        edges: Sequence[int] = DEFAULT_AGE_EDGES) -> DataFrame:
    """Per movie, the mean rating within each left-closed rater age band.

    All band columns are always present; a rater with a NULL age joins no
    band but still makes the movie appear.
    """
    ratings = parsed_ratings(lines, "user_id", "movie_id", "rating")
    rated = join_dimension(ratings.select("user_id", "movie_id", "rating"),
                           users.select("user_id", "age"), "user_id")
    banded = rated.withColumn("band", age_band(F.col("age"), edges))
    means = pivot_mean(banded, ["movie_id"], "band", age_band_labels(edges), "rating")
    cols = ["movie_id", "title"] + [f"avg_{lab}" for lab in age_band_labels(edges)]
    return _titled(means, movies).select(*cols)


def gender_value_ratings(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Per movie and stored gender value (``M``, ``m``, ``X`` and NULL apart),
    the mean rating and count.  The movie need not be in ``movies``."""
    ratings = parsed_ratings(lines, "user_id", "movie_id", "rating")
    rated = join_dimension(ratings.select("user_id", "movie_id", "rating"),
                           users.select("user_id", "gender"), "user_id")
    return mean_count_by(rated, ["movie_id", "gender"], "rating").select(
        "movie_id", "gender", "avg_rating", "total_ratings")


def movie_distinct_raters(lines: DataFrame, relative_error: float | None = None) -> DataFrame:
    """Number of distinct raters per movie; repeated lines add no raters.

    Exact unless ``relative_error`` asks for a HyperLogLog++ sketch (see
    :func:`kestrel.operators.aggregates.distinct_count`): with one group per
    movie, dense per-movie sketches would outweigh the (movie, user) pairs.
    """
    ratings = parsed_ratings(lines, "user_id", "movie_id", "rating")
    return ratings.groupBy("movie_id").agg(
        distinct_count("user_id", relative_error).alias("approx_raters"))


# ---------------------------------------------------------------- per genre

def genre_ratings(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre, the unweighted mean of its movies' mean ratings.

    Each movie entry weighs the same whatever its rating count; a genre
    listed twice for a movie counts that movie twice.  Movies absent from
    ``movies`` or with NULL genres are dropped.
    """
    ratings = parsed_ratings(lines, "movie_id", "rating")
    movie_means = ratings.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    entries = movie_means.join(movie_genres(movies), "movie_id")
    return entries.groupBy("genre").agg(round_exact(F.avg("movie_mean")).alias("avg_rating"))


def genre_ratings_by_year(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Per UTC year and genre, the unweighted mean of (movie, year) means."""
    ratings = parsed_ratings(lines, "movie_id", "rating", "rated_at")
    dated = ratings.withColumn("year", F.year(epoch_seconds_to_date(F.col("rated_at"))))
    means = (dated.filter(F.col("year").isNotNull())
             .groupBy("movie_id", "year").agg(F.avg("rating").alias("movie_mean")))
    entries = means.join(movie_genres(movies), "movie_id")
    return entries.groupBy("year", "genre").agg(
        round_exact(F.avg("movie_mean")).alias("avg_rating")).select(
        F.col("year").cast("int"), "genre", "avg_rating")


def genre_median_rating(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Median rating per genre over all ratings of its movies.

    Ratings are first counted per (movie, rating value), then those counts
    are summed per (genre, value): a genre's histogram has one row per
    distinct rating value, however many ratings it holds.  The median is the
    smallest value whose cumulative count reaches half the genre's ratings,
    which is exact, so it also meets any rank tolerance.
    """
    ratings = parsed_ratings(lines, "movie_id", "rating")
    per_value = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    hist = (per_value.join(movie_genres(movies), "movie_id")
            .groupBy("genre", "rating").agg(F.sum("n").alias("n")))
    by_value = Window.partitionBy("genre").orderBy("rating")
    whole = Window.partitionBy("genre")
    ranked = (hist.withColumn("cum", F.sum("n").over(
                by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("total", F.sum("n").over(whole)))
    half = F.col("total") / F.lit(2.0)
    return (ranked.filter((F.col("cum") >= half) & ((F.col("cum") - F.col("n")) < half))
            .select("genre", F.col("rating").alias("median_rating")))


def genre_stage_counts(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Row counts at each stage of the genre job, to show where rows drop out:
    lines, ratings, rated_movies, catalog_movies, matched_movies,
    movie_genre_entries, genres.

    Each input is read once: the lines become one row per movie id (NULL for lines
    without a parsable movie) with its line and rating counts, which is joined with
    the catalogue, and one aggregate over the movies' genre entries counts all stages.
    """
    parsed = parse_rating_lines(lines)
    valid = F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
    per_movie = parsed.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_lines"), F.count_if(valid).alias("_ratings"))
    catalog = movies.filter(F.col("genres").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.flatten(F.collect_list(F.split("genres", r"\|", -1))).alias("_genres"))
    entries = per_movie.join(catalog, "movie_id", "full").select(
        "_lines", "_ratings", "_copies", F.posexplode_outer("_genres").alias("_pos", "_genre"))
    # Counts of a movie stand at its first entry.
    first, rated = F.coalesce(F.col("_pos"), F.lit(0)) == 0, F.col("_ratings") > 0
    stages = {
        "lines": F.sum(F.when(first, F.col("_lines"))),
        "ratings": F.sum(F.when(first, F.col("_ratings"))),
        "rated_movies": F.count_if(first & rated),
        "catalog_movies": F.sum(F.when(first, F.col("_copies"))),
        "matched_movies": F.count_if(first & rated & F.col("_genre").isNotNull()),
        "movie_genre_entries": F.count_if(rated & F.col("_genre").isNotNull()),
        "genres": F.count_distinct(F.when(rated, F.col("_genre"))),
    }
    counts = entries.agg(*[F.coalesce(c, F.lit(0)).alias(f"c{i}") for i, c in enumerate(stages.values())])
    return unpivot_one_row(counts, list(stages), "stage", "row_count")


# ---------------------------------------------------------------- per rater group

def ratings_by_occupation(lines: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Mean rating and count over all ratings given by each occupation.

    Ratings of unknown users, or of users whose occupation is NULL or not in
    ``occupations``, are dropped.  The movie need not exist.  Ratings are
    first summed per user (map-side combined), so the join to ``users`` sees
    one row per rater however many ratings a rater gave.
    """
    ratings = parsed_ratings(lines, "user_id", "movie_id", "rating")
    per_user = partial_sums(ratings, ["user_id"], "rating")
    rated = join_dimension(per_user, users.select("user_id", "occupation_id"), "user_id")
    per_occupation = rated.groupBy("occupation_id").agg(
        round_exact(mean_from_partials(F.sum("_sum"), F.sum("_n"))).alias("avg_rating"),
        F.sum("_n").alias("total_ratings"))
    return join_dimension(per_occupation, occupations.select("occupation_id", "occupation"),
                          "occupation_id").select(
        "occupation_id", "occupation", "avg_rating", "total_ratings")


def occupation_age_band_ratings(lines: DataFrame, users: DataFrame, occupations: DataFrame,
                                edges: Sequence[int] = DEFAULT_AGE_EDGES) -> DataFrame:
    """Mean rating and count per occupation and rater age band (ratings
    summed per user before the join, as in :func:`ratings_by_occupation`)."""
    ratings = parsed_ratings(lines, "user_id", "movie_id", "rating")
    per_user = partial_sums(ratings, ["user_id"], "rating")
    rated = join_dimension(per_user, users.filter(F.col("age").isNotNull())
                           .select("user_id", "occupation_id", "age"), "user_id")
    banded = rated.withColumn("band", age_band(F.col("age"), edges))
    grouped = banded.groupBy("occupation_id", "band").agg(
        round_exact(mean_from_partials(F.sum("_sum"), F.sum("_n"))).alias("avg_rating"),
        F.sum("_n").alias("total_ratings"))
    return join_dimension(grouped, occupations.select("occupation_id", "occupation"),
                          "occupation_id").select(
        "occupation_id", "occupation", "band", "avg_rating", "total_ratings")


def ratings_by_year(lines: DataFrame) -> DataFrame:
    """Count and mean rating per UTC calendar year of the rating time, by year.

    Needs at least four fields with parsing rating and epoch; epochs whose
    year falls outside 1-9999 (millisecond values, for instance) are dropped.
    """
    ratings = parsed_ratings(lines, "rating", "rated_at")
    dated = (ratings.withColumn("year", F.year(epoch_seconds_to_date(F.col("rated_at"))))
             .filter(F.col("year").isNotNull()))
    out = dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("total_ratings"),
        round_exact(F.avg("rating")).alias("avg_rating"))
    return out.select(F.col("year").cast("int"), "total_ratings", "avg_rating").orderBy("year")


def rating_value_distribution(lines: DataFrame) -> DataFrame:
    """Ratings and share (2 places) per rating value, over the lines whose
    movie and rating parse (the ratings the per-movie means use), by value."""
    ratings = parsed_ratings(lines, "movie_id", "rating")
    counted = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("ratings"))
    return share_of_total(counted, "ratings").orderBy("rating")


def user_rating_activity(lines: DataFrame) -> DataFrame:
    """Per rater, over accepted lines: ratings, distinct movies, mean rating
    (2 places) and the first and last UTC day rated (epochs outside years
    1-9999 give no day)."""
    ratings = parsed_ratings(lines, "user_id", "movie_id", "rating", "rated_at")
    dated = ratings.withColumn("day", epoch_seconds_to_date(F.col("rated_at")))
    return dated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("movie_id").alias("movies"),
        round_exact(F.avg("rating")).alias("avg_rating"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))


# ---------------------------------------------------------------- audits

def shard_time_span(lines: DataFrame) -> DataFrame:
    """Per shard: lines, accepted lines, and the first and last UTC day rated
    among accepted lines (epochs outside years 1-9999 give no day), to see
    which period each shard covers."""
    parsed = parse_rating_lines(lines)
    ok = F.col("outcome") == "ok"
    day = F.when(ok, epoch_seconds_to_date(F.col("rated_at")))
    return parsed.groupBy("shard").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("accepted"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"))


def rating_line_audit(lines: DataFrame) -> DataFrame:
    """Lines per shard and parse outcome (``ok`` or the first failing reason)."""
    parsed = parse_rating_lines(lines)
    return count_by(parsed, ["shard", "outcome"], "lines")


def rating_reference_audit(lines: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Parsed ratings pointing to a movie or user missing from the dimensions:
    rows ``unknown_movie`` and ``unknown_user`` with rating and distinct-id
    counts.  Ratings are counted per id first, so each anti-join sees one row
    per id and a hot id costs nothing extra."""
    ratings = parsed_ratings(lines, "user_id", "movie_id", "rating").select("user_id", "movie_id")

    def missing(key: str, dim: DataFrame, name: str) -> DataFrame:
        per_id = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        orphans = per_id.join(dim.select(key), key, "left_anti")
        return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("ratings"),
                           F.count(F.lit(1)).alias("distinct_ids")).select(
            F.lit(name).alias("check"), "ratings", "distinct_ids")

    return missing("movie_id", movies, "unknown_movie").unionByName(
        missing("user_id", users, "unknown_user"))


def user_profile_audit(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """User rows failing each profile check (a row may fail several)."""
    known = occupations.select("occupation_id", F.lit(True).alias("_known"))
    checked = users.join(known, "occupation_id", "left")
    checks = {
        "gender_not_mf": ~F.coalesce(F.col("gender").isin("M", "F"), F.lit(False)),
        "age_invalid": ~F.coalesce(F.col("age").between(1, 120), F.lit(False)),
        "occupation_unknown": F.col("_known").isNull(),
        "zip_not_five_digits": ~F.coalesce(F.col("zip_code").rlike(r"^[0-9]{5}\z"), F.lit(False)),
    }
    return labelled_counts(checked, checks, "check", "users")


def duplicate_rating_lines(lines: DataFrame) -> DataFrame:
    """Stripped line texts that occur on two or more rows, with the number of
    copies, the first line id and the number of shards they appear in."""
    stripped = (lines.select(strip_edges(F.col("line")).alias("text"), "line_id", "shard")
                .filter(F.col("text") != ""))
    grouped = stripped.groupBy("text").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("line_id").alias("first_line_id"),
        F.count_distinct("shard").alias("shards"))
    return grouped.filter(F.col("copies") >= 2).select(
        F.col("text").alias("line"), "copies", "first_line_id", "shards")


# ---------------------------------------------------------------- ingest

INGEST_COLUMNS = ("line_id", "shard", "user_id", "movie_id", "rating", "rated_at")


def split_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted typed ratings and rejected lines (with their reason).

    A line is accepted when it has four or more fields and user, movie and
    epoch are whole numbers fitting a long and the rating parses.  Accepted
    plus rejected is every line.
    """
    return split_parsed_lines(parse_rating_lines(lines))


def split_parsed_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`split_rating_lines` on lines already parsed."""
    accepted = parsed.filter(F.col("outcome") == "ok").select(*INGEST_COLUMNS)
    rejected = (parsed.filter(F.col("outcome") != "ok")
                .select("line_id", "shard", "line", F.col("outcome").alias("reason")))
    return accepted, rejected


def accepted_ratings(lines: DataFrame) -> DataFrame:
    """Only the accepted, typed ratings of :func:`split_rating_lines`."""
    return split_rating_lines(lines)[0]
