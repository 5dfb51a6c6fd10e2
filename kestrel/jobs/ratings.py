"""Runnable rating jobs: each takes ``(spark, data_dir)``, reads the tables
it needs from ``data_dir`` and returns the result DataFrame.  Jobs that also
write outputs put them under the session's work folder
(:func:`kestrel.session.job_dir`) and overwrite them on rerun."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.windows import number_rows
from kestrel.plans import ratings as plans
from kestrel.session import job_dir
from kestrel.sources.sinks import write_table, write_text_report
from kestrel.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines", ["line_id", "shard", "line"])


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies", ["movie_id", "title", "genres"])


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def _occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "occupations", ["occupation_id", "occupation"])


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.movie_rating_summary(_lines(spark, data_dir), _movies(spark, data_dir))


def top_rated_movie(spark: SparkSession, data_dir: str, min_ratings: int = 5) -> DataFrame:
    return plans.top_rated_movie(_lines(spark, data_dir), _movies(spark, data_dir), min_ratings)


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.genre_ratings(_lines(spark, data_dir), _movies(spark, data_dir))


def genre_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.genre_stage_counts(_lines(spark, data_dir), _movies(spark, data_dir))


def ratings_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.ratings_by_gender(_lines(spark, data_dir), _users(spark, data_dir),
                                   _movies(spark, data_dir))


def ratings_by_gender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie gender means as numbered text lines, also written as one file.

    Lines are numbered by a distributed sort (one row per movie can be many),
    then the numbered table is written and rendered to a single text file.
    """
    base = job_dir(spark, "ratings_by_gender_report")
    printed = plans.ratings_by_gender_printed(ratings_by_gender(spark, data_dir))
    numbered = number_rows(printed, plans.gender_report_order(), "line_no",
                           os.path.join(base, "staging"))
    out = write_table(numbered.select("movie_id", F.col("line_no").cast("int"), "line"),
                      os.path.join(base, "table"))
    result = spark.read.parquet(out)
    write_text_report(result, os.path.join(base, "text"), "line", [F.col("line_no")])
    return result


def ratings_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.ratings_by_age_band(_lines(spark, data_dir), _users(spark, data_dir),
                                     _movies(spark, data_dir))


def ratings_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.ratings_by_occupation(_lines(spark, data_dir), _users(spark, data_dir),
                                       _occupations(spark, data_dir))


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.ratings_by_year(_lines(spark, data_dir))


def gender_value_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.gender_value_ratings(_lines(spark, data_dir), _users(spark, data_dir))


def movie_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.movie_genres(_movies(spark, data_dir))


def rating_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.rating_reference_audit(_lines(spark, data_dir), _movies(spark, data_dir),
                                        _users(spark, data_dir))


def user_profile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.user_profile_audit(_users(spark, data_dir), _occupations(spark, data_dir))


def duplicate_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.duplicate_rating_lines(_lines(spark, data_dir))


def occupation_age_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.occupation_age_band_ratings(_lines(spark, data_dir), _users(spark, data_dir),
                                             _occupations(spark, data_dir))


def genre_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.genre_ratings_by_year(_lines(spark, data_dir), _movies(spark, data_dir))


def movie_distinct_raters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.movie_distinct_raters(_lines(spark, data_dir))


def genre_median_rating_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.genre_median_rating(_lines(spark, data_dir), _movies(spark, data_dir))


def rating_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.rating_line_audit(_lines(spark, data_dir))


def ingest_ratings(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the typed ratings table and the rejected lines under ``out_dir``,
    plus a one-row ``metrics`` table (lines, accepted, rejected).

    The lines are read once for each table, which takes less than keeping all of
    them; the counts come from the written tables, whose sum is every input line.
    All outputs are replaced on every run, so a rerun leaves no duplicates.
    Returns the ratings and rejected-lines table paths.
    """
    spark = lines.sparkSession
    accepted, rejected = plans.split_rating_lines(lines)
    accepted_path = write_table(accepted, os.path.join(out_dir, "ratings"))
    rejected_path = write_table(rejected, os.path.join(out_dir, "rejected_lines"))
    ok = spark.read.parquet(accepted_path).count()
    bad = spark.read.parquet(rejected_path).count()
    write_table(spark.createDataFrame([(ok + bad, ok, bad)],
                                      "lines bigint, accepted bigint, rejected bigint"),
                os.path.join(out_dir, "metrics"))
    return accepted_path, rejected_path


def ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted_path, _ = ingest_ratings(_lines(spark, data_dir), job_dir(spark, "ratings_ingest"))
    return spark.read.parquet(accepted_path)


def user_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.user_rating_activity(_lines(spark, data_dir))


def rating_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.rating_value_distribution(_lines(spark, data_dir))


def shard_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.shard_time_span(_lines(spark, data_dir))
