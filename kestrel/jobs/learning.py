"""Runnable model jobs taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans import learning
from kestrel.plans import similar_movies as similar
from kestrel.sources.tables import read_table


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "rating_lines", ["line_id", "shard", "line"])
    return learning.rating_prediction(lines)


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "rating_lines", ["line_id", "shard", "line"])
    movies = read_table(spark, data_dir, "movies", ["movie_id", "title", "genres"])
    return learning.movie_recommendations(lines, movies)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar.similar_movies(read_table(spark, data_dir, "rating_lines", ["line_id", "shard", "line"]))


def review_score_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.review_score_classifier(read_table(spark, data_dir, "order_reviews"))
