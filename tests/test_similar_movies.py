"""Similar movies against exact cosines of the whole matrix."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.plans.ratings import accepted_ratings
from kestrel.plans.similar_movies import GROUPS, movie_pairs, similar_movies
from kestrel.sources.tables import read_table


def exact(lines, min_raters: int) -> tuple[list[int], np.ndarray]:
    merged: dict[tuple, list] = {}
    for r in accepted_ratings(lines).select("user_id", "movie_id", "rating").collect():
        merged.setdefault((r["user_id"], r["movie_id"]), []).append(r["rating"])
    users, movies = (sorted({key[i] for key in merged}) for i in (0, 1))
    at = [{v: i for i, v in enumerate(ids)} for ids in (users, movies)]
    value = np.full((len(users), len(movies)), np.nan)
    for (u, m), ratings in merged.items():
        value[at[0][u], at[1][m]] = np.mean(ratings)
    count = (~np.isnan(value)).sum(1, keepdims=True)
    weight = np.nan_to_num((value - np.nanmean(value, 1, keepdims=True)) / np.sqrt(count))
    weight[np.abs(weight) < 1e-9] = 0
    norm = np.linalg.norm(weight, axis=0)
    kept = np.flatnonzero(((~np.isnan(value)).sum(0) >= min_raters) & (norm > 0))
    unit = weight[:, kept] / norm[kept]
    return [movies[i] for i in kept], unit.T @ unit


def check(lines, rows, k: int, min_raters: int) -> None:
    movies, cosine = exact(lines, min_raters)
    at = {m: i for i, m in enumerate(movies)}
    found: dict[int, list] = {m: [] for m in movies}
    for r in sorted(rows, key=lambda r: (r["movie_id"], r["rank"])):
        found[r["movie_id"]].append(r)
    for m, others in found.items():
        assert [r["rank"] for r in others] == list(range(1, min(k, len(movies) - 1) + 1))
        assert len({r["similar_movie_id"] for r in others} - {m}) == len(others)
        due = np.sort(np.delete(cosine[at[m]], at[m]))[::-1]
        values = [r["similarity"] for r in others]
        assert values == sorted(values, reverse=True)
        for r, best in zip(others, due):
            true = cosine[at[m], at[r["similar_movie_id"]]]
            assert abs(true - r["similarity"]) <= 0.02 and true >= best - 0.02


def test_close_to_exact_cosines(spark, sf_small):
    lines = read_table(spark, sf_small, "rating_lines")
    check(lines, similar_movies(lines).collect(), 10, 5)


@pytest.mark.parametrize("active", [2, 20, 300])
def test_very_active_raters_and_movies_only_they_rated(spark, active):
    # Made-up ratings: two raters of everything, many of a few movies, and some who rate all alike.
    rng = random.Random(active)
    rows = [(u, m, rng.randint(1, 10) / 2) for u in (1, 2) for m in range(90)]
    rows += [(u, m, rng.randint(1, 10) / 2) for u in range(3, 150) for m in rng.sample(range(60), rng.randint(1, 9))]
    rows += [(u, m, 4.0) for u in range(200, 206) for m in range(50, 90)] + [(7, 3, 1.0), (7, 3, 5.0)]
    text = [(i, "s", f"{u},{m},{r},1420076078") for i, (u, m, r) in enumerate(rows)]
    lines = spark.createDataFrame(text, "line_id long, shard string, line string")
    check(lines, similar_movies(lines, active=active).collect(), 10, 5)


def test_pairs_of_a_movie_lie_in_few_tasks(spark):
    # Made-up weights: movie 0 has a rater in common with each of 2,000 others.
    weights = spark.range(4000).selectExpr("id div 2 as user_id", "if(id % 2 = 0, 0, id) as movie_id", "0.5D as x",
                                           "false as active", "cast(null as int) as level")
    settings = {"spark.sql.shuffle.partitions": "300", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        pairs = movie_pairs(weights, 0.005).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {(r["a"], r["b"], r["similarity"]) for r in pairs} == {(0, b, 0.25) for b in range(1, 4000, 2)}
    assert len(pairs) == 2000 and len({r["task"] for r in pairs}) <= 2 * GROUPS


def test_no_ratings_no_movies(spark):
    assert similar_movies(spark.createDataFrame([], "line_id long, shard string, line string")).count() == 0
