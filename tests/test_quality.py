"""Queries whose answers are estimates or learned: checked against exact
computations (DuckDB or plain Python) and held-out accuracy laws."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from kestrel.jobs.registry import QUERIES
from kestrel.plans import learning
from kestrel.plans.ratings_sql import PARSED_RATINGS
from kestrel.plans.frames_sql import PARSED_FRAMES
from kestrel.sources.tables import read_table
from tests.compare import duck


def test_distinct_raters_within_five_percent(spark, sf_small):
    got = {r["movie_id"]: r["approx_raters"]
           for r in QUERIES["movie_distinct_raters_approx"](spark, sf_small).collect()}
    exact = dict(duck(sf_small).execute(PARSED_RATINGS + """
        select movie_id, count(distinct user_id) from parsed
        where user_id is not null and movie_id is not null and rating is not null group by 1
    """).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_distinct_customers_within_two_percent(spark, sf_small):
    got = {r["country"]: r["approx_customers"]
           for r in QUERIES["country_distinct_customers_approx"](spark, sf_small).collect()}
    exact = dict(duck(sf_small).execute("""
        select customer_country, count(distinct customer_trx_id) from customer_list
        where customer_trx_id is not null group by 1
    """).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.02 * exact[c] for c in exact)


def _rank_ok(values, pick, q):
    """``pick`` occurs in ``values`` at a rank within 1% of n from q * n."""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == pick]
    return bool(ranks) and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_genre_median_rank_tolerance(spark, sf_small):
    got = {r["genre"]: r["median_rating"]
           for r in QUERIES["genre_median_rating_approx"](spark, sf_small).collect()}
    rows = duck(sf_small).execute(PARSED_RATINGS + """
        select g.genre, p.rating from parsed p join genre_entries g on p.movie_id = g.movie_id
        where p.movie_id is not null and p.rating is not null
    """).fetchall()
    by_genre = {}
    for genre, rating in rows:
        by_genre.setdefault(genre, []).append(rating)
    assert set(got) == set(by_genre)
    assert all(_rank_ok(by_genre[g], got[g], 0.5) for g in by_genre)


def test_arrival_delay_percentiles(spark, sf_small):
    got = {r["camera_id"]: r for r in QUERIES["frame_arrival_delay_approx"](spark, sf_small).collect()}
    rows = duck(sf_small).execute(PARSED_FRAMES + """
        select camera_id, epoch_us(received_at) / 1e6 - timestamp from kept where timestamp is not null
    """).fetchall()
    by_camera = {}
    for camera, delay in rows:
        by_camera.setdefault(camera, []).append(delay)
    assert set(got) == set(by_camera)
    for camera, delays in by_camera.items():
        row = got[camera]
        assert row["frames"] == len(delays)
        assert row["max_delay"] == pytest.approx(max(delays), abs=1e-6)
        close = [d for d in delays if abs(d - row["p50_delay"]) < 1e-6]
        assert close and _rank_ok(delays, close[0], 0.5)
        close = [d for d in delays if abs(d - row["p95_delay"]) < 1e-6]
        assert close and _rank_ok(delays, close[0], 0.95)


def test_rating_prediction_beats_mean_by_ten_percent(spark, sf_small):
    pred = QUERIES["rating_prediction"](spark, sf_small)
    lines = read_table(spark, sf_small, "rating_lines")
    accepted = learning.accepted_ratings(lines)
    mu = accepted.filter(~learning.rating_test_rows(F.col("line_id"))).agg(F.avg("rating")).first()[0]
    r = pred.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("predicted"), 2))).alias("model"),
                 F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mu), 2))).alias("mean"),
                 F.count(F.lit(1)).alias("n"), F.min("predicted").alias("lo"),
                 F.max("predicted").alias("hi")).first()
    assert r["n"] == accepted.filter(learning.rating_test_rows(F.col("line_id"))).count()
    assert r["model"] <= 0.9 * r["mean"]
    assert 0.5 <= r["lo"] and r["hi"] <= 5.0 and math.isfinite(r["model"])


def test_unknown_users_and_movies_still_get_predictions(spark):
    train = spark.createDataFrame(
        [(i, u, m, float(1 + (u + m) % 5), 1) for i, (u, m) in
         enumerate((u, m) for u in range(1, 30) for m in range(1, 12))],
        "line_id bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint")
    model = learning.RatingModel().fit(train)
    pairs = spark.createDataFrame([(1, 1), (999, 1), (1, 999), (999, 999), (5_000_000_000, 2)],
                                  "user_id bigint, movie_id bigint")
    out = model.predict(pairs).collect()
    assert len(out) == 5
    assert all(0.5 <= r["predicted"] <= 5.0 for r in out)


def test_review_classifier_auc(spark, sf_small):
    scored = QUERIES["review_score_classifier"](spark, sf_small)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_positive", labelCol="label").evaluate(scored)
    assert auc >= 0.9
    ids = [r["review_id"] for r in scored.select("review_id").collect()]
    assert ids and all(i[-1].lower() in "01" for i in ids)
    assert scored.filter((F.col("p_positive") < 0) | (F.col("p_positive") > 1)).count() == 0


def test_recommendations_are_unrated_catalogue_movies(spark, sf_tiny):
    recs = QUERIES["movie_recommendations"](spark, sf_tiny)
    lines = read_table(spark, sf_tiny, "rating_lines")
    movies = read_table(spark, sf_tiny, "movies")
    rated = learning.accepted_ratings(lines).select("user_id", "movie_id").distinct()
    assert recs.join(rated, ["user_id", "movie_id"]).count() == 0
    assert recs.join(movies, "movie_id", "left_anti").count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"),
                                           F.count_distinct("movie_id").alias("d"))
    catalogue = movies.count()
    for r in per_user.collect():
        assert r["n"] == r["top"] == r["d"] <= 10
    assert per_user.count() > 0
    assert recs.filter(F.col("rank") == 10).count() > 0 or catalogue <= 10


def test_sketch_option_stays_in_band(spark, sf_small):
    from kestrel.plans.commerce import distinct_customers_by_country
    from kestrel.plans.ratings import movie_distinct_raters

    customers = read_table(spark, sf_small, "customer_list")
    exact = {r["country"]: r["approx_customers"] for r in distinct_customers_by_country(customers).collect()}
    sketch = {r["country"]: r["approx_customers"]
              for r in distinct_customers_by_country(customers, 0.005).collect()}
    assert all(abs(sketch[c] - exact[c]) <= 0.02 * exact[c] for c in exact)
    lines = read_table(spark, sf_small, "rating_lines")
    exact = {r["movie_id"]: r["approx_raters"] for r in movie_distinct_raters(lines).collect()}
    sketch = {r["movie_id"]: r["approx_raters"] for r in movie_distinct_raters(lines, 0.01).collect()}
    assert all(abs(sketch[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_recommendations_follow_taste_and_reach_every_rater(spark):
    big = 5_000_000_000  # ids may exceed 32 bits
    # Made-up ratings: odd raters like A and dislike B, even ones the reverse; one rates unlisted movies only.
    lines = [f"{big + u},{big + m},{5 if (u + m) % 2 else 1},1000000000" for u in range(40) for m in range(30)
             if (u * 7 + m * 3) % 5 < 2] + [f"{big + 99},77,4,1000000000"]
    table = spark.createDataFrame([(i, 0, t) for i, t in enumerate(lines)], "line_id long, shard int, line string")
    movies = spark.createDataFrame([(big + m, f"M{m}", "A" if m % 2 == 0 else "B") for m in range(30)],
                                   "movie_id long, title string, genres string")
    got = {}
    for r in learning.movie_recommendations(table, movies, k=5).collect():
        got.setdefault(r["user_id"] - big, {})[r["rank"]] = r["movie_id"] - big
    assert set(got) == {*range(40), 99} and all(sorted(g) == [1, 2, 3, 4, 5] for g in got.values())
    assert all((u * 7 + m * 3) % 5 >= 2 for u in range(40) for m in got[u].values())
    assert all((u + m) % 2 for u in range(40) for m in got[u].values())
    assert learning.movie_recommendations(table.limit(0), movies).count() == 0
