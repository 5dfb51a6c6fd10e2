"""Rating analyses on small hand-made tables that hit each edge case."""

import pytest
from pyspark.sql import functions as F

from kestrel.functions.numeric import round_exact
from kestrel.functions.parsing import REJECT_REASONS
from kestrel.plans import ratings as plans

MOVIES = [(1, "Alpha", "Drama|Crime"), (2, "Beta", "Drama"), (3, "Gamma", "Comedy")]
USERS = [(1, "M", 17, 1, "00501"), (2, "F", 18, 1, "00502"), (3, "X", 35, 2, "00503"),
         (4, "M", 50, 9, "00504")]
OCCUPATIONS = [(1, "Baker"), (2, "Pilot"), (3, "Tailor")]
LINES = ["1,1,2.0,1577836799", "2,1,3.0,1577836800", "3,1,4.0,1577836800", "4,1,3.5,1577836800",
         "2,2,5.0,1609459200", "2,2,5.0,1609459200", "7,99,1.0,oops"]


@pytest.fixture(scope="module")
def tables(spark):
    lines = spark.createDataFrame([(i, "ratings_1.txt", t) for i, t in enumerate(LINES)],
                                  "line_id bigint, shard string, line string")
    movies = spark.createDataFrame(MOVIES, "movie_id bigint, title string, genres string")
    users = spark.createDataFrame(
        USERS, "user_id bigint, gender string, age int, occupation_id bigint, zip_code string")
    occupations = spark.createDataFrame(OCCUPATIONS, "occupation_id bigint, occupation string")
    return lines, movies, users, occupations


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_movie_summary_rounds_exact_binary_half_even(tables):
    lines, movies, _, _ = tables
    out = plans.movie_rating_summary(lines, movies)
    assert rows(out, "title", "avg_rating", "total_ratings") == [
        ("Alpha", 3.12, 4), ("Beta", 5.0, 2), ("Movie 99", 1.0, 1)]


@pytest.mark.parametrize("min_ratings,expected", [(5, []), (3, ["Alpha"]), (2, ["Beta"])])
def test_top_rated_movie_threshold_is_inclusive(tables, min_ratings, expected):
    lines, movies, _, _ = tables
    out = plans.top_rated_movie(lines, movies, min_ratings)
    assert [r["title"] for r in out.collect()] == expected


def test_genre_mean_is_unweighted_mean_of_movie_means(tables):
    lines, movies, _, _ = tables
    assert rows(plans.genre_ratings(lines, movies), "genre", "avg_rating") == [
        ("Crime", 3.12), ("Drama", 4.06)]


def test_gender_split_counts_everything_but_M_as_female(tables):
    lines, movies, users, _ = tables
    out = plans.ratings_by_gender(lines, users, movies)
    assert rows(out, "title", "male_avg", "female_avg") == [("Alpha", 2.75, 3.5), ("Beta", None, 5.0)]


def test_gender_report_prints_na_and_numbers_lines(tables):
    lines, movies, users, _ = tables
    out = plans.ratings_by_gender_lines(plans.ratings_by_gender(lines, users, movies))
    assert rows(out, "line_no", "line") == [(1, "Alpha: M 2.75 | F 3.50"), (2, "Beta: M NA | F 5.00")]


def test_age_bands_are_left_closed(tables):
    lines, movies, users, _ = tables
    out = plans.ratings_by_age_band(lines, users, movies)
    assert rows(out, "title", "avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus") == [
        ("Alpha", 2.0, 3.0, 4.0, 3.5), ("Beta", None, 5.0, None, None)]


def test_occupation_drops_unknown_codes(tables):
    lines, _, users, occupations = tables
    out = plans.ratings_by_occupation(lines, users, occupations)
    assert rows(out, "occupation", "avg_rating", "total_ratings") == [("Baker", 3.75, 4), ("Pilot", 4.0, 1)]


def test_year_uses_utc_and_drops_bad_epochs(tables):
    lines, _, _, _ = tables
    out = plans.ratings_by_year(lines)
    assert [tuple(r) for r in out.collect()] == [(2019, 1, 2.0), (2020, 3, 3.5), (2021, 2, 5.0)]


def test_genre_pairs_keep_empty_and_repeated_elements(spark):
    movies = spark.createDataFrame(
        [(1, "x", "Drama|Comedy|Drama"), (2, "y", "Crime|"), (3, "z", None), (4, "w", ""),
         (5, "v", "(no genres listed)")], "movie_id bigint, title string, genres string")
    out = plans.movie_genres(movies)
    assert rows(out, "movie_id", "position", "genre") == [
        (1, 1, "Drama"), (1, 2, "Comedy"), (1, 3, "Drama"), (2, 1, "Crime"), (2, 2, ""),
        (4, 1, ""), (5, 1, "(no genres listed)")]


# Invented dirty lines, one per parse rule.
DIRTY = [
    ("user_id,movie_id,rating,timestamp", "bad_user"),
    (" \t586,1550,4.0,1420076078\r", "ok"),
    ("586,1550,4,1420076078", "ok"),
    ("586,1550,4.0,1420076078,extra", "ok"),
    ("586,1550,4.0,1420076078000", "ok"),
    ("586;1550;4.0;1420076078", "too_few_fields"),
    ("586,1550,4.0", "too_few_fields"),
    ("586,1550", "too_few_fields"),
    ("", "blank"),
    (" \t \r", "blank"),
    ("u586,1550,4.0,1", "bad_user"),
    ("99999999999999999999,1550,4.0,1", "bad_user"),
    ("586,m1550,4.0,1", "bad_movie"),
    ("586,1550,n/a,1", "bad_rating"),
    ("586,1550,,1", "bad_rating"),
    ("586,1550,four,1", "bad_rating"),
    ("586,1550,4.,1", "bad_rating"),
    ("586,1550,4.0,oops", "bad_epoch"),
    ("586,1550,4.0,", "bad_epoch"),
    ("-3,1550,4.0,1", "ok"),
    ("586,1550,4.0\n,1", "bad_rating"),
]


def test_parse_outcomes_follow_rule_order(spark):
    lines = spark.createDataFrame([(i, "s.txt", t) for i, (t, _) in enumerate(DIRTY)],
                                  "line_id bigint, shard string, line string")
    parsed = plans.parse_rating_lines(lines).orderBy("line_id").collect()
    assert [r["outcome"] for r in parsed] == [o for _, o in DIRTY]
    audit = rows(plans.rating_line_audit(lines), "outcome", "lines")
    assert sum(n for _, n in audit) == len(DIRTY)


def test_partial_lines_count_where_only_movie_and_rating_are_needed(spark):
    kept = ["x,1,4.0,1", "1,1,4.0", "1,1,4.0,1,extra"]
    dropped = ["1,x,4.0,1", "1,1,x,1", "1,1", ""]
    lines = spark.createDataFrame([(i, "s", t) for i, t in enumerate(kept + dropped)],
                                  "line_id bigint, shard string, line string")
    movies = spark.createDataFrame([(1, "One", "Drama")], "movie_id bigint, title string, genres string")
    out = plans.movie_rating_summary(lines, movies).collect()
    assert [(r["movie_id"], r["total_ratings"]) for r in out] == [(1, 3)]


def test_ingest_splits_every_line_once(spark):
    lines = spark.createDataFrame([(i, "s.txt", t) for i, (t, _) in enumerate(DIRTY)],
                                  "line_id bigint, shard string, line string")
    accepted, rejected = plans.split_rating_lines(lines)
    assert accepted.count() + rejected.count() == len(DIRTY)
    assert {r["reason"] for r in rejected.collect()} <= set(REJECT_REASONS)


@pytest.mark.parametrize("value,places,expected", [
    (3.125, 2, 3.12), (2.675, 2, 2.67), (3.135, 2, 3.13), (1.0005, 3, 1.0), (0.125, 2, 0.12),
    (4.0625, 2, 4.06), (-2.675, 2, -2.67), (1234567.125, 2, 1234567.12), (None, 2, None)])
def test_round_exact_matches_python_formatting(spark, value, places, expected):
    got = spark.createDataFrame([(value,)], "x double").select(round_exact(F.col("x"), places)).first()[0]
    assert got == expected
    if value is not None:
        assert got == float(f"{value:.{places}f}")


def test_user_profile_audit_reports_all_checks(spark):
    users = spark.createDataFrame(
        [(1, "M", 30, 1, "12345"), (2, "m", 0, 99, "12345-6789"), (3, None, None, None, None),
         (4, "F", 121, 2, "1234a")],
        "user_id bigint, gender string, age int, occupation_id bigint, zip_code string")
    occupations = spark.createDataFrame([(1, "a"), (2, "b")], "occupation_id bigint, occupation string")
    out = dict(rows(plans.user_profile_audit(users, occupations), "check", "users"))
    assert out == {"gender_not_mf": 2, "age_invalid": 3, "occupation_unknown": 2,
                   "zip_not_five_digits": 3}


def test_duplicate_lines_compare_stripped_text(spark):
    texts = [("a.txt", "1,2,3.0,4"), ("a.txt", " 1,2,3.0,4\r"), ("b.txt", "1,2,3.0,4"),
             ("b.txt", "  "), ("b.txt", ""), ("a.txt", "5,6,1.0,7")]
    lines = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(texts)],
                                  "line_id bigint, shard string, line string")
    out = rows(plans.duplicate_rating_lines(lines), "line", "copies", "first_line_id", "shards")
    assert out == [("1,2,3.0,4", 3, 0, 2)]


def test_stage_counts_has_exactly_seven_stages(tables):
    lines, movies, _, _ = tables
    out = dict(rows(plans.genre_stage_counts(lines, movies), "stage", "row_count"))
    assert out == {"lines": 7, "ratings": 7, "rated_movies": 3, "catalog_movies": 3,
                   "matched_movies": 2, "movie_genre_entries": 3, "genres": 2}


def test_distributed_numbering_matches_row_number(spark, tmp_path):
    from pyspark.sql import Window

    from kestrel.operators.windows import number_rows

    df = spark.createDataFrame([(i % 37, f"t{(i * 7919) % 1000:04d}") for i in range(2000)],
                               "k int, t string").repartition(9)
    order = [F.col("t"), F.col("k")]
    got = number_rows(df, order, "n", str(tmp_path / "staging"))
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    assert sorted(tuple(r) for r in got.select("k", "t", "n").collect()) == \
        sorted(tuple(r) for r in want.select("k", "t", "n").collect())


def test_ingest_writes_tables_and_counts(spark, tmp_path):
    from kestrel.jobs.ratings import ingest_ratings

    lines = spark.createDataFrame([(i, "s.txt", t) for i, (t, _) in enumerate(DIRTY)],
                                  "line_id bigint, shard string, line string")
    out = str(tmp_path / "ingest")
    for _ in range(2):
        accepted_path, rejected_path = ingest_ratings(lines, out)
    ok = sum(1 for _, o in DIRTY if o == "ok")
    assert spark.read.parquet(accepted_path).count() == ok
    assert spark.read.parquet(rejected_path).count() == len(DIRTY) - ok
    metrics = spark.read.parquet(str(tmp_path / "ingest" / "metrics")).first()
    assert (metrics["lines"], metrics["accepted"], metrics["rejected"]) == (len(DIRTY), ok, len(DIRTY) - ok)
