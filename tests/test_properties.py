"""Property tests over generated rating lines and shop rows: invariants
that must hold for any input, and results that must not depend on how the
rows are partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.parsing import OUTCOMES
from kestrel.plans import commerce
from kestrel.plans import ratings as plans

# Made-up field values, valid and dirty, for generated rating lines.
FIELD = st.one_of(
    st.integers(-5, 50).map(str),
    st.sampled_from(["", "x", "4.5", "0.5", "5.0", "4.", ".5", "n/a", " 3", "99999999999999999999",
                     "1420076078", "1420076078000", "-0"]),
)
LINE = st.one_of(
    st.lists(FIELD, min_size=0, max_size=6).map(",".join),
    st.sampled_from(["", " ", "\t\r", "user_id,movie_id,rating,timestamp", "1;2;3.0;4"]),
    st.tuples(st.sampled_from(["", " ", "\t"]), st.lists(FIELD, min_size=4, max_size=4).map(",".join),
              st.sampled_from(["", " ", "\r"])).map("".join),
)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, texts):
    rows = [(i, f"s{i % 3}.txt", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, shard string, line string")


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40))
def test_outcomes_partition_every_line(spark, texts):
    lines = frame(spark, texts)
    audit = plans.rating_line_audit(lines).collect()
    assert sum(r["lines"] for r in audit) == len(texts)
    assert {r["outcome"] for r in audit} <= set(OUTCOMES)
    accepted, rejected = plans.split_rating_lines(lines)
    assert accepted.count() + rejected.count() == len(texts)
    ok = sum(r["lines"] for r in audit if r["outcome"] == "ok")
    assert accepted.count() == ok


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40), st.integers(1, 7))
def test_movie_summary_ignores_partitioning(spark, texts, parts):
    movies = spark.createDataFrame([(i, f"M{i}", "A|B") for i in range(0, 51, 2)],
                                   "movie_id bigint, title string, genres string")
    lines = frame(spark, texts)
    one = sorted(tuple(r) for r in plans.movie_rating_summary(lines.coalesce(1), movies).collect())
    many = sorted(tuple(r) for r in plans.movie_rating_summary(lines.repartition(parts), movies).collect())
    assert one == many
    total = sum(r[3] for r in one)
    valid = plans.parse_rating_lines(lines).filter(
        F.col("movie_id").isNotNull() & F.col("rating").isNotNull()).count()
    assert total == valid


SCORE = st.one_of(st.none(), st.sampled_from(["1", "2", "3", "4", "5", " 4", "5 ", "0", "6", "4.5",
                                              "3.0", "five", "", "+2", "-1"]))


@SETTINGS
@given(st.lists(SCORE, min_size=1, max_size=30))
def test_review_counts_add_up(spark, scores):
    reviews = spark.createDataFrame([(s,) for s in scores], "review_score string")
    summary = commerce.review_score_summary(reviews).first()
    assert summary["valid"] + summary["rejected"] == summary["total"] == len(scores)
    dist = commerce.review_score_distribution(reviews).collect()
    assert sum(r["total_reviews"] for r in dist) == summary["valid"]
    if dist:
        assert abs(sum(r["pct"] for r in dist) - 100) <= 0.01 * len(dist)


DAY = st.integers(0, 40)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), DAY), st.one_of(st.none(), DAY)),
                min_size=1, max_size=30))
def test_status_counts_add_up(spark, rows):
    import datetime as dt

    base = dt.datetime(2023, 1, 1, 12)
    orders = spark.createDataFrame(
        [(f"o{o}", base + dt.timedelta(days=c) if c is not None else None) for o, c, _ in rows],
        "order_id string, order_delivered_carrier_date timestamp_ntz")
    items = spark.createDataFrame(
        [(f"o{o}", base + dt.timedelta(days=s, hours=5) if s is not None else None) for o, _, s in rows],
        "order_id string, shipping_limit_date timestamp_ntz")
    audit = commerce.delivery_input_audit(orders, items).first()
    card = commerce.delivery_scorecard(orders, items).first()
    dist = commerce.delivery_status_distribution(orders, items).collect()
    assert card["total_items"] == audit["kept_rows"] == sum(r["total_items"] for r in dist)


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40))
def test_parsing_matches_reference_sql(spark, texts):
    import duckdb

    from kestrel.plans.ratings_sql import RATING_LINE_AUDIT, RATINGS_INGEST
    from tests.compare import duck_rows, spark_rows

    rows = [(i, f"s{i % 3}.txt", t) for i, t in enumerate(texts)]
    con = duckdb.connect()
    con.execute("create table rating_lines (line_id bigint, shard varchar, line varchar)")
    con.executemany("insert into rating_lines values (?, ?, ?)", rows)
    lines = frame(spark, texts)
    for df, sql in [(plans.rating_line_audit(lines), RATING_LINE_AUDIT),
                    (plans.accepted_ratings(lines), RATINGS_INGEST)]:
        cols, got = spark_rows(df)
        assert got == duck_rows(con, sql, cols)
