from pyspark.sql import functions as F

from kestrel.functions.parsing import strip_edges


def test_only_outer_white_space_is_stripped(spark):
    # Made up for the test: a line separator after an inner space.
    texts = ["x \u2028", " \t a b\r\n", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_edges(F.col("t"))).collect()
    assert [r[0] for r in rows] == ["x \u2028", "a b", "", None]


def test_results_of_an_earlier_run_stay_readable(spark, sf_tiny, sf_small):
    from kestrel.jobs.registry import QUERIES

    first = QUERIES["orders_by_country"](spark, sf_tiny)
    before = first.count()
    QUERIES["orders_by_country"](spark, sf_small).count()
    assert first.count() == before
