"""The reusable operators on small tables built here."""

from pyspark.sql import functions as F

from kestrel.operators import aggregates as agg
from kestrel.operators.joins import join_with_fallback
from kestrel.operators.windows import group_starts, rank_rows, share_of_total


def test_aggregate_helpers(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 1, 4.0), ("a", 2, 6.0), ("b", 3, 1.0), ("b", 3, None)],
                               "k string, inner int, v double")
    means = {r["k"]: r["avg"] for r in agg.mean_of_means(df, ["inner"], ["k"], "v", "avg").collect()}
    assert means == {"a": 4.5, "b": 1.0}
    cond = agg.conditional_means(df, ["k"], "v", {"small": F.col("v") < 3, "big": F.col("v") >= 3}).collect()
    assert {r["k"]: (r["small"], r["big"]) for r in cond} == {"a": (2.0, 5.0), "b": (1.0, None)}
    pivot = agg.pivot_mean(df.withColumn("c", F.when(F.col("v") > 3, "hi").otherwise("lo")),
                           ["k"], "c", ["lo", "hi", "none"], "v").orderBy("k").collect()
    assert [tuple(r) for r in pivot] == [("a", 2.0, 5.0, None), ("b", 1.0, None, None)]
    assert agg.count_distinct_rows(df.unionByName(df)).first()["rows"] == 5
    audit = agg.validity_audit(df, F.col("v").isNotNull()).first()
    assert (audit["total"], audit["valid"], audit["rejected"]) == (5, 4, 1)
    stages = agg.stage_counts({"all": df, "a": df.filter("k = 'a'"), "none": df.filter("false")})
    assert {r["stage"]: r["row_count"] for r in stages.collect()} == {"all": 5, "a": 3, "none": 0}
    assert agg.union_all(df, df, df).count() == 15
    checks = agg.labelled_counts(df, {"null_v": F.col("v").isNull(), "never": F.lit(False)})
    assert {r["check"]: r["rows"] for r in checks.collect()} == {"null_v": 1, "never": 0}


def test_windows_and_joins(spark):
    counts = spark.createDataFrame([("x", 1), ("y", 1), ("z", 1)], "s string, n bigint")
    assert [r["pct"] for r in share_of_total(counts, "n").orderBy("s").collect()] == [33.33] * 3
    ranked = rank_rows(spark.createDataFrame([(5,), (5,), (7,)], "v int"), [F.desc("v")])
    assert sorted(r["rank"] for r in ranked.collect()) == [1, 2, 3]
    months = spark.createDataFrame([(2023, 1), (2023, 2), (2024, 1), (None, 1)], "y int, n int")
    flags = group_starts(months.withColumn("o", F.monotonically_increasing_id()), "y", [F.col("o")])
    assert [r["is_first"] for r in flags.orderBy("o").collect()] == [True, False, True, True]
    fact = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    dim = spark.createDataFrame([(1, "one"), (2, None)], "id bigint, name string")
    out = join_with_fallback(fact, dim, "id", "name", F.concat(F.lit("#"), F.col("id").cast("string")))
    assert {r["id"]: r["name"] for r in out.collect()} == {1: "one", 2: "#2", 3: "#3"}
