"""Readers: text shards, delimited fields, CSV with inference, image files,
and the strict mode for malformed rows."""

import os

import numpy as np
import pytest

from kestrel.functions.parsing import require_fields
from kestrel.functions.png import encode_png
from kestrel.operators.images import SizeKernel, map_images
from kestrel.plans import commerce
from kestrel.plans import ratings as rating_plans
from kestrel.sources.csv import read_csv, read_csv_tables
from kestrel.sources.images import read_image_files
from kestrel.sources.text import read_delimited, read_text_lines
from kestrel.sources.tables import read_table


def test_text_shards_round_trip(spark, sf_tiny, tmp_path):
    lines = read_table(spark, sf_tiny, "rating_lines").orderBy("line_id").collect()
    shards = {}
    for r in lines:
        shards.setdefault(r["shard"], []).append(r["line"])
    for shard, texts in shards.items():
        with open(tmp_path / shard, "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(texts) + "\n")
    read = read_text_lines(spark, str(tmp_path))
    got = read.orderBy("line_id").collect()
    assert sorted((r["shard"], r["line"]) for r in got) == sorted((r["shard"], r["line"]) for r in lines)
    for shard in shards:
        assert [r["line"] for r in got if r["shard"] == shard] == shards[shard]
    # The parsed analyses see the same numbers from files as from the table.
    movies = read_table(spark, sf_tiny, "movies")
    a = rating_plans.movie_rating_summary(read, movies).orderBy("movie_id").collect()
    b = rating_plans.movie_rating_summary(read_table(spark, sf_tiny, "rating_lines"), movies) \
        .orderBy("movie_id").collect()
    assert a == b


def test_delimited_types_by_position(spark, tmp_path):
    # Made-up rows for the test.
    (tmp_path / "users.txt").write_text("1,M,17,1,00501\n2,F,x,1\n\n3,X,35,2,00503,extra\n")
    fields = [("user_id", "long"), ("gender", "string"), ("age", "int"),
              ("occupation_id", "long"), ("zip_code", "string")]
    df = read_delimited(spark, str(tmp_path / "users.txt"), fields)
    rows = [(r["user_id"], r["age"], r["zip_code"], r["n_fields"]) for r in df.orderBy("line_id").collect()]
    assert rows == [(1, 17, "00501", 5), (2, None, None, 4), (None, None, None, 0), (3, 35, "00503", 6)]
    kept = require_fields(df, ["user_id", "age"])
    assert kept.count() == 2
    with pytest.raises(Exception, match="malformed row"):
        require_fields(df, ["user_id", "age"], mode="fail").collect()


def test_csv_inference_report(spark, sf_tiny, tmp_path):
    orders = read_table(spark, sf_tiny, "shop_orders")
    items = read_table(spark, sf_tiny, "order_items")
    orders.write.option("header", True).option("sep", ";").csv(str(tmp_path / "orders"))
    items.write.option("header", True).option("sep", ";").csv(str(tmp_path / "items"))
    as_text = read_csv(spark, str(tmp_path / "items"))
    assert {t for _, t in as_text.dtypes} == {"string"}
    tables = read_csv_tables(spark, {"orders": str(tmp_path / "orders"), "items": str(tmp_path / "items")})
    report = {(r["file"], r["column"]): (r["type"], r["non_null_rows"])
              for r in commerce.schema_report(tables).collect()}
    assert report[("items", "order_item_id")][0] == "int"
    assert report[("items", "price")][0] == "double"
    assert report[("orders", "order_purchase_timestamp")][0].startswith("timestamp")
    assert report[("items", "order_id")] == ("string", items.count())


def test_image_files_feed_the_image_operator(spark, tmp_path):
    for i, (h, w) in enumerate([(6, 8), (3, 5)]):
        (tmp_path / f"f{i}.png").write_bytes(encode_png(np.full((h, w, 3), i * 40, np.uint8)))
    (tmp_path / "junk.png").write_bytes(b"not an image")
    files = read_image_files(spark, str(tmp_path))
    sized = map_images(files, SizeKernel(), "content", ["path"], SizeKernel.outputs)
    got = {os.path.basename(r["path"]): (r["width"], r["height"], r["error"] is None) for r in sized.collect()}
    assert got == {"f0.png": (8, 6, True), "f1.png": (5, 3, True), "junk.png": (None, None, False)}
