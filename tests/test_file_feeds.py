"""Jobs that read folders of text and image files, and tables replaced together."""

import base64
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions.png import decode_png, encode_png
from kestrel.jobs import frames as frame_jobs
from kestrel.jobs import streams as jobs
from kestrel.plans.ratings import accepted_ratings
from kestrel.sources.streams import table_stream, text_line_stream
from kestrel.sources.tables import read_table
from kestrel.sources.versions import publish, published
from kestrel.streaming import jobs as streams
from kestrel.streaming.runner import finish

RATING = ["shard", "user_id", "movie_id", "rating", "rated_at"]


def rows(df, *columns) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def write_files(folder, files: dict[str, list[str]]) -> None:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / f".{name}").write_text("".join(line + "\n" for line in lines), encoding="utf-8", newline="")
        os.rename(folder / f".{name}", folder / name)


@pytest.fixture(scope="module")
def shards(spark, sf_tiny):
    lines = read_table(spark, sf_tiny, "rating_lines")
    found = {}
    for r in lines.orderBy("line_id").collect():
        found.setdefault(r["shard"], []).append(r["line"])
    # Made-up shards: no good line, the lines of another file, and no line at all.
    found |= {"ratings_bad.txt": ["user_id,movie_id,rating,timestamp", ""], "ratings_copy.txt": ["1,2,3.5,1420076078"] * 3,
              "ratings_empty.txt": []}
    return found


def expected(spark, shards) -> list[tuple]:
    lines = [(i, s, x) for s, texts in shards.items() for i, x in enumerate(texts)]
    return rows(accepted_ratings(spark.createDataFrame(lines, "line_id long, shard string, line string")), *RATING)


@pytest.mark.parametrize("deliveries", [1, 2, 3])
def test_ratings_are_the_same_however_files_arrive(spark, shards, tmp_path, deliveries):
    names = random.Random(deliveries).sample(sorted(shards), len(shards))
    for part in range(deliveries):
        write_files(tmp_path / "in", {n: shards[n] for n in names[part::deliveries]})
        table = jobs.load_rating_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert {r["shard"] for r in table.select("shard").distinct().collect()} <= {
            n for p in range(part + 1) for n in names[p::deliveries]}
    want = expected(spark, shards)
    assert rows(table, *RATING) == want
    assert rows(jobs.load_rating_files(spark, str(tmp_path / "in"), str(tmp_path / "out")), *RATING) == want


def test_failed_load_can_be_repeated(spark, shards, tmp_path):
    write_files(tmp_path / "in", shards)
    for name in shards:  # files copied with old time stamps count too
        os.utime(tmp_path / "in" / name, (10**9 + len(name), 10**9 + len(name)))
    lines = text_line_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    broken = lines.withColumn("value", F.when(F.col("file") == "ratings_copy.txt", F.raise_error(F.lit("broken disk")))
                              .otherwise(F.col("value")))
    with pytest.raises(Exception, match="broken disk"):
        finish(streams.start_rating_files(broken, str(tmp_path / "out" / "ratings"), str(tmp_path / "out" / "checkpoint")))
    late = {"ratings_late.txt": ["7,8,4,1420076078"]}
    write_files(tmp_path / "in", late)
    os.utime(tmp_path / "in" / "ratings_late.txt", (10**8, 10**8))
    table = jobs.load_rating_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert rows(table, *RATING) == expected(spark, shards | late)


def test_camera_feed_keeps_every_line_once(spark, tmp_path):
    # Made-up messages.
    lines = ['{"timestamp": 1.5, "frame_width": 4, "frame_height": 3, "camera_id": 2, "frame_data": "QUJD"}',
             '{"frame_data": ""}', '{"frame_data": "é", "more": [1]}', '{"frame_data": null}', '{"camera_id": 1}', '[1]', "", "{cut",
             '{"frame_data": "é", "more": [1]}']
    kept = [(1.5, 4, 3, 2, "QUJD"), (None, None, None, None, ""), (None, None, None, None, "é"), (None, None, None, None, "é")]
    empty = jobs.receive_camera_feed(spark, str(tmp_path), str(tmp_path / "none"))
    assert empty.count() == 0
    for run in range(1, 4):
        write_files(tmp_path / "in", {f"feed_{run}_{i}.txt": lines[i::2] for i in range(2)})
        table = jobs.receive_camera_feed(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert rows(table) == sorted(kept * run, key=repr)


def test_endless_counters_keep_their_size(spark, tmp_path):
    lines = [(i, "s", f"{i},{i % 5},4.0,1420076078") for i in range(60)]
    df = spark.createDataFrame(lines, "line_id long, shard string, line string")
    df.repartition(12).write.parquet(str(tmp_path / "lines"))
    stream = table_stream(spark, str(tmp_path / "lines"), df.schema, max_files_per_trigger=1)
    folder = tmp_path / "table"
    finish(streams.start_movie_stats(stream, str(folder), str(tmp_path / "checkpoint")))
    assert rows(streams.current(spark, str(folder), ["movie_id"], "")) == [(i, 12, 4.0) for i in range(5)]
    written = [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    assert len(written) <= 2 * 9  # two snapshots of at most one file per shuffle partition and an empty one


def test_tables_are_replaced_together(spark, tmp_path):
    folder = str(tmp_path)
    assert published(spark, folder, "a") is None
    for i in range(3):
        publish(spark, folder, {n: spark.range(i + k) for k, n in enumerate("ab", 1)})
        assert [published(spark, folder, n).count() for n in "ab"] == [i + 1, i + 2]
    failing = spark.range(9).filter(F.raise_error(F.lit("lost")).cast("boolean"))
    with pytest.raises(Exception, match="lost"):
        publish(spark, folder, {"a": spark.range(9), "b": failing})
    assert [published(spark, folder, n).count() for n in "ab"] == [3, 4]
    publish(spark, folder, {n: published(spark, folder, n).filter("id > 0") for n in "ab"})
    assert [published(spark, folder, n).count() for n in "ab"] == [2, 3]


def test_backgrounds_of_image_files(spark, sf_tiny, tmp_path):
    # Made-up images: a red square (the subject) on green, in two sizes, and a file that is no image.
    (tmp_path / "in").mkdir()
    for name, (h, w) in {"a.png": (30, 40), "b c.png": (48, 64)}.items():
        image = np.full((h, w, 3), (20, 200, 30), np.uint8)
        image[10:20, 10:25] = (180, 40, 30)
        (tmp_path / "in" / name).write_bytes(encode_png(image))
    (tmp_path / "in" / "junk.png").write_bytes(b"not an image")
    segmenter = frame_jobs.supplied_segmenter(spark, sf_tiny)
    got = {r["file"]: r for r in frame_jobs.replace_file_backgrounds(
        spark, str(tmp_path / "in"), segmenter, str(tmp_path / "out")).collect()}
    assert set(got) == {"a.png", "b c.png", "junk.png"}
    assert got["junk.png"]["error"] and got["junk.png"]["width"] is None
    assert sorted(f for f in os.listdir(tmp_path / "out" / "images") if not f.startswith(".")) == ["a.png", "b c.png"]
    for name in ("a.png", "b c.png"):
        source = decode_png((tmp_path / "in" / name).read_bytes())
        mask = segmenter(source)
        assert mask.dtype == np.uint8 and mask[15, 15] == 0 and mask[0, 0] == 255
        painted = np.where(mask[..., None] > 0, np.uint8(192), source)
        assert np.array_equal(decode_png((tmp_path / "out" / "images" / name).read_bytes()), painted)
        row = got[name]
        assert (row["height"], row["width"]) == source.shape[:2] and row["error"] is None
        assert (row["painted_pixels"], row["pixel_sum"]) == ((mask > 0).sum(), painted.sum(dtype=np.int64))


def test_missing_and_damaged_models_fail(spark, tmp_path):
    models = spark.createDataFrame([("other", base64.b64encode(b"junk").decode())], "name string, onnx_base64 string")
    models.write.parquet(str(tmp_path / "segmentation_models.parquet"))
    with pytest.raises(LookupError, match="background_mask"):
        frame_jobs.supplied_segmenter(spark, str(tmp_path))
    with pytest.raises(Exception):
        frame_jobs.supplied_segmenter(spark, str(tmp_path), "other").check()
