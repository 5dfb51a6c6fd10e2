"""The command line lists analyses and runs one into a Parquet output."""

import pytest

from kestrel.__main__ import main
from kestrel.jobs.registry import QUERIES


def test_list_prints_every_analysis(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(QUERIES)


def test_run_writes_parquet(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["movie_rating_summary", sf_tiny, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["movie_id", "title", "avg_rating", "total_ratings"]
    assert written.count() == QUERIES["movie_rating_summary"](spark, sf_tiny).count()


def test_unknown_analysis_is_rejected():
    with pytest.raises(SystemExit):
        main(["no_such_analysis", "/nowhere"])
