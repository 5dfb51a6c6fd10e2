"""Loading and describing CSV exports, against Python's csv module."""

import csv
import os
import re
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kestrel.jobs.commerce import ingest_export
from kestrel.plans import csv_files
from kestrel.sources.tables import read_table
from kestrel.sources.text import read_text_lines
from kestrel.sources.versions import published
from tests.conftest import data_root

LINES = "line_id long, file string, line string"


def files_of(lines) -> dict[str, list[tuple[int, str]]]:
    files = defaultdict(list)
    for r in sorted(lines, key=lambda r: r["line_id"]):
        files[r["file"]].append((r["line_id"], r["line"]))
    return files


def split(line: str) -> list[str]:
    return next(csv.reader([line], delimiter=";"), [""])


def is_time(text: str, form: str) -> bool:
    try:
        return datetime.strptime(text, form).strftime(form) == text
    except ValueError:
        return False


def fits(text: str, kind: str) -> bool:
    whole = re.fullmatch(r"[+-]?[0-9]+", text)
    return {
        "int": lambda: bool(whole) and -2**31 <= int(text) < 2**31,
        "bigint": lambda: bool(whole) and -2**63 <= int(text) < 2**63,
        "double": lambda: bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)),
        "date": lambda: is_time(text, "%Y-%m-%d"),
        "timestamp": lambda: is_time(text, "%Y-%m-%d %H:%M:%S"),
        "boolean": lambda: text.lower() in ("true", "false"),
        "string": lambda: True,
    }[kind]()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_is_loaded_and_described(spark, tmp_path, folder):
    lines = read_table(spark, os.path.join(data_root(), folder), "export_lines")
    counts, rejected, types, loaded = [], [], [], defaultdict(int)
    for file, rows in files_of(lines.collect()).items():
        header = split(rows[0][1])
        table = next(t for t, c in csv_files.SHOP_TABLES.items() if list(c) == [h.lower() for h in header])
        kinds = list(csv_files.SHOP_TABLES[table].values())
        n, values = {None: 0, "wrong_field_count": 0, "bad_value": 0}, [set() for _ in header]
        for line_id, line in rows[1:]:
            if line.strip():
                fields = split(line)
                reason = "wrong_field_count" if len(fields) != len(header) else next(
                    ("bad_value" for f, k in zip(fields, kinds) if f and not fits(f, k)), None)
                n[reason] += 1
                if reason:
                    rejected.append((file, line_id, line, reason))
                for seen, f in zip(values, fields):
                    seen.add(f)
        loaded[table] += n[None]
        counts.append((file, sum(n.values()), *n.values()))
        for i, (column, seen) in enumerate(zip(header, values), 1):
            seen.discard("")
            kind = next(k for k in ("int", "bigint", "double", "date", "timestamp", "boolean", "string") if all(
                fits(v, k) or k == "timestamp" and fits(v, "date") for v in seen)) if seen else "string"
            types.append((file, i, column, kind))

    for _ in range(2):  # a rerun replaces all outputs
        result = ingest_export(lines, str(tmp_path))
        assert sorted(map(tuple, result.collect())) == sorted(counts)
        assert sorted(map(tuple, published(spark, str(tmp_path), "rejected_lines").collect())) == sorted(rejected)
        for table in csv_files.SHOP_TABLES:
            assert published(spark, str(tmp_path), table).count() == loaded[table]
    assert sorted(map(tuple, csv_files.csv_schema_report(lines).collect())) == sorted(types)


def test_stored_tables_have_the_shop_types(spark, sf_tiny, tmp_path):
    ingest_export(read_table(spark, sf_tiny, "export_lines"), str(tmp_path))
    for table in csv_files.SHOP_TABLES:
        assert published(spark, str(tmp_path), table).dtypes == read_table(spark, sf_tiny, table).dtypes


@pytest.mark.parametrize("line, fields", [
    ('a;b', ["a", "b"]), (';;', ["", "", ""]), ('', [""]), ('"a;b";c', ["a;b", "c"]), ('"say ""hi""";', ['say "hi"', ""]),
    ('"";x', ["", "x"]), ('5" pipe;x', ['5" pipe', "x"]), ('"open;x', ['"open', "x"]), ('"""";"a"', ['"', "a"]),
    ('"' + 'x""' * 3000 + ";" * 30_000 + '";é', ['x"' * 3000 + ";" * 30_000, "é"])])
def test_quoted_fields(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(csv_files.split_line(F.col("line"))).first()[0] == fields


def test_files_in_a_folder(spark, tmp_path):
    # Made-up deliveries: other column order and case, a header alone, and a last line that changes a type.
    head = "PRODUCT_WIDTH_CM;Product_ID;Product_Category_Name;Product_Weight_Gr;Product_Length_Cm;Product_Height_Cm"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "Products_7.csv").write_text(head + "\n" + '7;p1;"a;b";100;1;2\n' * 500 + "7;p2;;100;;2.5\n")
    (tmp_path / "in" / "Products_8.csv").write_text(head + "\n")
    lines = read_text_lines(spark, str(tmp_path / "in")).withColumnRenamed("shard", "file")
    counts = ingest_export(lines, str(tmp_path / "out"))
    assert sorted(map(tuple, counts.collect())) == [("Products_7.csv", 501, 500, 0, 1), ("Products_8.csv", 0, 0, 0, 0)]
    row = published(spark, str(tmp_path / "out"), "products").distinct().first()
    assert row.asDict() == {"product_id": "p1", "product_category_name": "a;b", "product_weight_gr": 100,
                            "product_length_cm": 1, "product_height_cm": 2, "product_width_cm": 7}
    types = {(r["file"], r["column"]): r["type"] for r in csv_files.csv_schema_report(lines).collect()}
    assert types["Products_7.csv", "PRODUCT_WIDTH_CM"] == "int" and types["Products_7.csv", "Product_Height_Cm"] == "double"
    assert {t for (f, _), t in types.items() if f == "Products_8.csv"} == {"string"}


def test_unknown_files_fail_and_leave_the_last_load(spark, tmp_path):
    good = [(1, "Products_1.csv", ";".join(csv_files.SHOP_TABLES["products"])), (2, "Products_1.csv", "p;c;1;2;3;4")]
    ingest_export(spark.createDataFrame(good, LINES), str(tmp_path))
    with pytest.raises(Exception, match="no table has the columns of notes.csv"):
        ingest_export(spark.createDataFrame(good + [(3, "notes.csv", "a;b"), (4, "notes.csv", "1;2")], LINES), str(tmp_path))
    assert published(spark, str(tmp_path), "products").count() == 1
