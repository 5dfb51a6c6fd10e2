"""CSV files with header lines: splitting, typed loading and type inference.

The input is one row per line, ``line_id, file, line``, with ids that increase in the
order of each file; its first line is the header.  Lines are split once, in built-in
expressions.  Work is spread by lines and not by files, so one large file is no
bottleneck.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text_types import common_type, fitting_types, typed

# A field in double quotes, in which two of them stand for one.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'

# The shop's tables, with their columns' types.
SHOP_TABLES = {
    "customer_list": {
        "customer_trx_id": "string", "subscriber_id": "string", "subscribe_date": "date", "first_order_date": "date",
        "customer_postal_code": "string", "customer_city": "string", "customer_country": "string",
        "customer_country_code": "string", "age": "int", "gender": "string"},
    "shop_orders": {
        "order_id": "string", "customer_trx_id": "string", "order_status": "string",
        "order_purchase_timestamp": "timestamp", "order_approved_at": "timestamp",
        "order_delivered_carrier_date": "timestamp", "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp"},
    "order_items": {
        "order_id": "string", "order_item_id": "int", "product_id": "string", "seller_id": "string",
        "shipping_limit_date": "timestamp", "price": "double", "freight_value": "double"},
    "order_reviews": {
        "review_id": "string", "order_id": "string", "review_score": "string", "review_comment_title_en": "string",
        "review_comment_message_en": "string", "review_creation_date": "string", "review_answer_timestamp": "timestamp"},
    "products": {
        "product_id": "string", "product_category_name": "string", "product_weight_gr": "int",
        "product_length_cm": "int", "product_height_cm": "int", "product_width_cm": "int"},
}


def split_line(line: Column, sep: str = ";") -> Column:
    """The fields of a CSV line.  A field that is not quoted from end to end is taken as it is."""
    fields = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(rf"{sep}({QUOTED}(?={sep}|\z)|[^{sep}]*+)"), F.lit(1))
    return F.transform(fields, lambda f: F.when(
        f.rlike(rf"^{QUOTED}\z"), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def _headers(lines: DataFrame) -> DataFrame:
    """``file, header_id, header``: each file's first line, split."""
    first = lines.groupBy("file").agg(F.min(F.struct("line_id", "line")).alias("first"))
    return first.select("file", F.col("first.line_id").alias("header_id"), split_line(F.col("first.line")).alias("header"))


def _rows(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The lines after the header that are not blank, with the columns of ``headers``."""
    written = lines.filter(F.col("line").rlike(r"\S"))
    return written.join(headers, "file").filter(F.col("line_id") != F.col("header_id"))


def parse_export(lines: DataFrame, tables: Mapping[str, Mapping[str, str]] = SHOP_TABLES) -> DataFrame:
    """``file, table, line_id, line, reason, fields`` for every row of the files.

    A file belongs to the table with the same column names, in any case and order;
    a file that has no such table fails the job.  ``fields`` are in the table's order,
    with NULL for empty ones.  ``reason`` is ``wrong_field_count``, ``bad_value`` (a
    field does not fit its column's type) or NULL for rows that can be loaded.
    """
    names = F.transform("header", lambda c: F.lower(c))
    table, order = F.lit(None).cast("string"), F.lit(None).cast("array<int>")
    for name, columns in tables.items():
        wanted = F.array(*map(F.lit, columns))
        same = F.sort_array(names) == F.sort_array(wanted)
        table = F.when(same, name).otherwise(table)
        order = F.when(same, F.transform(wanted, lambda c: F.array_position(names, c).cast("int") - 1)).otherwise(order)
    unknown = F.raise_error(F.concat(F.lit("no table has the columns of "), F.col("file"))).cast("string")
    known = _headers(lines).select("file", "header_id", F.size("header").alias("width"),
                                   F.coalesce(table, unknown).alias("table"), order.alias("order"))

    # A generator keeps the optimizer from splitting a line once for each use.
    split = _rows(lines, known).select("file", "table", "line_id", "line", "width", "order",
                                       F.explode(F.array(split_line(F.col("line")))).alias("found"))
    ordered = F.transform("order", lambda i: F.nullif(F.get("found", i), F.lit("")))
    split = split.select("file", "table", "line_id", "line", (F.size("found") != F.col("width")).alias("uneven"),
                         F.explode(F.array(ordered)).alias("fields"))
    bad = F.lit(False)
    for name, columns in tables.items():
        wrong = F.lit(False)
        for i, type_name in enumerate(columns.values()):
            if type_name != "string":
                value = F.col("fields")[i]
                wrong |= value.isNotNull() & typed(value, type_name).isNull()
        bad = F.when(F.col("table") == name, wrong).otherwise(bad)
    reason = F.when(F.col("uneven"), "wrong_field_count").when(bad, "bad_value")
    return split.select("file", "table", "line_id", "line", reason.alias("reason"), "fields")


def typed_rows(parsed: DataFrame, table: str, tables: Mapping[str, Mapping[str, str]] = SHOP_TABLES) -> DataFrame:
    """The rows of :func:`parse_export` that can be loaded into ``table``, in its types."""
    rows = parsed.filter((F.col("table") == table) & F.col("reason").isNull())
    return rows.select(*[typed(F.col("fields")[i], type_name).alias(name)
                         for i, (name, type_name) in enumerate(tables[table].items())])


def load_counts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """``file, data_rows, loaded, wrong_field_count, bad_value`` for every file, those
    with nothing but a header included."""
    counts = parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("data_rows"), F.count_if(F.col("reason").isNull()).alias("loaded"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in ("wrong_field_count", "bad_value")])
    return lines.select("file").distinct().join(counts, "file", "left").fillna(0)


def inferred_types(values: DataFrame, keys: list[str]) -> DataFrame:
    """``type`` per ``keys``, the narrowest that all non-empty ``value`` fit, and
    ``non_null_rows``.

    Each value gives the set of types it fits, and the sets are intersected, so types
    come from one pass over all values and a single misfit counts."""
    fitting = F.bit_and(F.when(F.col("value") != "", fitting_types(F.col("value"))))
    return values.groupBy(*keys).agg(F.coalesce(fitting, F.lit(0)).alias("fitting"), F.count("value").alias("non_null_rows")).select(
        *keys, common_type(F.col("fitting")).alias("type"), "non_null_rows")


def csv_schema_report(lines: DataFrame) -> DataFrame:
    """``file, position, column, type`` for every header field of every file.

    Fields missing at the end of a line count as empty and surplus ones are ignored."""
    headers = _headers(lines)
    values = _rows(lines, headers.select("file", "header_id")).select("file", F.posexplode(split_line(F.col("line"))).alias("at", "value"))
    columns = headers.select("file", F.posexplode("header").alias("at", "column"))
    found = columns.join(inferred_types(values, ["file", "at"]), ["file", "at"], "left")
    return found.select("file", (F.col("at") + 1).alias("position"), "column", F.coalesce("type", F.lit("string")).alias("type"))
