"""Personal data in texts: fixed patterns, and identifiers found by context.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  Together with random-looking values they are then the seeds of a
bootstrapped extraction: the words before them become patterns, patterns are scored
by how much of what follows them is known to be an identifier, identifiers by the
patterns they follow, in turns; and what follows a trusted pattern and looks like an
identifier is found too.  Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import let
from kestrel.llm.staging import Staging, small_side

KINDS = ("email", "ip", "card", "phone")
# Each pattern finds what the plain one in the comment finds.  The look-behind
# skips starts inside of a run that has been tried, and possessive repeats never
# go back, so long runs take linear time.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be tried at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
# A word of at least six letters, digits, _ or - with a digit in it.
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
# A context is the last word before an identifier with what stands between them.
CONTEXT = r"([\p{L}_]++[^\p{L}\p{N}]{1,4})$"
# Where a word begins, and that word.
BEGIN, WORD = r"(?<![\p{L}\p{N}_])(?=[\p{L}\p{N}_])", r"^([\p{L}\p{N}_]+)"
# A pattern is trusted with this score and this many different seeds after it.
TRUST, SEEDS = 0.5, 3
ROUNDS = 3
# The standard error of a context's number of different following words.
SKETCH_ERROR = 0.05
# Long values with at least three letters and three digits, such as access keys.
RANDOM = r"^(?=(?:[^A-Za-z]*+[A-Za-z]){3})(?=(?:[^0-9]*+[0-9]){3})[A-Za-z0-9_-]{16,}\z"
SECRET = "secret"


def _matches(text: Column, pattern: str) -> Column:
    """All matches in order: ``start``, ``end`` (code points), ``value`` and the
    ``context`` before each."""
    def place(found: Column) -> Column:
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(
            "array<struct<start:int,end:int,value:string,context:string>>").alias("out"))

        def add(done: Column, x: Column) -> Column:
            start = done["at"] + F.length(x["gap"])
            end = start + F.length(x["value"])
            context = F.lower(F.regexp_extract(F.right(x["gap"], F.lit(40)), CONTEXT, 1))
            item = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), context.alias("context"))
            return F.struct(end.alias("at"), F.concat(done["out"], F.array(item)).alias("out"))

        return F.aggregate(found, empty, add, lambda done: done["out"])

    # The pieces between matches and the matches themselves, side by side.
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(values, lambda v: place(F.zip_with(F.slice(gaps, F.lit(1), F.size(v)), v, lambda g, m: F.struct(
        g.alias("gap"), m.alias("value")))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check-digit rule of card numbers."""
    def weight(c: Column, i: Column) -> Column:
        digit = c.cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    digits = F.filter(F.split(F.reverse(_digits(value)), ""), lambda c: c != "")
    return F.aggregate(F.transform(digits, weight), F.lit(0), lambda s, x: s + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3)
                        & (F.lpad(F.right(part, F.lit(3)), 3, "0") <= "255"))
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _spans_of(text: Column, order: int, kind: str) -> Column:
    found = F.when(text.rlike(HINTS[kind]), _matches(text, PATTERNS[kind])).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string,context:string>>"))
    valid = F.filter(found, lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"),
        m["value"].alias("value"), m["context"].alias("context")))


def fixed_spans(text: Column) -> Column:
    """Spans of the fixed patterns, ordered by start and then kind."""
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*[_spans_of(text, order, kind) for order, kind in enumerate(KINDS)]))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _apart(found: Column, spans: Column) -> Column:
    """Those of ``found`` that overlap none of ``spans``."""
    return F.filter(found, lambda a: ~F.exists(spans, lambda s: (s["start"] < a["end"]) & (a["start"] < s["end"])))


def identifier_contexts(docs: DataFrame, staging: Staging) -> DataFrame:
    """The trusted patterns: ``context, kind``.

    ``docs`` has ``text`` and ``fixed``, its fixed spans.  Seeds are those spans and
    long mixtures of letters and digits, which nobody writes as plain words."""
    known = docs.select(F.inline("fixed")).select("context", "value", "kind")
    others = docs.filter(F.col("text").rlike("[0-9]")).select(F.inline(_apart(_matches(F.col("text"), IDENTIFIER), F.col("fixed"))))
    others = others.select("context", "value", F.when(F.col("value").rlike(RANDOM), SECRET).alias("kind"))
    graph = staging.save(known.unionByName(others).filter("context <> ''").distinct(), "graph")
    seeds = graph.filter("kind is not null").groupBy("context").agg(
        F.count_distinct("value").alias("seeds"), F.mode("kind", True).alias("kind")).filter(F.col("seeds") >= SEEDS)
    seeds = staging.save(seeds, "seeds")

    # All that follows a context is what its score is a share of.  Like identifiers,
    # each other word counts once, so copied texts and set phrases change nothing.
    # Sketches of the words are merged, which keeps the words where they are.
    following = let(F.split(F.lower("text"), BEGIN), lambda parts: F.zip_with(
        parts, F.slice(parts, F.lit(2), F.size(parts)), lambda c, n: F.struct(c.alias("context"), n.alias("next"))))
    spoken = docs.select(F.inline(following)).join(small_side(seeds.select("context")), "context").groupBy("context").agg(
        F.approx_count_distinct(F.regexp_extract("next", WORD, 1), SKETCH_ERROR).alias("words"))
    begun = graph.groupBy("context").agg(F.count_distinct("value").alias("values"), F.count_distinct(
        F.regexp_extract(F.lower("value"), WORD, 1)).alias("begun"))
    plain = F.greatest(F.coalesce("words", F.lit(0)) - F.col("begun"), F.lit(0))
    total = begun.join(spoken, "context", "left").select("context", (F.col("values") + plain).alias("total"))

    edges = graph.join(seeds.select("context", F.col("kind").alias("as")), "context").join(total, "context")
    edges = staging.save(edges.select("context", "value", "as", "total", F.col("kind").isNotNull().alias("seed")), "edges")
    scores = edges.select("value", F.col("seed").cast("double").alias("score")).groupBy("value").agg(F.max("score").alias("score"))
    for turn in range(ROUNDS):
        patterns = edges.join(scores, "value").groupBy("context", "as").agg(
            F.least(F.lit(1.0), F.sum("score") / F.max("total")).alias("trust"))
        patterns = staging.save(patterns, f"patterns-{turn}")
        scores = edges.join(patterns.select("context", "trust"), "context").groupBy("value").agg(
            F.greatest(F.max(F.col("seed").cast("double")), F.max("trust")).alias("score"))
    return patterns.filter(F.col("trust") >= TRUST).select("context", F.col("as").alias("kind"))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``row`` (all its columns), ``fixed`` and
    ``spans``, arrays of ``start, order, end, kind, value, context`` with the spans
    of the fixed patterns and all spans.

    Positions count code points and ends are exclusive.  A NULL or empty text has
    no spans; repeated rows get the same; an empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "personal-data")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    # A generator keeps the spans from being computed once for each use.
    found = rows.select("row", "text", F.explode(F.array(fixed_spans(F.col("text")))).alias("fixed"))
    trusted = staging.save(identifier_contexts(found.select("text", "fixed"), staging), "trusted")

    # Texts with a trusted context, by hash: few, and the same for equal texts.
    key = F.struct(F.xxhash64("text").alias("h"), F.hash("text").alias("g"))
    places = (rows.filter(F.col("text").rlike("[0-9]")).select(
        key.alias("key"), F.inline(_matches(F.col("text"), IDENTIFIER))).join(small_side(trusted), "context"))
    added = staging.save(places.distinct().groupBy("key").agg(F.collect_list(F.struct(
        "start", F.lit(len(KINDS)).alias("order"), "end", "kind", "value", "context")).alias("added")), "added")
    joined = found.withColumn("key", key).join(small_side(added, 100_000), "key", "left")
    fresh = _apart(F.coalesce("added", F.slice("fixed", 1, 0)), F.col("fixed"))
    return joined.select("row", "fixed", F.sort_array(F.concat("fixed", fresh)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        mask = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["out"], gap, mask)).otherwise(done["out"]).alias("out"))

    return F.aggregate(spans, start, add, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with personal data in ``text`` replaced by its kind,
    such as ``[EMAIL]``; rows without any are unchanged."""
    found = find_personal_data(docs, text)
    value = F.col("row")[text]
    masked = F.when(F.size("spans") > 0, _masked(value, F.col("spans"))).otherwise(value)
    return found.select(*[masked.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
