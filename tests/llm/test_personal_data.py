"""Personal data: fixed patterns against plain ones, and values that only their context tells."""

import random
import re

from pyspark.sql import functions as F

from kestrel.llm import personal_data


def plain_spans(text: str) -> list[tuple]:
    def luhn(digits: str) -> bool:
        doubled = [int(d) if i % 2 == 0 else int(d) * 2 for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(re.sub("[^0-9]", "", v)) <= 19 and luhn(re.sub("[^0-9]", "", v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    found = [(m.start(), i, m.end()) for i, (pattern, good) in enumerate(rules.values())
             for m in re.finditer(pattern, text) if good(m[0])]
    return sorted(found)


def test_fixed_patterns_match_plain_ones(spark):
    # Made-up pieces of addresses and numbers in any order.
    rng = random.Random(11)
    pieces = ["a", "b.c", "@", "@x", ".org", ".", "-", "+", "%", " ", "(", ")", "é", "\n", "1", "25", "255", "256", "0.0.", "4111 1111 1111 1111",
              "5500-0000-0000-0004", "+49 30 1234567", "10.0.0.1", "me@mail.example.org", "000"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(3000)] + ["", "1" * 50_000, "a.b@" * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for r in docs.select("doc_id", personal_data.fixed_spans(F.col("text")).alias("spans")).collect():
        assert [(s["start"], s["order"], s["end"]) for s in r["spans"]] == plain_spans(texts[r["doc_id"]])


def test_values_found_by_context(spark):
    # Made-up keys, prose and dates.
    rng = random.Random(3)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(6)]
    texts = [f'so the token = "{k}" was set in room {rng.randint(100_000, 999_999)} on 2024-01-0{i + 1}' for i, k in enumerate(keys)]
    texts += [f"see the {k[:20]} there" for k in keys] + ['token = "abc123def"']
    texts += [f"see the {w} there" for w in ("house", "garden", "road", "lake", "hill", "tree", "wall", "door", "roof", "gate")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["row"]["doc_id"]: [(s["kind"], s["value"]) for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}
    assert [found[i] for i in range(6)] == [[("secret", k)] for k in keys]
    assert found[12] == [("secret", "abc123def")]
    assert not any(found[i] for i in found if i > 12 or 6 <= i < 12)
