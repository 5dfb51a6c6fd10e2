"""Corpus operators against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import (class_model, contamination, packing, pages, personal_data, quality, resampling,
                         similarity, substrings)

SCHEMA = "doc_id long, text string, lang string, source string, row string, n long"


def corpus() -> list[tuple]:
    """Texts with copies, near copies, shared passages, repeats and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeiou", k=rng.randint(2, 7))) for _ in range(600)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 260))) for _ in range(40)]
    texts += [texts[3], texts[3]]
    for k in (4, 5, 6):
        words = texts[k].split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    passage = " ".join(rng.choices(vocabulary, k=70))
    texts += [f"{texts[7]} {passage} {texts[8]}", f"{texts[9]}\n{passage}", "again and " * 90, "é ß 字 " * 30,
              None, "", " \n\t ", "one", "long " * 20 + " ".join(rng.choices(vocabulary, k=9000))]
    return [(i, t, "en" if i % 3 else None, "s", "clash", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def word_sets(n: int) -> dict[int, set]:
    out = {}
    for i, t, *_ in corpus():
        w = (t or "").encode().lower().split()
        out[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    return out


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_file().replace(".tiktoken", ".json"))
    rows = packing.pack_documents(docs, vocabulary_file()).collect()
    for i, t, *_ in corpus():
        parts = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        assert b"".join(r["ids"] for r in parts) == b"".join(x.to_bytes(4, "little") for x in ids)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert sum(n not in packing.CONTEXT_SIZES for n in sequences.values()) <= 3  # one a task
    assert packing.pack_documents(empty, vocabulary_file()).count() == 0


def test_similar_documents_match_all_pairs(docs, empty):
    sets = word_sets(4)
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest id over the links
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in sets):
            break
    got = {r[0]: (r[1], r[2]) for r in similarity.similar_documents(docs, 4, 85, frequency_bits=12).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert similarity.drop_similar(empty).columns == empty.columns


def test_repeated_substrings_match_a_plain_search(docs, empty):
    seen = set()
    got = {r["doc_id"]: r for r in substrings.remove_repeated(docs).collect()}
    for i, t, *_ in corpus():
        data = (t or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                covered[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        kept = bytes(c for c, gone in zip(data, covered) if not gone)
        assert (got[i]["n_removed"], got[i]["kept"]) == (sum(covered), kept)
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert substrings.remove_repeated(empty).count() == 0


def test_repeated_substrings_of_rows_with_one_id(spark):
    rng = random.Random(3)
    one, two, three = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(3))
    rows = [(1, one), (1, one), (2, two), (2, three + one[:150]), (3, three)]
    got = substrings.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()
    kept = sorted((r["doc_id"], r["kept"].decode()) for r in got)
    assert kept == sorted([(1, one), (1, one), (2, two), (2, three), (3, "")])


def test_benchmark_items_match_exact_containment(spark, docs, empty):
    texts = [t for _, t, *_ in corpus()]
    items = [(1, " ".join(texts[10].split()[3:40])), (2, "nothing like it anywhere in these texts"), (3, None),
             (4, texts[11].upper()), (None, "one")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in contamination.find_items(docs, table).collect()}
    want = set()
    for item, t in items:
        w = (t or "").lower().split()
        s = {tuple(x.encode() for x in w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        want |= {(d, item) for d, found in word_sets(5).items() if item and s and 100 * len(s & found) >= 80 * len(s)}
    assert got == want and want
    assert contamination.find_items(empty, table).count() == contamination.find_items(docs, table.limit(0)).count() == 0


def test_parts_of_benchmark_items_are_found(spark):
    words = [f"w{k}" for k in range(400)]
    texts = [words[:18], words[:17], words[100:118] + words[300:400], words[:9] + ["other"] + words[10:20]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words[:20])), (2, " ".join(words[99:119]))], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["shared"]) for r in contamination.find_items(docs, items).collect()}
    assert got == {(0, 1, 14), (1, 1, 13), (2, 2, 14)}  # of 16 runs; a changed word spoils five


def test_quality_rules(docs, empty):
    got = {r["row"]["doc_id"]: r for r in quality.judge(docs).collect()}
    for i, t, *_ in corpus():
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(words), sum(map(len, words)))
        assert got[i]["base_failed"] or len(words) >= 20
    repeated = next(i for i, t, *_ in corpus() if t and t.startswith("again"))
    assert got[repeated]["n_repeat_words"] == 180 and not got[repeated]["kept"]
    assert quality.keep_good_documents(docs).columns == docs.columns
    assert quality.keep_good_documents(empty).count() == 0


def test_personal_data(spark, empty):
    # Invented addresses and numbers; staff numbers only show by their context.
    texts = ["mail a.b@x-y.example.org, 10.0.0.300 10.0.0.1", None, "", "+1 (755) 555-9729 4111 1111 1111 1111"]
    texts += [f"contact {k}0.1.2.{k} now" for k in range(1, 9)] + ["contact AB12345678 now"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = {r["row"]["doc_id"]: [s["value"] for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}
    assert spans[0] == ["a.b@x-y.example.org", "10.0.0.1"] and spans[1] == spans[2] == []
    assert spans[3] == []  # run together, both have too many digits
    assert spans[12] == ["AB12345678"]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "mail [EMAIL], 10.0.0.300 [IP]" and masked[1] is None
    assert personal_data.mask_personal_data(empty).count() == 0


def test_copied_texts_and_set_phrases_hide_no_identifiers(spark):
    # Invented addresses and a made-up staff number.
    texts = [f"contact {k}0.1.2.{k} now" for k in range(1, 9)] + ["contact AB12345678 now"]
    texts = texts * 2 + ["please contact us today"] * 30
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = {r["row"]["doc_id"]: [s["value"] for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}
    assert spans[8] == spans[17] == ["AB12345678"] and spans[18] == []


def test_class_model(docs, empty):
    rows = class_model.score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    assert len(rows) == len(corpus()) and all(r["score"] < 0 and r["n_known"] <= r["n_tokens"] for r in rows)
    assert class_model.score_texts(empty, F.lit(False)).count() == 0


def test_resampling_keeps_the_share(docs, empty):
    got = resampling.resample(docs, docs.filter("doc_id < 20"), 0.5)
    assert got.filter("kept").count() == round(0.5 * len(corpus()))
    assert resampling.resample(empty, empty, 0.5).count() == 0


def test_limits_of_small_groups_lean_on_their_language(spark):
    rows = [("en", "large", 0.0)] * 4950 + [("en", "small", 0.4)] * 50
    measured = spark.createDataFrame(rows, "lang string, source string, symbol_share double").selectExpr(
        "*", "0D as repeated_line_share", "0D as repeated_word_share", "5D as word_length", "false as base_failed")
    got = {r["_source"]: r["max_symbol_share"] for r in quality.thresholds(measured).collect()}
    assert got["large"] == pytest.approx(0.05) and got["small"] == pytest.approx((0.45 + 0.05) / 2)


def test_page_texts(spark):
    html = "<html><head><title>t</title></head><body><nav>menu</nav><div class='{}'>x</div>{}<p>a &amp;\n b<p>c</body>"
    rows = [(1, "http://h/1", html.format("ad", "")), (2, None, None), (3, "http://h/1", "<article><p>in</article>out")]
    rows += [(10 + k, f"http://site/{k}", html.format("strip", f"<p>story {k} {k * 7}</p>")) for k in range(12)]
    got = {r[0]: r[2] for r in pages.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "a & b\nc" and got[2] == "" and got[3] == "in"
    assert got[12].startswith("story 2 14")  # the strip that all pages of the site share is gone


def test_pages_inside_named_elements_and_repeated_notices(spark):
    notice = "<div><p>" + "the same long words on every page " * 5 + "</p></div>"
    bodies = ["<div class='content has-sidebar'><p>the story</p><div class='sidebar'>links</div></div>",
              "<article class='post comments-open'><p>the story</p></article>",
              "<form><div><p>the story</p></div><div class='comments'>me too</div></form>"]
    rows = [(k, f"http://h{k}/", f"<html><body>{b}</body></html>") for k, b in enumerate(bodies)]
    rows += [(10 + k, f"http://site/{k}", f"<html><body>{notice}<section><p>story {k}</p></section></body></html>") for k in range(12)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["url"]: r["text"] for r in pages.page_texts(table).collect()}
    assert [got[f"http://h{k}/"] for k in range(3)] == ["the story"] * 3
    assert [got[f"http://site/{k}"] for k in range(12)] == [f"story {k}" for k in range(12)]


def test_article_apart_from_comments_sidebars_and_teasers(spark):
    long = "<p>" + "what a reader or the site says at length " * 9 + "</p>"
    bodies = {  # made-up comments and notices
        "<p>We <span class='notice'>must</span> go <a class='related-link'>home</a> now</p>": "We must go home now",
        f"<article><p>short story</p><div id='comments'>{long}</div></article>": "short story",
        f"<article><p>short story</p></article><section class='comment-list'>{long}</section>": "short story",
        f"<div><p>short story</p></div><div class='sidebar right'>{long}</div>": "short story",
        f"<div><h1>Title</h1>{long}</div><article><p>read this too</p></article>": "Title\n" + long[3:-5],
        f"<main><h1>Title</h1><article><p>story</p></article></main><div>{'x ' * 5}</div>": "Title\nstory",
        f"<div class='market-share-report'>{long}</div><div class='ad'>buy</div>": long[3:-5],
        "<div class='cookie-notice'><p>we use them</p></div>": "",
    }
    table = spark.createDataFrame([(k, f"http://h{k}/", f"<html><body>{b}</body></html>") for k, b in enumerate(bodies)],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in pages.page_texts(table).collect()}
    assert [got[k] for k in range(len(bodies))] == [t.strip() for t in bodies.values()]
