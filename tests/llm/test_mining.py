"""Collocations, periodic runs and secrets against plain versions, on rows made up for the tests."""

import base64
import bz2
import gzip
import random
import re
import urllib.parse
from collections import Counter

import numpy as np
import pytest

from kestrel.llm import collocations, repetition, secrets

SCHEMA = "doc_id long, text string, lang string, phrase string, f long"


def prose() -> list[tuple]:
    """Texts from few words, with set phrases, copies, odd white space and odd rows."""
    rng = random.Random(8)
    common = [f"w{i}" for i in range(25)] + ["É", "字", "Be"]
    rows = []
    for i in range(240):
        words = []
        for _ in range(rng.randint(0, 60)):
            words.append(rng.choice(common) + rng.choice(["", "", "", "", ".", ", ", "\n", "\t", "\x0b!"]))
            if rng.random() < 0.1:
                words.append(rng.choice(["New York Times", "in spite of the", "a a a a a a", "new york"]))
        rows.append((i, " ".join(words), rng.choice(["en", "de", None]), "clash", 1))
    return rows + rows[:40] + [(900, None, "en", None, None), (901, "", None, None, None), (902, " .\n", "xx", None, None)]


def plain_collocations(rows: list[tuple], least: int, percent: int, top: int) -> list[tuple]:
    out = []
    for lang in {r[2] or "und" for r in rows}:
        f, n = Counter(), 0
        for _, text, key, *_ in rows:
            if (key or "und") != lang:
                continue
            lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
                words = tuple(re.findall(r"[^\x20\x09]+", piece))
                n += len(words)
                f.update(words[i:i + k] for k in range(1, 6) for i in range(len(words) - k + 1))
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        found = []
        for p in frequent:
            if not any(len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) and 100 * f[q] >= percent * f[p]
                       for q in frequent):
                score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, percent, top", [(12, 100, 2000), (5, 80, 30), (40, 100, 2000)])
def test_collocations_match_plain_counts(spark, monkeypatch, least, percent, top):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 2000)
    docs = spark.createDataFrame(prose(), SCHEMA).repartition(5)
    rows = collocations.collocations(docs, least=least, percent=percent, top=top).collect()
    want = plain_collocations(prose(), least, percent, top)
    assert want and sorted(map(tuple, rows)) == want


def test_scores_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000_000
    counts = [("en", "", 0, 4 * big), ("en", "a", 1, big + 1), ("en", "b", 1, big), ("en", "a b", 2, big)]
    monkeypatch.setattr(collocations, "frequent_runs", lambda *_: spark.createDataFrame(
        counts, "lang string, phrase string, size int, f long"))
    row = collocations.collocations(spark.createDataFrame([], SCHEMA)).first()
    assert row["score"] == 1000 * big * 4 * big // ((big + 1) * big)


def test_no_collocations_without_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_full_summaries_keep_what_is_frequent():
    rng = np.random.default_rng(3)
    codes = np.concatenate([rng.integers(0, 100_000, 20_000), np.repeat([7, 11, 13], [300, 250, 201])])
    rng.shuffle(codes)
    capacity, taken = len(codes) // 200 + 1, 0
    held = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for part in np.array_split(codes, 40):
        *held, off = collocations.summarise(np.concatenate([held[0], part]), np.concatenate(
            [held[1], np.ones(len(part), np.int64)]), capacity)
        taken += off
        assert len(held[0]) <= capacity
    assert taken < 200 and {7, 11, 13} <= set(held[0].tolist())
    for code, n in zip(*held):
        assert n <= (codes == code).sum() <= n + taken


def plain_runs(words: list, least: int) -> list[tuple]:
    n, out = len(words), []
    for q in range(1, n // 2 + 1):
        i = q
        while i < n:
            begin = i
            while i < n and words[i] == words[i - q]:
                i += 1
            start, length = begin - q, i - begin + q
            if length >= max(least, 2 * q) and not any(
                    words[start + p:start + length] == words[start:start + length - p] for p in range(1, q)):
                out.append((start, length, q))
            i += i == begin
    return sorted(out, key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[bytes]:
    """Blocks of few different words, repeated, joined and cut in odd places."""
    letters = "abcd"[:rng.randint(1, 4)]
    blocks = [rng.choices(letters, k=rng.randint(1, 9)) for _ in range(3)]
    words = []
    for _ in range(rng.randint(0, 8)):
        words += rng.choice(blocks) * rng.randint(1, 6) + rng.choice([[], ["x"]])
        if rng.random() < 0.2:
            words *= 2
    return [w.encode() for w in words[:200]]


def test_runs_match_all_pairs_of_words():
    rng = random.Random(4)
    for _ in range(1500):
        words = repetitive(rng)
        assert repetition.find_runs(words) == plain_runs(words, 12)


def test_long_periodic_texts_take_linear_work():
    assert repetition.find_runs([b"la"] * 300_000) == [(0, 300_000, 1)]
    line = b"one line that is said over and over".split()
    assert repetition.find_runs(line * 30_000) == [(0, 240_000, 8)]


def test_periodic_runs_of_documents(spark):
    rng = random.Random(6)
    texts = [b" ".join(repetitive(rng)).decode() for _ in range(60)] + [None, "", " \n ", "one", "é 字\t" * 9, "é 字\t" * 9]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = repetition.periodic_runs(docs.repartition(3)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r["doc_id"]] or "").split()
        runs = plain_runs(words, 12)
        assert [tuple(x) for x in r["runs"]] == runs
        dropped = {i for a, n, q in runs for i in range(a + q, a + n)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert repetition.periodic_runs(docs.limit(0)).count() == 0


# Credentials made up for the tests.
TOKEN, KEY = 'Api_Key = "zz9plural"', "AKIA" + "Q2W3" * 5


def encoded(text: str) -> dict[str, str]:
    return {
        "url": "".join(f"%{b:02X}" for b in text.encode()),
        "twice": urllib.parse.quote(urllib.parse.quote(text)),
        "unicode": "".join(f"\\u{ord(c):04x}" for c in text),
        "references": "".join(f"&#{ord(c)};" for c in text),
        "base64": base64.b64encode(text.encode()).decode(),
        "gzip": base64.b64encode(gzip.compress(text.encode())).decode(),
        "bzip2 in base64 in base64": base64.b64encode(base64.b64encode(bz2.compress(text.encode()))).decode(),
    }


@pytest.mark.parametrize("how", encoded(""))
def test_secrets_in_layers(how):
    hidden = encoded(f"plain words {TOKEN} and more")[how]
    text = f"é {KEY} then {hidden} end"
    plain, spans = secrets.find_secrets(text)
    assert [text[a:b] for a, _, b in plain] == [KEY]
    (a, kind, b), = [s for s in spans if s not in plain]
    assert kind == 0 and text.index(hidden) <= a < b <= text.index(hidden) + len(hidden)
    if how in ("url", "unicode", "references"):
        assert text[a:b] == encoded(TOKEN[:-1])[how]


def test_secret_in_base64_is_placed_exactly():
    text = f"é {base64.b64encode(('ab ' + TOKEN + ' and more').encode()).decode()}"
    (a, _, b), = secrets.find_secrets(text)[1]
    assert (a, b) == (2 + 4, 2 + -(-(3 + len(TOKEN) - 1) * 4 // 3))


def test_layers_end_on_data_that_decodes_to_itself(monkeypatch):
    same = secrets.BASE64.search("A" * 16)
    monkeypatch.setattr(secrets, "_from_base64", lambda layer, m: iter([layer]))
    assert same and secrets.find_secrets("A" * 16) == ([], [])


def plain_secrets(text: str) -> list[tuple]:
    found = [(m.start(), "assign", m.end()) for m in re.finditer(
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[0], secrets.KINDS.index(s[1])))


def test_secrets_match_plain_patterns(spark):
    rng = random.Random(2)
    pieces = ["token", "toKen", "toKen", "ſecret", "PASSWD", "api_key", "ApiKey", "=", ":", " ", '"', "'", "abc", "0123456789ab",
              "AKIA", "AKIAAAAA", "ZZZZ9999", "deadbeef", "é", "\n", "%41", "x.-"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(1500)] + [None, "", "a" * 200_000, "token=" * 9000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, plain string")
    rows = secrets.scan_secrets(docs.repartition(3)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_secrets(texts[r["doc_id"]] or "")
        assert [(s["start"], s["kind"], s["end"]) for s in r["plain"]] == want
        assert {(s["start"], s["kind"], s["end"]) for s in r["spans"]} >= set(want)
    assert secrets.scan_secrets(docs.limit(0)).count() == 0
