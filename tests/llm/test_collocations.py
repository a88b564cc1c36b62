"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from quipu.llm import collocations

SCHEMA = "text string, lang string"


def expected(rows, longest=3, least=10, reported=2000):
    counts, totals, out = {}, Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[at : at + size])] += 1
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            inside = any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in found.items())
            if not inside:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(tuple(r) for r in collocations.collocations(docs, "text", "lang", **options).collect())


def _texts(count, seed, vocabulary):
    draw = random.Random(seed)
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n", "!", " - "]
    return ["".join(draw.choice(vocabulary) + draw.choice(marks) for _ in range(draw.randrange(40))) for _ in range(count)]


def test_equals_plain_counts(spark):
    words = ["New", "york", "CITY", "Ñandú", "ñandú", "the", "the", "the", "a'b", "x", "日本"]
    rows = [(t, lang) for i, lang in enumerate(["en", "es", None, "und"]) for t in _texts(60, i, words)]
    rows += [("san jose costa rica. " * 30, "es"), (None, "en"), ("", "fr"), ("solo", None), ("a a a a a a a a a a a a a", "aa")]
    want = expected(rows)
    assert len(want) > 50
    assert found(spark, rows, shard_bytes=500) == want


def test_longer_phrases_and_report_limit(spark):
    rows = [("uno dos tres cuatro cinco. " * 12 + "uno dos. " * 40, "es")] + [(t, "es") for t in _texts(80, 9, ["uno", "dos", "tres", "seis"])]
    assert found(spark, rows, longest=5, least=4, reported=7) == expected(rows, longest=5, least=4, reported=7)
    assert found(spark, rows, longest=2, least=4) == expected(rows, longest=2, least=4)


def test_large_counts_stay_exact(spark):
    """Products beyond 64 bits: a phrase counted 4 billion times among parts counted 5 and 6 billion times."""
    a, left, right = 4_000_000_007, 5_000_000_029, 6_000_000_041
    frequent = spark.createDataFrame([("en", "big", 1, left), ("en", "data", 1, right), ("en", "big data", 2, a)], "lang string, phrase string, words int, count long")
    cut = collocations._best_cut(frequent.where("words > 1").withColumnRenamed("count", "a"), frequent, 3).first()["cut"]
    assert tuple(cut) == (1000000 * a * a // (left * right), 1, left, right)


def test_no_words(spark):
    assert found(spark, []) == []
    assert found(spark, [(None, None), ("", "en"), (" .,\n", "en")]) == []
