import random
import re

from quipu.llm import licences as lc
from quipu.session import read_input
from tests.conftest import ODD

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for label, phrase in lc.PHRASES:
        p = phrase.split()
        places += [(i, label) for i in range(len(words) - len(p) + 1) if words[i : i + len(p)] == p]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_match_brute_force(spark, tmp_path):
    draw = random.Random(4)
    vocabulary = [w for _, p in lc.PHRASES for w in p.split()] + ["the", "x", "license"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randrange(0, 60))) for _ in range(300)]
    texts += [" ".join(p for _, p in draw.choices(lc.PHRASES, k=5)) for _ in range(50)]
    texts += [None, "", "CC-BY-NC", "under the", "MIT License", "é", "cc by nc " * 500]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r[1:6]) for r in lc.licensed_documents(spark, str(tmp_path)).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_notices(spark):
    texts = [
        "x. This work is licensed under the GNU General Public License, version 3.",
        "Permission is hereby granted, free of charge, to any person getting a copy of this software and associated documentation files",
        "the general public of the free software version",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ]
    found = lc.scan_licences(spark.createDataFrame(list(enumerate(texts)), "id long, t string"), "id", "t").orderBy("id").collect()
    assert [[(s["label"], s["first"]) for s in r["spans"]] for r in found] == [[("gpl-3", 4)], [("mit", 0)], [], [("bsd", 0)]]


def labels(spark, texts):
    found = lc.scan_licences(spark.createDataFrame(list(enumerate(texts)), "id long, t string"), "id", "t").orderBy("id").collect()
    return [sorted(s["label"] for s in r["spans"]) for r in found]


def test_licences_whose_names_share_words(spark):
    cc, gpl = "Creative Commons Attribution{} 4.0 International License", "GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    expected = {
        cc.format("-NonCommercial-ShareAlike"): ["cc-by-nc", "cc-by-sa"],
        cc.format("-NonCommercial-NoDerivatives"): ["cc-by-nc", "cc-by-nd"],
        cc.format("-NonCommercial"): ["cc-by-nc"],
        cc.format("-Non-Commercial"): ["cc-by-nc"],
        cc.format("-NoDerivatives"): ["cc-by-nd"],
        cc.format(" (CC BY)"): ["cc-by"],
        gpl.format("", 3): ["gpl-3"],
        gpl.format("", 2): ["gpl-2"],
        gpl.format("", 1): [],
        gpl.format("Lesser ", 2.1): ["lgpl-2"],
        gpl.format("Affero ", 3): ["agpl-3"],
        "licensed under the GNU General Public License version 3": ["gpl-3"],
        "licensed under the GNU Lesser General Public License version 3": ["lgpl-3"],
    }
    assert labels(spark, expected) == list(expected.values())


def test_one_word_changed_or_inserted(spark):
    texts, expected = [], []
    for label, template in lc.TEMPLATES:
        words = template.split()
        if len(words) < 20:
            continue
        for at in range(3, len(words) - 3):
            texts += [" ".join([*words[:at], "zzz", *words[at + drop :]]) for drop in (0, 1)]
            expected += [[label]] * 2
    assert labels(spark, texts) == expected


def test_repeated_notices_and_long_gaps(spark):
    notice = dict(lc.TEMPLATES)["mit"].split()
    half = " ".join(notice[:10])
    texts = [" ".join(notice * 3), f"{half} {'zzz ' * 4}{' '.join(notice[10:])}", f"{half} {'zzz ' * 5}{' '.join(notice[10:])}"]
    assert labels(spark, texts) == [["mit"] * 3, ["mit"], []]


def test_job_on_odd_rows_and_empty_table(spark):
    rows = {r["doc_id"]: r["text"] for r in read_input(spark, ODD, "documents").collect()}
    for r in lc.licensed_documents(spark, ODD).collect():
        assert tuple(r[1:6]) == brute_force(rows[r["doc_id"]])
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert lc.scan_licences(spark.createDataFrame([], "id long, t string"), "id", "t").count() == 0
