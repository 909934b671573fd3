"""Phrase mining against a count of every phrase, on small texts made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import phrases


def best_phrases(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        often = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = defaultdict(int)
        for p in often:
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], f[p])
        scored = []
        for p in often:
            if 100 * inside[p] < 80 * f[p]:
                score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("block", [50, 1 << 21])
def test_best_phrases_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK", block)
    monkeypatch.setattr(phrases, "SLICE", 37)
    monkeypatch.setattr(phrases, "EDGE", 4)  # dense tiles on few words
    dice = random.Random(4)
    words = ["New", "york", "City", "Ünit", "ünit", "a", "a", "the\tof", "x.y", "end!", "汉字", "b\n", " ", "q"]
    rows = [(dice.choice(["en", "de", None, "und"]), " ".join(dice.choices(words, k=dice.randrange(60)))) for _ in range(80)]
    rows += [("en", None), (None, ""), ("fr", " . "), ("en", "New York City hall " * 30), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, a int").repartition(3)
    found = [tuple(r) for r in phrases.mine_phrases(docs, least=5, top=40).collect()]
    assert sorted(found) == best_phrases(rows, 5, 40)


def test_no_phrases_in_an_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.mine_phrases(docs).collect() == []
    docs = spark.createDataFrame([(None, None), ("en", "")], "lang string, text string")
    assert phrases.mine_phrases(docs).collect() == []


def test_dense_and_sparse_tiles_count_alike():
    dice = np.random.default_rng(2)
    left, right = (np.minimum(dice.zipf(1.3, 400_000), 90_000) for _ in range(2))
    keys, times = phrases.count_pairs(left, right, 90_001)
    expected, n = np.unique(left * 90_001 + right, return_counts=True)
    order = np.argsort(keys)
    assert (keys[order] == expected).all() and (times[order] == n).all()
