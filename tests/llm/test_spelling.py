"""Spelling variants against brute force over all pairs of words."""

import random
import re
from collections import Counter

import pytest

from tagflow.llm import spelling

SCHEMA = "text string, word string, n int"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute(texts):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w)
                   for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= 6 and n >= 5}
    found = {}
    for w, n in words.items():
        near = [v for v in words if one_edit(w, v)]
        form = min(near, key=lambda v: (-words[v], v), default=None)
        if form and words[form] < 5 * n:
            form = None
        found[w] = [n, len(near), form, form and words[form]]
    rows = set()
    for w, row in found.items():
        root = w
        while found[root][2]:
            root = found[root][2]
        rows.add((w, *row, root))
    return rows


@pytest.mark.parametrize("filter_bytes", [32 << 20, 100])
def test_equals_brute_force(spark, monkeypatch, filter_bytes):
    """Also when the vocabulary takes many slices."""
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)
    rng = random.Random(4)
    texts = [None, "", " 12 ", "x" * 70_000 + " " + "Été×÷ÿs " * 6]
    for _ in range(12):
        word = "".join(rng.choices("aabcéÉÿz", k=rng.randint(6, 9)))
        times = 200
        while times >= 3:
            texts.append(" ".join([rng.choice([word, word.upper() if word.isascii() else word])] * times))
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + rng.choice("abzñ")[:kind] + word[at + (kind != 2):]
            times //= rng.choice([1, 2, 5, 6])
            if rng.random() < 0.1:
                break
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], SCHEMA)
    found = spelling.spelling_variants(docs)
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == brute(texts) and len(rows) == len(set(rows))
    assert any(r[3] and r[5] != r[3] for r in rows)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([("rare words only", "", 0)], SCHEMA)).count() == 0
