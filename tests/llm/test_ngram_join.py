"""Groups of similar documents against brute force over all pairs."""

import random
import re

import pytest

from tagflow.llm import ngram_join

SCHEMA = "doc_id long, text string, size string, component string"


def plain_set(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute_groups(texts, percent=85):
    """{id: smallest id reachable over links} for {id: text}."""
    sets, group = {i: plain_set(t) for i, t in texts.items()}, {i: i for i in texts}
    linked = [(a, b) for a in texts for b in texts
              if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def near_copies(rng, bases, copies, length):
    """Copies of made-up texts, each with a few of its words replaced."""
    texts = []
    for _ in range(bases):
        base = [f"w{rng.randrange(400)}" for _ in range(length)]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(length)] = f"x{rng.randrange(30)}"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("length", "percent"), [(60, 85), (130, 85), (40, 60), (25, 100)])
def test_groups_match_brute_force(spark, length, percent):
    rng = random.Random(length)
    texts = dict(enumerate(near_copies(rng, 5, 30, length), 100))
    texts |= {1: None, 2: "", 3: " \t\r\n", 4: "One", 5: "one", 6: "one two three", 7: "ONE  two\x0bthree", 8: "É x",
              9: "é x", 10: "a b c d", 11: "a b c d e"}
    rows = [(i, t, "clash", None) for i, t in texts.items()]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, SCHEMA), percent=percent).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_groups(texts, percent)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(plain_set(t)) for i, t in texts.items()}
    assert len(found) == len(texts)


def test_members_that_link_across_groups_are_found(spark):
    """Chains in which only members, not the heads of their groups, are similar."""
    rng = random.Random(9)
    texts, words = {}, [f"w{k}" for k in range(120)]
    for i in range(70):
        words[rng.randrange(120)] = f"v{i}"
        texts[i] = " ".join(words)
    texts |= {i + 70: t for i, t in texts.items() if i % 9 == 0}
    found = ngram_join.similar_documents(
        spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_groups(texts)


def test_long_repeated_and_missing_rows(spark):
    rng = random.Random(1)
    long = " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(70_000))
    rows = [(1, long), (2, long + " end"), (3, "some other words here"), (3, "some other words here"),
            (3, "nothing like it at all"), (None, "nothing like it at all"), (None, "no id and no copy")]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = sorted(((r.doc_id, r.component_id) for r in ngram_join.similar_documents(docs).collect()), key=str)
    assert found == [(1, 1), (2, 1), (3, 3), (3, 3), (3, 3), (None, 3), (None, None)]
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_registered_columns(spark, tmp_path):
    spark.createDataFrame([(5, "a b c d e"), (4, "A b c  d e")], "doc_id long, text string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    found = ngram_join.document_similarity_groups(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(4, 2, 4), (5, 2, 4)]
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
