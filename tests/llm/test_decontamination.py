"""Phrase search through the positional index against a scan of every text."""

import random

from tagflow.llm import decontamination

DOCS, ITEMS = "doc_id long, text string, items string", "item_id long, text string, n_hit int"


def words(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c if c.isalnum() and c < "\x80" or c > "\x7f" else " "
                   for c in text or "").split(" ")


def scan(text, items, window):
    own = [w for w in words(text) if w]
    hit, found = set(), set()
    for item, phrase in items:
        ids = [w for w in words(phrase) if w]
        for s in range(max(1, len(ids) - window + 1)) if ids else []:
            part = ids[s:s + window]
            for at in range(len(own) - len(part) + 1):
                if own[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_exact_hits_match_a_scan(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 200)
    monkeypatch.setattr(decontamination, "CANDIDATES", 50)
    rng = random.Random(5)
    pool = ["the", "The", "of", "ünd", "a1", "b-c", "漢", "x"]
    items = [(k, " ".join(rng.choices(pool, k=rng.randint(0, 12)))) for k in range(12)] + [(99, None), (3, "the of")]
    docs = [(k, " ".join(rng.choices(pool, k=rng.randint(0, 60)))) for k in range(40)]
    docs += [(50, None), (51, ""), (52, items[0][1]), (53, "of " * 3000), (53, "of " * 3000)]
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS)
    index = decontamination.build_index(spark.createDataFrame([(i, t, "clash") for i, t in docs], DOCS))
    found = decontamination.search_index(index, queries, window=4).collect()
    expected = sorted((i, *scan(t, items, 4)) for i, t in docs)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == expected
    assert all(set(r["items"]) <= set(r.near_items) for r in found)
    # Sending the phrases in several blocks, some of which end inside an item, finds the same.
    assert decontamination.phrase_blocks(queries, 4, 25).count() > 2
    again = decontamination.search_index(index, queries, window=4, most=25).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


def test_proximity_and_verdict(spark):
    phrase = " ".join(f"p{k}" for k in range(13))
    broken = phrase.replace("p6", "p6 extra")
    rows = [(1, phrase + " z" * 247, ""), (2, phrase + " z" * 248, ""), (3, broken, ""), (4, None, "")]
    docs = spark.createDataFrame(rows, DOCS)
    items = spark.createDataFrame([(7, phrase, 0)], ITEMS)
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, items).collect()}
    assert [found[k].contaminated for k in (1, 2, 3, 4)] == [True, False, False, False]
    assert (found[3]["items"], found[3].near_items) == ([], ["7"])
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4}
    none = spark.createDataFrame([], ITEMS)
    assert decontamination.drop_contaminated(docs, none).count() == 4
    assert decontamination.drop_contaminated(spark.createDataFrame([], DOCS), items).count() == 0
