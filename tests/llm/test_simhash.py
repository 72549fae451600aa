"""Near-duplicate groups against brute force over all pairs."""

import random
import re

import pytest
import xxhash

from tagflow.llm import simhash

SCHEMA = "doc_id long, text string, fp string"


def plain_fingerprint(text):
    table = {c: c + 32 for c in range(65, 91)}
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(table)) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(points, max_bits):
    """Smallest id reachable over links, for {id: fingerprint}."""
    group = {i: i for i in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if (points[a] ^ points[b]).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices("Ab cd éf gh i jk lm no pq".split(" "), k=60)) for _ in range(6)]
    texts = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "One two", 5: "one two\x0bthree FOUR five"}
    for k in range(60):
        words = base[k % 6].split(" ")
        words[rng.randrange(60)] = f"w{k % 13}"
        texts[k + 10] = " ".join(words)
    rows = [(i, t, "clash") for i, t in texts.items()]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fp % (1 << 64) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == brute_groups(prints, 4)
    assert len(set(found[i].component_id for i in found)) < len(found)


@pytest.mark.parametrize(("max_bits", "segments", "dense"), [(4, 3, 4096), (4, 3, 2), (3, 2, 2), (5, 4, 4096),
                                                             (2, 4, 3), (0, 3, 2)])
def test_links_connect_what_all_pairs_connect(spark, max_bits, segments, dense):
    rng = random.Random(max_bits)
    points, centre = {}, [rng.getrandbits(64) for _ in range(5)]
    for k in range(90):
        value = centre[k % 5]
        for bit in rng.sample(range(64), rng.randint(0, 5)):
            value ^= 1 << bit
        points[k] = value
    points = {i: v for v, i in {v: i for i, v in reversed(points.items())}.items()}
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in points.items()]
    links = simhash.hamming_links(spark.createDataFrame(signed, "id long, fp long"), max_bits, segments, dense)
    group = {i: i for i in points}
    pairs = [(r.a, r.b) for r in links.collect()]
    assert all((points[a] ^ points[b]).bit_count() <= max_bits for a, b in pairs)
    for _ in points:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    assert group == brute_groups(points, max_bits)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "same words here", "x"), (2, "same words here", "y"), (3, "others", None), (None, "others", "z")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fp"]
    assert {r.doc_id for r in kept.collect()} == {1, 3, None}
    assert simhash.keep_one_of_each_group(spark.createDataFrame([], SCHEMA)).count() == 0
