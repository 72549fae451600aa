"""Text statistics against plain counting, and rules learned from made-up texts."""

import random
import re

from tagflow.llm import quality_rules

SCHEMA = "doc_id long, text string, kept string"


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_counts_match_plain_counting(spark):
    rng = random.Random(4)
    pieces = ["a", "b", "é", "漢|", "#", " ", "  ", "\n", "\n", "\t", " ", "\x1c", "b c", " the ", "\x0b"]
    texts = [None, "", "\n \n", "a b a b a b", "x y z x y z"] + [
        "".join(rng.choices(pieces, k=rng.randint(1, 80))) for _ in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA), []).collect():
        n, chars, symbols, dup, repeated = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            n, chars, symbols, dup, repeated), repr(texts[r.doc_id])
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n) and r.kept == (not r.base_failed)


def test_rules_find_held_out_junk(spark):
    rng = random.Random(6)

    def text(k):
        words = [rng.choice(["lorem", "Ipsum", "dolor", "sit", "amet"]) + str(rng.randrange(99)) for _ in range(80)]
        return " ".join(w.upper() + "!!" for w in words) if k % 4 == 0 else " ".join(words) + "."

    docs = spark.createDataFrame([(k, text(k), "") for k in range(400)] + [(None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(200)] + [(None, 0), (5, None)],
                                   "doc_id long, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [k for k in range(400) if k % 4]
    assert quality_rules.rules_from_labels(docs, labels.limit(0)) == []
    assert quality_rules.keep_good(docs.limit(0), labels).count() == 0


def test_only_the_sample_is_measured_to_learn(spark, tmp_path):
    """One Python step, above the join with the labelled sample."""
    spark.createDataFrame([(1, "a b")], "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    sample = spark.createDataFrame([(1, 0)], "doc_id long, quality int")
    plan = quality_rules.labelled_statistics(docs, sample)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.index("ArrowEvalPython") < plan.index("BroadcastHashJoin")
