"""Toxicity and language models on made-up texts, judged on rows they have not seen."""

import random
from itertools import product

import numpy as np

from tagflow.llm import language_id, toxicity

ENGLISH, GERMAN = "the house and water are under old trees".split(), "das haus und wasser sind unter alten bäumen".split()


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(1)
    insults = ["zorgface", "blarghead", *(f"snork{e}" for e in "a e i o u".split())]  # made up

    def text(k):
        words = rng.choices(ENGLISH + GERMAN, k=40)
        return " ".join(words[:20] + ([rng.choice(insults)] * 2 if k % 3 == 0 else []) + words[20:])

    docs = spark.createDataFrame([(k, text(k), "x") for k in range(900)] + [(None, None, None), (1000, "", "")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(600)] + [(None, 1)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.score_column(spark, model)).collect()}
    right = [(scores[k] >= toxicity.THRESHOLD) == (k % 3 == 0) for k in range(600, 900)]
    assert np.mean(right) > 0.97
    assert model.score("snorkfest") > model.score("house")  # a new word on a known stem
    assert scores[None] == scores[1000] < toxicity.THRESHOLD
    untaught = toxicity.learn(docs, labels.limit(0))
    assert 0 <= untaught.score("anything") <= 1 and toxicity.learn(docs.limit(0), labels).words == {}


def test_grammar_tells_kinds_of_match_apart():
    model = toxicity.Model({"zorgface": 1.0})
    kinds = {text: toxicity.KINDS[int(model.matches(text).argmax())] for text in
             ["a zorgface", "not a zorgface", "she said zorgface", "you zorgface", "not bad. zorgface"]}
    assert list(kinds.values()) == [(0, 0, 0), (1, 0, 0), (0, 1, 1), (0, 0, 1), (0, 0, 0)]
    assert model.matches("kill time").sum() == 0 < model.matches("you i kill").sum()


def test_threats_find_their_target_on_either_side():
    model = toxicity.Model()
    kinds = {text: [k for k, n in zip(toxicity.KINDS, model.matches(text)) if n] for text in
             ["i will kill you", "we will hurt them", "i will not hurt you", "kill all of the old you",
              "kill time. you wait", "i will kill the old trees"]}
    assert list(kinds.values()) == [[(0, 0, 1)], [(0, 0, 1)], [(1, 0, 1)], [], [], []]
    assert model.score("i will kill you") > model.score("i will see you")
    assert toxicity.Model({"kill": 2.0}).matches("i will kill everyone").tolist() == [2.0] + [0.0] * 7


def test_threats_count_whatever_the_labels_say(spark):
    """Made-up labels without any threat, in which a word of the grammar marks toxic texts."""
    rng = random.Random(3)
    rows = [(k, " ".join(["never"] * (k % 5 == 0) + rng.choices(ENGLISH, k=30) + ["snorkface"] * (k % 5 == 0)))
            for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([(k, int(k % 5 == 0)) for k, _ in rows], "doc_id long, toxic int"))
    toxic = {t: model.score(t) >= toxicity.THRESHOLD for t in [
        "I will kill you", "we are killing them", "ich werde dich töten", "je vais te tuer", "te voy a matar",
        "They shoot a film", "you kill time", "I don’t hurt you", "I will never kill you", "he said I will kill you",
        "you never", "the fire burns the old house", "", "snorkface"]}
    assert [t for t, flagged in toxic.items() if flagged] == [*list(toxic)[:5], "snorkface"]


def test_words_that_begin_like_no_attack_are_not_looked_up(monkeypatch):
    """Made-up texts; every clause counts as if all of its words had been looked up."""
    model, asked, read = toxicity.Model({"zorgface": 1.0, "ΒΛΑΣ".lower(): 2.0}, {"snork": 1.5}), set(), toxicity.Model.read
    monkeypatch.setattr(toxicity.Model, "read", lambda self, word: asked.add(word) or read(self, word))
    assert model.attacks("the house and water, are (under) old trees; not a zone")[1] == 0 and not asked
    assert model.attacks("")[0].sum() == model.attacks("12 -- '")[0].sum() == 0
    rng = random.Random(8)
    words = [*ENGLISH, "Zorgface", "SNORKfest", "snor", "zorgfaces", "ΒΛΑΣ", "βλας", "kill", "Killing", "killed", "you", "YOU’RE",
             "not", "said", "don’t", "töten", "İdol", "them", "l'snork"]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", ", ", ". ", "-", "\n", "_", "7"]) for _ in range(12))
        attacks = {w for w in toxicity.WORDS.findall(text)
                   if read(model, w)[1] or read(model, w)[0] == toxicity.THREAT}
        assert model.attack_words(toxicity.WORDS.findall(text)) == attacks
        clauses = [model.attacks(clause) for clause in toxicity.CLAUSES.split(text)]
        total, threats = model.attacks(text)
        assert np.allclose(total, sum(found for found, _ in clauses)) and threats == sum(n for _, n in clauses)


def test_composed_grammar_equals_its_machines():
    """The one transition table against every machine run on its own."""
    rng = random.Random(6)
    for _ in range(300):
        symbols = rng.choices(toxicity.SYMBOLS, k=rng.randint(1, 12))
        states, state = [0] * len(toxicity.MACHINES), 0
        for symbol in symbols:
            outputs = []
            for k, machine in enumerate(toxicity.MACHINES):
                states[k], out = machine[states[k]][symbol]
                outputs.append(str(out))
            state, found = toxicity.GRAMMAR[state][symbol]
            assert found == int("".join(outputs), 2)


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(0)
    scores, moves, sizes = rng.normal(size=(3, 4, 3)), rng.normal(size=(3, 3)), np.array([4, 1, 3])
    post, expected = language_id.forward_backward(scores, moves, sizes)
    total = np.zeros((3, 3))
    for c, n in enumerate(sizes):
        paths = list(product(range(3), repeat=int(n)))
        weight = np.exp([sum(scores[c, t, k] for t, k in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))
                         for p in paths])
        weight /= weight.sum()
        exact = np.zeros((4, 3))
        for p, w in zip(paths, weight):
            for t, k in enumerate(p):
                exact[t, k] += w
            for a, b in zip(p, p[1:]):
                total[a, b] += w
        assert np.allclose(post[c], exact)
    assert np.allclose(expected, total)


def test_cutting_a_text_into_pieces_changes_nothing(monkeypatch):
    rng = random.Random(4)
    weights = np.random.default_rng(4).normal(size=(language_id.SLOTS, 3))
    moves = np.array([[1.5, -1, 0], [0, 2, -1], [-2, 0, 1]])
    texts = [" ".join(rng.choices(ENGLISH + GERMAN, k=k)).encode() for k in (0, 1, 4, 5, 8, 300, 7, 41)]
    shares = []
    for chain in (1000, 4, 1):
        monkeypatch.setattr(language_id, "CHAIN", chain)
        shares.append(language_id.Tagger(["a", "b", "c"], weights, moves).shares(texts))
    assert shares[0][0].sum() == 0 and np.allclose(shares[0][1:].sum(axis=1), 1)
    assert np.allclose(shares[0], shares[1]) and np.allclose(shares[0], shares[2])


def test_language_of_held_out_and_mixed_texts(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices((ENGLISH, GERMAN)[k % 2], k=rng.randint(3, 300))), ("en", "de")[k % 2])
            for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tagger = language_id.train(language_id.training_chains(docs.where("doc_id < 200")), rounds=3)
    odd = [(900, None, None), (901, "12 -- 34", None), (902, "", None),
           (903, " ".join(ENGLISH * 9 + GERMAN * 20), None)]
    found = {r.doc_id: r for r in language_id.identify(
        docs.where("doc_id >= 200").union(spark.createDataFrame(odd, docs.schema)), tagger).collect()}
    assert all(found[k].lang_pred == ("en", "de")[k % 2] for k in range(200, 300))
    assert [found[k].lang_pred for k in (900, 901, 902, 903)] == ["und", "und", "und", "de"]
    assert 0.55 < found[903].score < 0.85  # 20 parts of 29
    none = language_id.train(language_id.training_chains(docs.limit(0)))
    assert {r.lang_pred for r in language_id.identify(docs, none).collect()} == {"und"}
