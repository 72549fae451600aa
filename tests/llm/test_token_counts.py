"""Token counts against the library that the vocabulary file belongs to."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tagflow.llm import token_counts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="needs the vocabulary files")


def test_counts_equal_the_library(spark):
    rng = random.Random(1)
    pieces = [*"aabbtthe  \t\n\x0b\x1c\x1f\x85 　ΣςİıßKé'sdlm0٣½!.<>|🙂漢न", "<|endoftext|>", "é",
              "'ll", "hahaha", "aaaaaaaaa", "the quick "]
    texts = [None, "", " \n", "x" * 5000, "word " * 3000] + [
        "".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(1500)]
    library = Tokenizer.from_file(FILE)
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    found = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), FILE)
    for r in found.collect():
        text = texts[r.doc_id] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (expected, len(text.encode()), expected > 2048), text


def test_forgetting_pieces_changes_nothing(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_PIECES", 3)
    with open(FILE, encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read())
    texts = [f"some words {k} and others {k % 5}".encode() for k in range(40)]
    once = [counter.count([t])[0] for t in texts]
    assert once == counter.count(texts)
