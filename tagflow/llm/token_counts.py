"""Token counts of texts under a word-level byte-pair vocabulary.

Only the number of tokens is wanted, so no token strings are built. Merges run on
many pre-tokens at once: their symbols lie end to end in one integer array, and in
each round every pre-token applies its own lowest-ranked pair wherever it occurs,
until no pair has a rank. What survives is counted. Words repeat, so the count of
each distinct white-space-separated piece is remembered between batches.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagflow.llm.tables import small_batches, utf8
from tagflow.sources.tables import read_table

REMEMBERED_PIECES = 1 << 19
NO_RANK = np.iinfo(np.int64).max


class TokenCounter:
    """Counts tokens as the vocabulary file's own library does, without adding special ones.

    ``spec`` is the text of a tokenizer file with a byte-pair model whose
    pre-tokens never span white space. Strings of its special tokens inside a
    text count as one token each.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        library = Tokenizer.from_str(spec)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        model = parsed["model"]
        self.vocab = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = max(self.vocab.values()) + 1
        made = [a.removesuffix(self.suffix) + b if self.suffix and a.endswith(self.suffix)
                else a + b for a, b in pairs]
        keys = np.array([self.vocab[a] * self.width + self.vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.products = np.array([self.vocab[m] for m in made], np.int64)
        special = [t["content"].encode() for t in parsed["added_tokens"]]
        self.special = re.compile(b"|".join(map(re.escape, sorted(special, key=len, reverse=True)))
                                  if special else rb"(?!)")
        self.pieces: dict[bytes, int] = {}
        self.words: dict[str, int] = {}

    def count(self, texts: list[bytes]) -> list[int]:
        """Number of tokens of each UTF-8 text."""
        totals, waiting = [], []
        for k, text in enumerate(texts):
            parts = self.special.split(text)
            pieces = [piece for p in parts for piece in p.split()] if parts[1:] else text.split()
            found = list(map(self.pieces.get, pieces))
            if None in found:
                waiting.append((k, [p for p, n in zip(pieces, found) if n is None]))
            totals.append(len(parts) - 1 + sum(filter(None, found)))
        if waiting:
            if len(self.pieces) > REMEMBERED_PIECES:
                self.pieces.clear()
            self._learn(list({p for _, pieces in waiting for p in pieces}))
            for k, pieces in waiting:
                totals[k] += sum(map(self.pieces.__getitem__, pieces))
        return totals

    def _learn(self, pieces: list[bytes]) -> None:
        split = [[w for w, _ in self.pre_tokenizer.pre_tokenize_str(
            self.normalizer.normalize_str(p.decode("utf-8", "replace")))] for p in pieces]
        if len(self.words) > REMEMBERED_PIECES:
            self.words.clear()
        new = list({w for words in split for w in words if w and w not in self.words})
        if new:
            self.words.update(zip(new, self.merged_lengths(new).tolist()))
        self.pieces.update((p, sum(self.words[w] for w in words if w))
                           for p, words in zip(pieces, split))

    def merged_lengths(self, words: list[str]) -> np.ndarray:
        """Symbols left of each word after all merges."""
        vocab, suffix = self.vocab, self.suffix
        symbols = [vocab[c] for w in words for c in (*w[:-1], w[-1] + suffix)]
        ids = np.array(symbols, np.int64)
        seq = np.repeat(np.arange(len(words)), [len(w) for w in words])
        left = np.zeros(len(words), np.int64)
        while len(ids):
            rank = np.full(len(ids), NO_RANK)
            pair = ids[:-1] * self.width + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            fits = (self.keys[at] == pair) & (seq[:-1] == seq[1:])
            rank[:-1][fits] = self.ranks[at[fits]]
            starts = np.flatnonzero(np.r_[True, seq[1:] != seq[:-1]])
            sizes = np.diff(np.r_[starts, len(seq)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done = lowest == NO_RANK
            ends = done[starts]
            left[seq[starts[ends]]] = sizes[ends]
            here = np.flatnonzero((rank == lowest) & ~done)
            if len(here):  # of a run of overlapping pairs, take every other one from its start
                first = np.r_[True, np.diff(here) != 1]
                run = np.maximum.accumulate(np.where(first, np.arange(len(here)), 0))
                here = here[(np.arange(len(here)) - run) % 2 == 0]
                ids[here] = self.products[rank[here]]
            keep = ~done
            keep[here + 1] = False
            ids, seq = ids[keep], seq[keep]
        return left


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """UTF-8 length and token count of every text.

    Returns (doc_id, n_bytes, n_tokens, over_limit), one row per input row.
    Null and empty texts have 0 tokens; ``over_limit`` marks texts of more than
    ``limit`` tokens. The file is read once, where the query is planned, and its
    text travels with the tasks.
    """
    small_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(spec.value)
        for texts in batches:
            yield pa.array(counter.count(texts.to_pylist()), pa.int64())

    counted = docs.select("doc_id", F.octet_length(utf8()).cast("long").alias("n_bytes"),
                          tokens(utf8()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents; the folder of vocabularies is $TOKENIZER_DIR."""
    return count_tokens(read_table(spark, tables_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
