"""Language of texts that may switch between languages, word by word.

A linear-chain conditional random field labels every word. What speaks for a language
is read from the word itself: the word as a whole, its first and last letters, and the
character n-grams inside; transition weights learned with them say how likely the
language changes between neighbours. Forward-backward gives each word's posterior, and
a document gets the language with the largest share. A text is one chain, however long.
It is worked through in pieces of ``CHAIN`` words at once, which pass each other what the
words before and after them say, so the cuts change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tagflow.llm.tables import fold, small_batches, stable_sample, utf8
from tagflow.sources.tables import read_table

CHAIN = 64
SLOTS = 1 << 16             # hashed features
TRAINING_CHAINS = 4_000
REMEMBERED_BYTES = 1 << 26
UNKNOWN = "und"


def letters(piece: bytes) -> str:
    word = piece.decode("utf-8", "replace").lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of words in lower case, as two arrays (slot, word number).

    Each word has itself, its first and last two and three letters, and all its
    bigrams and trigrams with marks at both ends. All words are hashed at once.
    """
    codes = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(ends, sizes) - np.arange(len(codes))  # characters from here to the word's end
    slots, owners = [np.array([crc32(w.encode()) % SLOTS for w in words], np.int64)], [np.arange(len(words))]

    def add(at: np.ndarray, size: int, kind: int) -> None:
        mixed = np.full(len(at), kind, np.uint64)
        for k in range(size):
            mixed = (mixed ^ codes[at + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        slots.append((mixed % np.uint64(SLOTS)).astype(np.int64))
        owners.append(owner[at])

    for size in (2, 3):
        add(np.flatnonzero(left >= size), size, 1)
        long = sizes >= size + 2
        add((ends - sizes + 1)[long], size, 2)
        add((ends - 1 - size)[long], size, 3)
    return np.concatenate(slots), np.concatenate(owners)


def word_scores(weights: np.ndarray, slots: np.ndarray, owner: np.ndarray, words: int) -> np.ndarray:
    return np.stack([np.bincount(owner, w[slots], words) for w in weights.T], axis=1)


def crossings(scores: np.ndarray, moves: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How a message crosses each padded chain: the product of its steps, (chain, label, label)."""
    local = np.exp(scores - scores.max(axis=2, keepdims=True), dtype=np.float64)
    step = np.exp(moves)
    product = local[:, 0, :, None] * np.eye(len(moves))
    for t in range(1, scores.shape[1]):
        now = (product.reshape(-1, len(moves)) @ step).reshape(product.shape) * local[:, t, None, :]
        now /= now.sum(axis=(1, 2), keepdims=True)
        product = np.where((t < sizes)[:, None, None], now, product)
    return product


def pass_on(products: np.ndarray, moves: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Messages (before, after) that reach each piece of a text from the pieces on its two sides.

    ``pieces`` counts those of each text, which follow one another in ``products``.
    """
    step = np.exp(moves)
    before, after = np.ones(products.shape[:2]), np.ones(products.shape[:2])
    ends = np.cumsum(pieces)
    for k in range(1, pieces.max(initial=0)):
        long = pieces > k
        at = (ends - pieces)[long] + k
        now = np.einsum("ci,cij->cj", before[at - 1], products[at - 1]) @ step
        before[at] = now / now.sum(axis=1, keepdims=True)
        at = ends[long] - 1 - k
        now = np.einsum("cij,cj->ci", products[at + 1], after[at + 1]) @ step.T
        after[at] = now / now.sum(axis=1, keepdims=True)
    return before, after


def forward_backward(scores: np.ndarray, moves: np.ndarray, sizes: np.ndarray, before: np.ndarray | float = 1.0,
                     after: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Posteriors of padded chains.

    ``scores`` is (chain, place, label), ``moves`` (label, label) in logs, ``sizes``
    the length of each chain. ``before`` and ``after`` are the messages from what stands
    on both sides of a chain; only one without padding can have something after it.
    Returns the posterior of every place, zero on padding, and the expected number of
    moves between labels, summed over all chains.
    """
    chains, length, labels = scores.shape
    here = np.arange(length)[None, :, None] < sizes[:, None, None]
    scores = scores.astype(np.float64)
    local = np.where(here, np.exp(scores - scores.max(axis=2, keepdims=True)), 1.0)
    step = np.exp(moves)
    ahead = np.empty_like(local)
    back = np.ones_like(local)
    back[:, -1] = after
    ahead[:, 0] = before * local[:, 0]
    ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((labels, labels))
    for t in range(length - 2, -1, -1):
        inner = back[:, t + 1] * local[:, t + 1]
        now = inner @ step.T
        now = np.where(here[:, t + 1], now / now.sum(axis=1, keepdims=True), 1.0)
        pair = ahead[:, t, :, None] * step * inner[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True) * here[:, t + 1, :, None]).sum(axis=0)
        back[:, t] = now
    post = ahead * back * here
    return post / np.maximum(post.sum(axis=2, keepdims=True), 1e-300), expected


@dataclass
class Tagger:
    """A trained field: weights of features and of moves between the languages."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    known: dict[bytes, int] = field(default_factory=dict, repr=False)
    scores: np.ndarray | None = field(default=None, repr=False)
    held: int = 0  # bytes that the remembered words take, roughly

    def _learn(self, pieces: list[bytes]) -> None:
        """Give each piece the row of its scores; row 0 stands for pieces without letters."""
        words = [letters(p) for p in pieces]
        row = {w: k for k, w in enumerate(dict.fromkeys(w for w in words if w), len(self.scores))}
        if row:
            new = word_scores(self.weights, *features(list(row)), len(row))
            self.scores = np.concatenate([self.scores, new.astype(np.float32)])
        self.known.update((p, row.get(w, 0)) for p, w in zip(pieces, words))
        self.held += sum(map(len, pieces)) + 100 * len(pieces)

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """Share of each language in each text; all zero if it has no letter."""
        if self.scores is None or self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
            self.scores = np.zeros((1, len(self.languages)), np.float32)
        split = [text.split() for text in texts]
        new = {p for pieces in split for p in pieces if p not in self.known}
        if new:
            self._learn(list(new))
        ids, owner = [], []
        for k, pieces in enumerate(split):
            own = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
            ids.append(own[own > 0])
            owner.append(np.full((len(ids[-1]) + CHAIN - 1) // CHAIN, k))
        total = np.zeros((len(texts), len(self.languages)))
        owner = np.concatenate(owner) if owner else np.zeros(0, np.int64)
        if len(owner):
            sizes = np.concatenate([np.minimum(CHAIN, len(i) - np.arange(0, len(i), CHAIN)) for i in ids])
            padded = np.zeros((len(owner), CHAIN), np.int64)
            padded[np.arange(CHAIN) < sizes[:, None]] = np.concatenate(ids)
            parts = [slice(at, at + 4096) for at in range(0, len(owner), 4096)]
            products = np.concatenate([crossings(self.scores[padded[p]], self.moves, sizes[p]) for p in parts])
            before, after = pass_on(products, self.moves, np.bincount(owner))
            for part in parts:
                post, _ = forward_backward(self.scores[padded[part]], self.moves, sizes[part],
                                           before[part], after[part])
                np.add.at(total, owner[part], post.sum(axis=1))
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-300)


def training_chains(docs: DataFrame, most: int = TRAINING_CHAINS) -> list[tuple[str, str]]:
    """At most ``most`` (lang, words) chains from as many labelled documents, the same on every run.

    The documents are drawn by id and read as a whole; of their chains, some are drawn again.
    """
    small_batches(docs.sparkSession)

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            words = [w for w in map(letters, text.split()) if w]
            out.append([" ".join(words[i:i + CHAIN]) for i in range(0, len(words), CHAIN)])
        return pa.array(out, pa.list_(pa.string()))

    # The sample has a fixed largest size, so it can be sent to every task.
    drawn = stable_sample(docs.where("lang is not null and doc_id is not null").select("doc_id"), most).distinct()
    chains = (docs.where("lang is not null").select("doc_id", "lang", "text").join(F.broadcast(drawn), "doc_id")
              .select("doc_id", "lang", F.posexplode(cut(utf8())).alias("part", "words")))
    luck = F.xxhash64("doc_id", "part", F.lit("chains"))
    return [(r[0], r[1]) for r in chains.select("lang", "words", luck.alias("luck"))
            .orderBy("luck", "words", "lang").limit(most).collect()]


def train(chains: list[tuple[str, str]], rounds: int = 3, at_once: int = 128, rate: float = 0.3) -> Tagger:
    """Maximise the likelihood of the labels by stochastic gradient steps.

    Labelled documents are in one language each. To show the field what a switch
    looks like, every second chain continues in its middle as another one.
    """
    languages = sorted({lang for lang, _ in chains})
    number = {lang: k for k, lang in enumerate(languages)}
    weights, moves = np.zeros((SLOTS, len(languages))), np.zeros((len(languages), len(languages)))
    if len(languages) < 2:
        return Tagger(languages, weights, moves)
    luck = np.random.default_rng(0)
    vocabulary: dict[str, int] = {}
    texts = [[vocabulary.setdefault(w, len(vocabulary)) for w in words.split()] for _, words in chains]
    slots, owner = features(list(vocabulary))
    labels = [[number[lang]] * len(t) for (lang, _), t in zip(chains, texts)]
    for k in range(0, len(chains) - 1, 2):
        a, b = len(texts[k]) // 2, len(texts[k + 1]) // 2
        texts[k], labels[k] = texts[k][:a] + texts[k + 1][b:], labels[k][:a] + labels[k + 1][b:]
    history, moved = np.full(weights.shape, 1e-6), np.full(moves.shape, 1e-6)
    for _ in range(rounds):
        order = luck.permutation([k for k, t in enumerate(texts) if t])
        for at in range(0, len(order), at_once):
            batch = order[at:at + at_once]
            sizes = np.array([len(texts[k]) for k in batch])
            flat = np.concatenate([texts[k] for k in batch])
            gold = np.concatenate([labels[k] for k in batch])
            inside = np.arange(sizes.max()) < sizes[:, None]
            scores = np.zeros((*inside.shape, len(languages)))
            scores[inside] = word_scores(weights, slots, owner, len(vocabulary))[flat]
            post, expected = forward_backward(scores, moves, sizes)
            error = -post[inside]
            error[np.arange(len(gold)), gold] += 1
            starts = np.r_[True, np.repeat(batch, sizes)[1:] != np.repeat(batch, sizes)[:-1]]
            real = np.zeros(moves.shape)
            np.add.at(real, (gold[:-1][~starts[1:]], gold[1:][~starts[1:]]), 1)
            slope = np.empty(weights.shape)
            for k in range(len(languages)):
                slope[:, k] = np.bincount(slots, np.bincount(flat, error[:, k], len(vocabulary))[owner], SLOTS)
            history += slope ** 2
            weights += rate * slope / np.sqrt(history)
            moved += (real - expected) ** 2
            moves += rate * (real - expected) / np.sqrt(moved)
    return Tagger(languages, weights.astype(np.float32), moves)


GUESS_TYPE = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


def identify(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Main language of every text: (doc_id, lang_pred, score).

    ``score`` is the language's share of the text by the words' posteriors. Null texts
    and those without letters are ``und`` with score 0, as is every text if the tagger
    has learned no language.
    """
    small_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf(GUESS_TYPE)
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = sent.value
        for texts in batches:
            shares = tagger.shares(texts.to_pylist()) if tagger.languages else np.zeros((len(texts), 1))
            best = shares.argmax(axis=1)
            top = shares.max(axis=1)
            names = [tagger.languages[k] if s > 0 else UNKNOWN for k, s in zip(best, top)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()),
                                              pa.array(np.minimum(top, 1.0), pa.float64())], ["lang", "score"])

    return (docs.select("doc_id", guess(utf8()).alias("guess"))
            .select("doc_id", F.col("guess.lang").alias("lang_pred"), "guess.score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned without the documents held out for checking."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(3) == 1
    tagger = train(training_chains(docs.where(~held_out)))
    return identify(docs, tagger).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
