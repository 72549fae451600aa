"""Spelling variants: frequent words one edit apart, and the form each should take.

Every word is changed in all ways that one edit allows, and each result is looked up in a
Bloom filter of the vocabulary, kept apart by word length. Only the few hits are shuffled
to a join with the vocabulary itself, which removes false ones. Filters are broadcast, so
a large vocabulary is searched in several slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm.tables import small_batches, stored
from tagflow.operators.graph import chain_roots

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = SMALL + "".join(map(chr, range(0xC0, 0x100)))  # what words consist of
FILTER_BYTES = 32 << 20  # of all filters broadcast at once
BITS_A_WORD = 16         # a filter's size; with four bits set, about one lookup in 200 is a false hit
MIX = np.uint64(0x9E3779B97F4A7C15)


def scattered(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def terms(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What a letter at a place adds to the hash of its word, which is the sum of them all."""
    return scattered(places.astype(np.uint64) << np.uint64(21) | codes.astype(np.uint64))


class Filter:
    """One slice of a vocabulary as Bloom filters of 64-bit blocks, one filter for each length."""

    def __init__(self, counts: dict[int, int], slices: int, number: int):
        self.blocks = {length: n * BITS_A_WORD // 64 // slices + 1 for length, n in counts.items()}
        self.slices, self.number, self.bits = slices, number, {}

    def place(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each hash belongs to this slice, its block, and the bits it sets there."""
        mixed, mask = scattered(sums), np.zeros(sums.shape, np.uint64)
        for shift in (0, 6, 12, 18):
            mask |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        mine = scattered(mixed) % np.uint64(self.slices) == self.number
        return mine, (mixed >> np.uint64(24)) % np.uint64(self.blocks[length]), mask

    def hits(self, sums: np.ndarray, length: int) -> np.ndarray:
        if length not in self.bits:
            return np.zeros(sums.shape, bool)
        mine, block, mask = self.place(sums, length)
        return mine & (self.bits[length][block] & mask == mask)


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words of equal length, with their code points as a matrix."""
    for batch in batches:
        groups: dict[int, list[str]] = {}
        for word in batch.column("word").to_pylist():
            groups.setdefault(len(word), []).append(word)
        for length, words in groups.items():
            yield words, np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)


def neighbours(words: list[str], codes: np.ndarray, known: Filter) -> Iterator[tuple[str, str]]:
    """Pairs of a word and a probable neighbour: each pair of words is tried from one side only.

    The longer word loses a letter, and the smaller of two equally long ones has one raised.
    """
    length = codes.shape[1]
    places = np.arange(length)
    own = terms(codes, places)
    total = own.sum(axis=1, keepdims=True)
    for letter in LETTERS:
        code = np.uint32(ord(letter))
        raised = total - own + terms(np.full(length, code), places)
        for row, at in zip(*np.nonzero((codes < code) & known.hits(raised, length))):
            yield words[row], words[row][:at] + letter + words[row][at + 1:]
    # Letters after the lost one move down a place. Of equal letters in a row, the first is lost.
    moved = terms(codes[:, 1:], places[:-1])
    after = np.concatenate([moved[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((len(words), 1), np.uint64)], axis=1)
    shorter = own.cumsum(axis=1) - own + after
    first = np.concatenate([np.ones((len(words), 1), bool), codes[:, 1:] != codes[:, :-1]], axis=1)
    for row, at in zip(*np.nonzero(first & known.hits(shorter, length - 1))):
        yield words[row], words[row][:at] + words[row][at + 1:]


def build_filter(vocabulary: DataFrame, known: Filter) -> Filter:
    """Set the bits of all words in their tasks, and join them block by block."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, codes in by_length(batches):
            length = codes.shape[1]
            mine, block, mask = known.place(terms(codes, np.arange(length)).sum(axis=1), length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(mine.sum(), length, np.int32)), pa.array(block[mine].astype(np.int64)),
                 pa.array(mask[mine].view(np.int64))], ["length", "block", "mask"])

    blocks = (vocabulary.select("word").mapInArrow(bits, "length int, block long, mask long")
              .groupBy("length", "block").agg(F.bit_or("mask").alias("mask")).toPandas())
    for length, part in blocks.groupby("length"):
        known.bits[length] = np.zeros(known.blocks[length], np.uint64)
        known.bits[length][part["block"].to_numpy()] = part["mask"].to_numpy().view(np.uint64)
    return known


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs (word, near) of words that one inserted, deleted or replaced letter separates."""
    spark = vocabulary.sparkSession
    counts = dict(vocabulary.groupBy(F.length("word")).count().toPandas().itertuples(index=False, name=None))
    slices = -(-sum(counts.values()) * BITS_A_WORD // 8 // FILTER_BYTES) or 1
    pairs = None
    for number in range(slices):
        shared = spark.sparkContext.broadcast(build_filter(vocabulary, Filter(counts, slices, number)))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for words, codes in by_length(batches):
                found = list(neighbours(words, codes, shared.value))
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.string()) for k in (0, 1)],
                                                 ["word", "near"])

        likely = vocabulary.select("word").mapInArrow(probe, "word string, near string")
        hits = stored(likely.join(vocabulary.select(F.col("word").alias("near")), "near", "left_semi"), "near-words")
        pairs = hits if pairs is None else pairs.union(hits)
    return pairs.select("word", "near").union(pairs.select("near", "word"))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each run of Latin letters occurs, with A to Z taken as a to z: (word, n)."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(f"[{LETTERS}]+"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """Frequent words of all texts, each with the more usual form that it probably stands for.

    Words of at least ``min_letters`` letters and ``min_count`` occurrences are compared. A
    word's form is its most frequent neighbour by one edit, ties going to the first in
    code-point order, if it occurs at least ``dominance`` times as often; else null. Its root
    is where forms of forms end, or the word itself. Returns (word, n, n_near, form, form_n,
    root), one row per word. Null and empty texts have no words; repeated rows count again.
    """
    small_batches(docs.sparkSession)
    vocabulary = stored(word_counts(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)),
                        "vocabulary")
    other = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    nearest = (near_words(vocabulary).join(other, "near").groupBy("word")
               .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("top"))
               .select("word", "n_near", F.col("top.near").alias("form"), (-F.col("top.col1")).alias("form_n")))
    usual = F.col("form_n") >= dominance * F.col("n")
    formed = stored(vocabulary.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")), "forms")
    roots = chain_roots(formed.select(F.col("word").alias("id"), F.col("form").alias("parent")))
    return formed.join(roots.select(F.col("id").alias("word"), F.col("root_id").alias("root")), "word")
