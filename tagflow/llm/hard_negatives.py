"""Hard negatives for contrastive training, mined with exact integer scores.

Vectors are scaled to whole numbers, and a score is their inner product. Matrix products
run in single precision, which is fast but exact only up to 2^24. So each factor is first
reduced modulo a few small primes: every product then stays exact, and the residues
together give the signed score by Chinese remaindering.

All vectors are compared with one block of anchors at a time. Tasks keep the best rows
of every anchor, and only those are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.llm.tables import small_batches
from tagflow.session import checkpoint_root

EXACT = 1 << 24       # single precision holds every whole number up to here
SEGMENT = 4096        # columns multiplied before the next reduction
BLOCK_VALUES = 1 << 20  # components of all anchors in a block, which bounds what is broadcast
TILE = 128            # anchors scored at once; with a batch of rows, their scores fit a processor's cache


def residue_primes(width: int, largest_score: int) -> list[int]:
    """Primes whose residues give exact products and together tell all scores apart."""
    half = int((EXACT / max(1, min(width, SEGMENT))) ** 0.5)
    found, range_size = [], 1
    for p in range(2 * half + 1, 2, -2):
        if range_size > 2 * largest_score:
            break
        if all(p % d for d in range(3, int(p ** 0.5) + 1, 2)):
            found.append(p)
            range_size *= p
    return found


def score_bound(width: int, length: float) -> int:
    """No score is larger if no scaled vector is longer than ``length`` before it is rounded to whole numbers."""
    return int((length + width ** 0.5) ** 2 * (1 + 1e-9)) + 1


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between minus and plus half the prime; exact for whole numbers below 2^53."""
    return values - prime * np.rint(values / prime)


def residues(values: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [centred(values, p).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two matrices, given by their residues, as int64."""
    digits = []
    for k, p in enumerate(primes):
        rest = np.zeros((len(left[k]), len(right[k])))
        for c in range(0, left[k].shape[1], SEGMENT):
            rest = centred(rest + left[k][:, c:c + SEGMENT] @ right[k][:, c:c + SEGMENT].T, p)
        # The score is d0 + p0 * (d1 + p1 * (d2 + ...)) with centred digits d.
        for q, digit in zip(primes, digits):
            rest = centred((rest - digit) * pow(q, -1, p), p)
        digits.append(rest)
    score = np.zeros_like(digits[0], np.int64)
    for p, digit in zip(reversed(primes), reversed(digits)):
        score = score * p + digit.astype(np.int64)
    return score


def strongest(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each row has its ``count`` largest allowed scores, with all ties of the last."""
    many = np.count_nonzero(allowed, axis=1) > count
    if many.any():  # only these rows have anything to drop
        masked = np.where(allowed[many], scores[many], np.iinfo(np.int64).min)
        allowed[many] &= masked >= np.partition(masked, -count, axis=1)[:, -count, None]
    return np.nonzero(allowed)


def best(found: np.ndarray, count: int) -> np.ndarray:
    """Of rows (key, score, id), the first ``count`` of each key by score, then smaller id."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    first = np.r_[True, found[0, 1:] != found[0, :-1]][:found.shape[1]]
    place = np.arange(found.shape[1])
    return found[:, place - np.maximum.accumulate(np.where(first, place, 0)) < count]


def last_places(found: np.ndarray, count: int) -> np.ndarray:
    """Of the rows that ``best`` returns, those in place ``count`` of their key."""
    keys = found[0]
    return found[:, count - 1:][:, keys[count - 1:] == keys[:max(0, len(keys) - count + 1)]]


def vectors_of(batch: pa.RecordBatch, width: int, scale: float) -> np.ndarray:
    """Scaled whole-number components; vectors shorter than ``width`` end in zeros."""
    column = batch.column("vector")
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(batch), width))
    values[np.arange(width) < lengths[:, None]] = np.floor(column.flatten().to_numpy() * scale)
    return values


def search(rows: DataFrame, anchors: dict, width: int, scale: float, primes: list[int], count: int,
           choices: int, choose: Callable[[np.ndarray, np.ndarray, slice], list[np.ndarray]]) -> DataFrame:
    """The ``count`` best rows for each of the ``choices`` that ``choose`` gives an anchor.

    ``choose`` gets the scores of some anchors, and whether labels agree, and returns a mask
    of the rows allowed for each choice. Returns (anchor, choice, vec_id, score, rank), the
    anchor as its place in the block.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        sides = residues(known["values"], primes)
        kept = [np.empty((3, 0), np.int64)]
        # Once a choice has ``count`` rows, others matter only if they score as much as its last.
        least = np.full((choices, len(known["ids"])), np.iinfo(np.int64).min)
        for batch in batches:
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            own = residues(vectors_of(batch, width, scale), primes)
            for at in range(0, len(known["ids"]), TILE):
                tile = slice(at, at + TILE)
                scores = exact_scores([s[tile] for s in sides], own, primes)
                other = known["ids"][tile, None] != ids
                for choice, allowed in enumerate(choose(scores, known["labels"][tile, None] == labels, tile)):
                    a, b = strongest(scores, allowed & other & (scores >= least[choice, tile, None]), count)
                    kept.append(np.stack([choice * len(known["ids"]) + at + a, scores[a, b], ids[b]]))
                if sum(k.shape[1] for k in kept[1:]) > kept[0].shape[1]:
                    kept = [best(np.concatenate(kept, axis=1), count)]
                    key, score, _ = last_places(kept[0], count)
                    least.flat[key] = score
        yield pa.RecordBatch.from_arrays([*map(pa.array, best(np.concatenate(kept, axis=1), count))],
                                         ["key", "score", "vec_id"])

    found = rows.mapInArrow(scan, "key long, score long, vec_id long")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    size = max(1, len(anchors["ids"]))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select((F.col("key") % size).alias("anchor"), F.floor(F.col("key") / size).alias("choice"),
                    "vec_id", "score", "rank"))


def usable(vectors: DataFrame) -> DataFrame:
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole).select(
        F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: float = 256.0) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``vectors`` has (vec_id, label, embedding); ``is_anchor`` is a condition on vec_id. An
    anchor's positives are the highest-scoring other rows of its label. For each, the best
    rows of other labels are returned whose score lies between the two percentages of the
    positive's, as (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). Equal scores are ordered by vec_id.

    Rows without vec_id or label take no part, nor do vectors that are null or hold a null or
    non-finite component. A shorter vector counts as ending in zeros. Every repeated row
    counts; rows with an anchor's own vec_id are neither its positives nor its negatives.
    Scores of 2^62 or more are an error.
    """
    spark = vectors.sparkSession
    small_batches(spark)
    rows = usable(vectors)
    largest = F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))
    squares = F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    width, largest, squares, n = rows.agg(F.max(F.size("vector")), largest, squares,
                                          F.count(F.when(is_anchor, 1))).first()
    width = width or 1
    limit = width * int((largest or 0) * scale + 1) ** 2
    if limit >= 1 << 62:
        raise ValueError("components are too large for exact scores in 64 bits")
    primes = residue_primes(width, min(limit, score_bound(width, (squares or 0) ** 0.5 * scale)))
    low, high = percent
    blocks = -(-n * width // BLOCK_VALUES) or 1
    folder = f"{checkpoint_root(spark)}/hard-negatives-{uuid.uuid4().hex}"
    for block in range(blocks):
        part = rows.where(is_anchor & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow().combine_chunks()
        part = part.to_batches()[0] if len(part) else pa.RecordBatch.from_pylist([], part.schema)
        anchors = {"ids": part.column("vec_id").to_numpy(), "labels": part.column("label").to_numpy(),
                   "values": vectors_of(part, width, scale)}
        near = search(rows, anchors, width, scale, primes, positives, 1, lambda _, same, tile: [same]).toPandas()
        # Scores and ids of the positives, by anchor and place; ``known`` tells which exist.
        known, score, ids = (np.zeros((len(part), positives), t) for t in (bool, np.int64, np.int64))
        at = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        known[at], score[at], ids[at] = True, near["score"], near["vec_id"]

        def in_window(scores: np.ndarray, same: np.ndarray, tile: slice) -> list[np.ndarray]:
            least, most = -(-low * score[tile, :, None] // 100), high * score[tile, :, None] // 100
            return [known[tile, k, None] & ~same & (least[:, k] <= scores) & (scores <= most[:, k])
                    for k in range(positives)]

        names = spark.createDataFrame(pa.table({
            "anchor": np.repeat(np.arange(len(part)), positives), "choice": np.tile(np.arange(positives), len(part)),
            "anchor_id": np.repeat(anchors["ids"], positives), "positive_id": ids.ravel(),
            "positive_score": score.ravel()}))
        search(rows, anchors, width, scale, primes, negatives, positives, in_window).join(names, ["anchor", "choice"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{folder}/block={block}")
    return spark.read.parquet(folder).drop("block")
