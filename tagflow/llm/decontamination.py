"""Benchmark passages inside training documents, found through a positional index.

The index is cut by documents: each of its rows holds the words of a block of texts
and, for every word, the sorted list of its positions. To find a phrase, the list of
its rarest word is shifted by the word's place in the phrase and intersected with the
shifted lists of the others, rarest first. Letting each word lie a few positions off
its place gives proximity matches. Blocks are searched independently, so no word,
however common, is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm.tables import small_batches, stored, utf8
from tagflow.sources.tables import read_table

WINDOW = 13
SLACK = 2
GAP = 64                    # free positions around each text, more than any window and slack
BLOCK_WORDS = 1 << 18       # a block closes once it holds this many
QUERY_WINDOWS = 1 << 18     # phrases sent to the tasks at once
WORD_BYTES = 4              # fewer than most words take, so that a task's phrases fit one block
CANDIDATES = 1 << 18        # positions tried at once
# Letters a-z, digits and everything beyond ASCII make words; A-Z are lower-cased.
FOLDED = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90 else 32
               for c in range(256))

INDEX_TYPE = "ids array<bigint>, starts binary, sizes binary, terms binary, counts binary, places binary"
BLOCK_TYPE = "task int, number int, words binary, items array<string>, rows binary, owner binary"
FOUND_TYPE = "array<struct<doc:int, item:string, exact:boolean>>"


def split_words(data: bytes) -> list[bytes]:
    return data.translate(FOLDED).split()


def _index_block(ids: list, texts: list[list[bytes]]) -> dict:
    number: dict[bytes, int] = {}
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = GAP + np.concatenate([[0], np.cumsum(sizes + GAP)[:-1]])
    terms = np.array([number.setdefault(w, len(number)) for t in texts for w in t], np.int32)
    places = np.arange(len(terms)) + np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]),
                                               sizes)
    counts = np.bincount(terms, minlength=len(number))
    return {"ids": ids, "starts": starts.astype("<i8").tobytes(), "sizes": sizes.astype("<i8").tobytes(),
            "terms": b" ".join(number), "counts": counts.astype("<i4").tobytes(),
            "places": places[np.argsort(terms, kind="stable")].astype("<i4").tobytes()}


def build_index(docs: DataFrame) -> DataFrame:
    """Positional index of all texts: a row for each block of about ``BLOCK_WORDS`` words."""
    small_batches(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("ids", pa.list_(pa.int64()))]
                         + [(c, pa.binary()) for c in ("starts", "sizes", "terms", "counts", "places")])
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split_words(text.as_py())
                ids.append(doc_id)
                texts.append(words)
                held += len(words) + GAP
                if held >= BLOCK_WORDS:
                    yield pa.RecordBatch.from_pylist([_index_block(ids, texts)], kind)
                    ids, texts, held = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([_index_block(ids, texts)], kind)

    return docs.select(F.col("doc_id").cast("long"), utf8().alias("text")).mapInArrow(index, INDEX_TYPE)


@dataclass
class Phrases:
    """Word windows of a set of items.

    Every row of ``rows`` numbers a window's ``words``; -1 fills up short ones. Row k
    belongs to ``items[owner[k]]``.
    """

    words: list[bytes]
    items: list[str]
    rows: np.ndarray
    owner: np.ndarray

    def search(self, terms: bytes, counts: np.ndarray, places: np.ndarray, slack: int
               ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Windows found in one block as arrays (row, start, exact)."""
        number = {t: k for k, t in enumerate(terms.split())}
        own = np.array([number.get(w, -1) for w in self.words] + [-2], np.int64)
        rows = own[self.rows]  # a filler becomes -2
        alive = np.flatnonzero((rows != -1).all(axis=1) & (rows[:, 0] >= 0))
        rows = rows[alive]
        often = np.where(rows >= 0, counts[np.maximum(rows, 0)] if len(counts) else 0, 1 << 40)
        order = np.argsort(often, axis=1, kind="stable")
        lists = np.concatenate([[0], np.cumsum(counts)])
        span = int(places.max()) + 2 * GAP if len(places) else 1
        keys = np.repeat(np.arange(len(counts), dtype=np.int64), counts) * span + places
        rarest = rows[np.arange(len(rows)), order[:, 0]] if len(rows) else np.zeros(0, np.int64)
        sizes = counts[rarest] if len(rows) else np.zeros(0, np.int64)
        group = np.cumsum(sizes) // CANDIDATES
        for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(group)) + 1):
            if not len(part):
                continue
            n = sizes[part]
            row = np.repeat(part, n)
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = places[lists[rarest[row]] + nth] - order[row, 0]
            exact = np.ones(len(row), bool)
            for k in range(1, rows.shape[1]):
                place = order[row, k]
                term = rows[row, place]
                at = start + place
                low = np.searchsorted(keys, term * span + at - slack)
                near = low < np.searchsorted(keys, term * span + at + slack, side="right")
                here = np.searchsorted(keys, term * span + at)
                exact &= (term < 0) | (keys[np.minimum(here, len(keys) - 1)] == term * span + at)
                keep = near | (term < 0)
                row, start, exact = row[keep], start[keep], exact[keep]
            yield alive[row], start, exact


def phrase_blocks(items: DataFrame, window: int = WINDOW, most: int = QUERY_WINDOWS) -> DataFrame:
    """The items' windows as a stored table of blocks, none with more than ``most`` of them.

    Tasks share the items by the length of their texts. An item with more windows than
    a block may hold goes on in the next.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("task", pa.int32()), ("number", pa.int32()), ("words", pa.binary()),
                          ("items", pa.list_(pa.string())), ("rows", pa.binary()), ("owner", pa.binary())])
        task, number = TaskContext.get().partitionId(), 0
        words, names, rows, held = {}, [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "task": task, "number": number, "words": b" ".join(words), "items": names,
                "rows": np.concatenate(rows).astype("<i4").tobytes(),
                "owner": np.repeat(np.arange(len(rows)), list(map(len, rows))).astype("<i4").tobytes()}], kind)

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = split_words(text.as_py())
                at, left = 0, max(1, len(own) - window + 1) if own else 0
                while left:
                    taken = min(left, most - held)
                    ids = np.array([words.setdefault(w, len(words)) for w in own[at:at + taken + window - 1]])
                    ids = np.concatenate([ids, np.full(max(0, window - len(ids)), -1)])
                    rows.append(np.lib.stride_tricks.sliding_window_view(ids, window))
                    names.append(name)
                    at, left, held = at + taken, left - taken, held + taken
                    if held == most:
                        yield block()
                        number += 1
                        words, names, rows, held = {}, [], [], 0
        if held:
            yield block()

    small_batches(items.sparkSession)
    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), utf8().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spread = texts.repartition(1 + size // (WORD_BYTES * most))
    return stored(spread.mapInArrow(collect, BLOCK_TYPE), "phrases")


def read_blocks(blocks: DataFrame, window: int) -> Iterator[Phrases]:
    """One block after the other; the driver never holds two."""
    for task, number in sorted(map(tuple, blocks.select("task", "number").collect())):
        row = blocks.where((F.col("task") == task) & (F.col("number") == number)).first()
        yield Phrases(bytes(row["words"]).split(), row["items"],
                      np.frombuffer(row["rows"], "<i4").reshape(-1, window), np.frombuffer(row["owner"], "<i4"))


def _mark(index: DataFrame, block: Phrases, slack: int) -> DataFrame:
    """Add one block of phrases to the hit words and found items of every index row."""
    sent = index.sparkSession.sparkContext.broadcast(block)
    schema = index.schema

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = sent.value
        lengths = (phrases.rows >= 0).sum(axis=1)
        for batch in batches:
            for row in batch.to_pylist():
                starts, sizes = (np.frombuffer(row[c], "<i8") for c in ("starts", "sizes"))
                counts = np.frombuffer(row["counts"], "<i4").astype(np.int64)
                places = np.frombuffer(row["places"], "<i4").astype(np.int64)
                end = int(starts[-1] + sizes[-1]) + 1
                edges = np.zeros(end + 1, np.int64)
                pairs = set()
                for k, start, exact in phrases.search(row["terms"], counts, places, slack):
                    np.add.at(edges, start[exact], 1)
                    np.add.at(edges, start[exact] + lengths[k[exact]], -1)
                    doc = np.searchsorted(starts, start + slack, side="right") - 1
                    pairs |= set(zip(doc.tolist(), phrases.owner[k].tolist(), exact.tolist()))
                hit = np.cumsum(edges)[:end] > 0
                if row["hit"]:
                    hit |= np.unpackbits(np.frombuffer(row["hit"], np.uint8), count=end).astype(bool)
                row["hit"] = np.packbits(hit).tobytes()
                row["found"] = (row["found"] or []) + [
                    {"doc": d, "item": phrases.items[i], "exact": e} for d, i, e in sorted(pairs)]
                yield pa.RecordBatch.from_pylist([row], batch.schema)

    return index.mapInArrow(mark, schema)


def search_index(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK,
                 most: int = QUERY_WINDOWS) -> DataFrame:
    """Occurrences of the items' word windows in every indexed text.

    ``items`` has (item_id, text). Its phrases are sent to the tasks in blocks of at most
    ``most``, whatever their number; the marked index is stored between two blocks, so
    that no task ever holds more than one. Returns (doc_id, n_words, n_hit, items,
    near_items): ``n_hit`` counts the words inside any exact window, ``items`` lists
    the items with one, ``near_items`` those with a window whose words all lie within
    ``slack`` positions of their places, exact ones included. Items without id go by
    an empty name; items and texts without words match nothing.
    """
    if window + slack > GAP:
        raise ValueError(f"window and slack must not exceed {GAP} words together")
    marked = index.withColumns({"hit": F.lit(None).cast("binary"), "found": F.lit(None).cast(FOUND_TYPE)})
    for number, block in enumerate(read_blocks(phrase_blocks(items, window, most), window)):
        marked = _mark(stored(marked, "marked-index") if number else marked, block, slack)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()),
                          ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))])
        for batch in batches:
            for row in batch.to_pylist():
                starts, sizes = (np.frombuffer(row[c], "<i8") for c in ("starts", "sizes"))
                hit = (np.zeros(int(starts[-1] + sizes[-1]), np.uint8) if row["hit"] is None  # no phrases
                       else np.unpackbits(np.frombuffer(row["hit"], np.uint8)))
                upto = np.concatenate([[0], np.cumsum(hit, dtype=np.int64)])
                exact, near = ([set() for _ in sizes] for _ in range(2))
                for f in row["found"] or []:
                    near[f["doc"]].add(f["item"])
                    if f["exact"]:
                        exact[f["doc"]].add(f["item"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["ids"], pa.int64()), pa.array(sizes, pa.int64()),
                    pa.array(upto[starts + sizes] - upto[starts], pa.int64()),
                    pa.array([sorted(s) for s in exact], kind.field(3).type),
                    pa.array([sorted(s) for s in near], kind.field(4).type)], schema=kind)

    return (marked.select("ids", "starts", "sizes", "hit", "found").mapInArrow(
        summarise, "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, "
                   "near_items array<string>"))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Index the documents, store the index in the shared folder and search it.

    Adds ``contaminated`` to what ``search_index`` returns: at least one word in twenty
    of the document lies inside a benchmark window.
    """
    return search_index(stored(build_index(docs), "positional-index"), items).withColumn(
        "contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_contamination(read_table(spark, tables_dir, "documents"),
                               read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        "near_items")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passages to speak of, with all their columns."""
    bad = find_contamination(docs, items).where("contaminated and doc_id is not null")
    return docs.join(bad.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
