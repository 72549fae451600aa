"""Secrets in texts: known credential forms, and strings too random to be prose.

Beside three fixed forms, every long run of key-like characters is scanned with a
sliding window. The window's Shannon entropy is kept up to date from symbol counts
as it moves. Each character class has its own threshold, because a random
hexadecimal string carries fewer bits a character than a random base-64 one. Long names
and compound words reach the same entropy, but their letters follow each other as in words;
such windows do not count. Runs
that an allow-list knows as harmless are passed over, and so are made-up keys that
say so, but not what stands beside them.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tagflow.llm.tables import small_batches, utf8
from tagflow.sources.tables import read_table

KINDS = ["assign", "access", "hex", "entropy"]  # in the order in which equal starts are listed
ASSIGN = re.compile(r"(?ia)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)")
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
JOINTS = frozenset("+/_=-")  # characters that may join a secret to its neighbours
WINDOW = 20
# Least entropy, in bits a character, of a window of one class of characters.
CLASSES = [(frozenset("0123456789abcdefABCDEF"), 3.0),
           (frozenset("abcdefghijklmnopqrstuvwxyz0123456789"), 3.6),
           (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 3.6),
           (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"), 3.8)]
# Letter pairs that are frequent in English, French, German, Italian, Portuguese or Spanish words.
WORD_PAIRS = frozenset("""
ac ad ag al am an ar as at au be bl bo ca ce ch ci ck co ct da de di do ea ec ed ee ef ei el em en er es et eu ex
fa fe fi fo fr ft ga ge gh gr ha he hi ho ht ic id ie if ig il im in io ir is it ke la le li ll lo ly ma me mi mo
mp na nd ne ng ni no ns nt od of ol om on op or os ou ov ow pa pe pl po pr qu ra rd re ri ro rs rt ry sa sc se sh
si so sp ss st su ta te th ti to tr ts tt tu ty ue ui ul um un ur us ut va ve vi wa we wi wo ze""".split())
WORDLIKE = 0.5   # least share of such pairs among all letter pairs in a window of words
LETTER_PAIRS = 9  # fewer in a window tell nothing
# Runs that look random or long but are no secrets.
ALLOWED = re.compile(
    r"[^0-9]*|[0-9_=+/-]*"                                          # words, numbers and rulers
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"          # universally unique ids
    r"|([A-Za-z]+|[0-9]+)([_/=-]([A-Za-z]+|[0-9]+))+")              # names, dates and paths

SAMPLE = re.compile(r"(?i:example|sample|placeholder|dummy|redacted|changeme)|xxxx|XXXX")
# What such a word speaks for: letters and digits near it, or the well-known key of AWS's manuals.
PART = re.compile(r"wJalrXUtnFEMI/K7MDENG/bPxRfiCY[A-Za-z]+|[A-Za-z0-9]+")
SAMPLE_REACH = 40  # characters on either side that a word can speak for


def random_stretches(run: str, window: int = WINDOW) -> list[tuple[int, int]]:
    """Parts of ``run`` covered by windows whose entropy reaches that of their class."""
    found: list[tuple[int, int]] = []
    counts: Counter = Counter()
    outside = [0] * len(CLASSES)  # characters in the window that a class lacks
    digits = 0
    total = 0.0                   # sum of c * log2(c) over the window's symbol counts
    low = run.lower()
    pairs = common = 0            # neighbouring letters in the window, and those frequent in words

    def move(c: str, by: int) -> None:
        nonlocal total, digits
        old = counts[c]
        counts[c] = new = old + by
        total += (new * log2(new) if new else 0.0) - (old * log2(old) if old else 0.0)
        digits += by * c.isdigit()
        for k, (members, _) in enumerate(CLASSES):
            outside[k] += by * (c not in members)

    for end, c in enumerate(run, 1):
        move(c, 1)
        new = low[max(end - 2, 0):end]
        pairs += end > 1 and new.isalpha()
        common += new in WORD_PAIRS
        if end > window:
            move(run[end - window - 1], -1)
            old = low[end - window - 1:end - window + 1]
            pairs -= old.isalpha()
            common -= old in WORD_PAIRS
        if end < window or not digits or (pairs >= LETTER_PAIRS and common >= WORDLIKE * pairs):
            continue
        least = next((t for (_, t), n in zip(CLASSES, outside) if n == 0), None)
        if least is not None and log2(window) - total / window >= least:
            if found and found[-1][1] >= end - window:
                found[-1] = (found[-1][0], end)
            else:
                found.append((end - window, end))
    return found


def blanked(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with spaces for the spans and for one joining character on each side of them."""
    parts, at = [], 0
    for start, end in sorted(spans):
        start = max(start - (text[start - 1:start] in JOINTS), at)
        end += text[end:end + 1] in JOINTS
        if end > start:
            parts += [text[at:start], " " * (end - start)]
            at = end
    return "".join(parts) + text[at:]


def excused(run: str) -> list[tuple[int, int]]:
    """What the sample words of ``run`` speak for.

    A word that has random text on both sides of all it could speak for stands in a longer
    key by chance, and excuses nothing.
    """
    found = []
    for part in PART.finditer(run):
        for word in SAMPLE.finditer(part[0]):
            start = max(part.start() + word.start() - SAMPLE_REACH, part.start())
            end = min(part.start() + word.end() + SAMPLE_REACH, part.end())
            if not (random_stretches(run[max(start - WINDOW, 0):start]) and random_stretches(run[end:end + WINDOW])):
                found.append((start, end))
    return found


def random_keys(run: str) -> list[tuple[int, int]]:
    """High-entropy parts of ``run`` that are neither harmless nor samples."""
    if ALLOWED.fullmatch(run):
        return []
    found = random_stretches(run)
    samples = excused(run) if found and SAMPLE.search(run) else []
    if not samples:
        return found
    rest = blanked(run, samples)
    return [(start + m.start() + a, start + m.start() + b) for start, end in found
            for m in CANDIDATE.finditer(rest[start:end]) if not ALLOWED.fullmatch(m[0])
            for a, b in random_stretches(m[0])]


def find_secrets(data: bytes) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) in code points, sorted; ``kind`` indexes KINDS.

    Entropy is measured outside the fixed forms, so that a key joined to one is
    found, but not the label of a checksum.
    """
    text = data.decode("utf-8", "replace")
    spans = []
    low = data.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text)
                  if m.end(1) - m.start(1) >= 6]
    runs = [(m.start(), m[0]) for m in CANDIDATE.finditer(text)]
    for at, run in runs:
        spans += [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(run)]
        spans += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(run)]
    if spans:
        rest = blanked(text, [(start, end) for start, _, end in spans])
        runs = [(m.start(), m[0]) for m in CANDIDATE.finditer(rest)]
    for at, run in runs:
        spans += [(at + a, 3, at + b) for a, b in random_keys(run)]
    return sorted(spans)


SPANS_TYPE = ArrayType(StructType([StructField(f, IntegerType()) for f in ("start", "kind", "end")]))


@F.arrow_udf(SPANS_TYPE)
def secret_spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    return pa.array([[dict(zip(("start", "kind", "end"), s)) for s in find_secrets(t)]
                     for t in texts.to_pylist()], kind)


def redacted(data: bytes) -> str:
    """The text with every span replaced by a marker that names its kind."""
    text, parts, at = data.decode("utf-8", "replace"), [], 0
    for start, kind, end in find_secrets(data):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]} removed]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def scan(docs: DataFrame) -> DataFrame:
    """All secrets of every text: (doc_id, secrets), an array of (start, kind, end).

    Offsets count code points, ends exclusive. Null and empty texts have none.
    """
    small_batches(docs.sparkSession)
    return docs.select("doc_id", secret_spans(utf8()).alias("secrets"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document, counted by form and listed."""
    found = F.col("secrets")

    def number(kind: int) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")

    base = F.filter(found, lambda s: s["kind"] < 3)
    return scan(read_table(spark, tables_dir, "documents")).select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(found).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with their secrets cut out of ``text``; null texts stay null.

    ``n_chars``, where there is such a column, follows the new length.
    """
    small_batches(docs.sparkSession)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redacted(t) for t in texts.to_pylist()],
                        pa.string())

    out = docs.withColumn("text", clean(F.col("text").cast("binary")))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
