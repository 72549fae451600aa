"""Quality rules learned as a decision list over statistics of a text.

Fixed base rules reject fragments and repetitive texts. Everything else is judged
by a list of rules learned from labelled documents: sequential covering grows a
conjunction of thresholds that isolates bad documents, prunes it on rows it was not
grown on, removes the rows it covers and goes on until no rule is worth adding.
The list is applied as one ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tagflow.llm.tables import small_batches, stable_sample, utf8
from tagflow.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["chars_per_word", "symbols_per_word", "marks_per_word", "upper_share", "digit_share",
            "dup_line_share", "repeat_share", "distinct_share"]
MIN_WORDS = 50
# Largest number of labelled documents that rules are learned from.
TRAINING_ROWS = 12_000


def repeated_words(words: list[bytes], window: int = 3) -> tuple[int, int]:
    """Words inside windows that occur more than once, and the number of distinct words."""
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    n = len(ids) - window + 1
    if n < 2:
        return 0, len(number)
    codes, width = ids[:n], len(number)
    for k in range(1, window):
        if width * len(number) >= 1 << 62:  # renumber before codes would overflow
            distinct, codes = np.unique(codes, return_inverse=True)
            width = len(distinct)
        codes, width = codes * len(number) + ids[k:n + k], width * len(number)
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    again = np.zeros(n, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(ids), bool)
    for k in range(window):
        covered[k:n + k] |= again
    return int(covered.sum()), len(number)


def text_statistics(data: bytes) -> tuple:
    """Counts and shares of one UTF-8 text, in the order of COUNTS and FEATURES."""
    words = data.split()
    joined = b"".join(words)
    n = len(words)
    chars = len(joined.decode("utf-8", "replace"))
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = len(lines) - len(set(lines))
    repeated, distinct = repeated_words(words)
    upper = len(joined) - len(joined.translate(None, UPPER))
    lower = len(joined) - len(joined.translate(None, LOWER))
    digits = len(joined) - len(joined.translate(None, DIGITS))
    some = max(n, 1)
    return (n, chars, symbols, repeats, repeated,
            chars / some, symbols / some, (joined.count(b"!") + joined.count(b"?")) / some,
            upper / max(upper + lower, 1), digits / max(chars, 1), repeats / max(len(lines), 1),
            repeated / some, distinct / some)


STATISTICS_TYPE = StructType([StructField(c, LongType()) for c in COUNTS]
                             + [StructField(f, DoubleType()) for f in FEATURES])


@F.arrow_udf(STATISTICS_TYPE)
def statistics(texts: pa.Array) -> pa.Array:
    columns = list(zip(*map(text_statistics, texts.to_pylist()))) or [()] * len(COUNTS + FEATURES)
    types = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(FEATURES)
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      COUNTS + FEATURES)


def base_failed(s: Column) -> Column:
    return ((s["n_words"] < MIN_WORDS)
            | (100 * s["n_repeat_words"] > 50 * s["n_words"]))


@dataclass(frozen=True)
class Condition:
    """``feature`` above or at most ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return (x[self.feature] > self.threshold) == self.above

    def column(self, s: Column) -> Column:
        value = s[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, x: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for condition in rule:
        hit &= condition.covers(x)
    return hit


def _grow(x: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until no good row is covered."""
    rule: list[Condition] = []
    hit = np.ones(len(bad), bool)
    while (hit & ~bad).any() and len(rule) < 2 * len(x):
        p, n = (hit & bad).sum(), hit.sum()
        best = (0.0, None)
        for feature, values in x.items():
            v = values[hit]
            order = np.argsort(v, kind="stable")
            v, b = v[order], bad[hit][order]
            cuts = np.flatnonzero(v[1:] > v[:-1])
            below = np.cumsum(b)[cuts]
            for above, pos, size in ((False, below, cuts + 1), (True, p - below, n - cuts - 1)):
                gain = pos * (np.log2(np.maximum(pos, 1e-9) / size) - np.log2(p / n))
                if len(gain) and gain.max() > best[0] + 1e-9:
                    at = cuts[gain.argmax()]
                    best = (gain.max(), Condition(feature, above, float((v[at] + v[at + 1]) / 2)))
        if best[1] is None:
            break
        rule.append(best[1])
        hit &= best[1].covers(x)
    return tuple(rule)


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9,
                min_covered: int = 5) -> list[Rule]:
    """An ordered list of rules that find bad rows, by sequential covering.

    Every third row is kept from growing and used to prune: trailing conditions go
    while that does not lower (p - n) / (p + n) there. A rule is accepted if, of all
    rows left that it covers, at least ``min_covered`` are bad, a share of at least
    ``precision``. Without bad rows the list is empty.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    held = np.arange(len(bad)) % 3 == 2
    while (left & bad & ~held).any():
        part = {f: v[left & ~held] for f, v in x.items()}
        rule = _grow(part, bad[left & ~held])
        check = {f: v[left & held] for f, v in x.items()}
        worth = []
        for size in range(1, len(rule) + 1):
            hit = _covered(rule[:size], check, int((left & held).sum()))
            p = (hit & bad[left & held]).sum()
            worth.append((2 * p - hit.sum()) / max(hit.sum(), 1))
        if not worth:
            break
        rule = rule[:int(np.argmax(worth)) + 1]
        hit = _covered(rule, x, len(bad)) & left
        if (hit & bad).sum() < min_covered or (hit & bad).sum() < precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def passes(rules: list[Rule], s: Column) -> Column:
    """The rule list as one ordered conditional: the first matching rule rejects."""
    verdict = F.when(base_failed(s), False)
    for rule in rules:
        matched = F.lit(True)
        for condition in rule:
            matched = matched & condition.column(s)
        verdict = verdict.when(matched, False)
    return verdict.otherwise(True)


def rules_from_labels(docs: DataFrame, labels: DataFrame,
                      training_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn from at most ``training_rows`` labelled documents that pass the base rules.

    ``labels`` has (doc_id, quality), 0 for bad; rows with a null in either are not used.
    """
    small_batches(docs.sparkSession)
    sample = stable_sample(labels.where("doc_id is not null and quality is not null")
                           .select("doc_id", "quality"), training_rows)
    rows = labelled_statistics(docs, sample).toPandas()
    rows = rows[~rows["failed"]].sort_values(["order", *COUNTS])
    return learn_rules({f: rows[f].to_numpy(float) for f in FEATURES},
                       rows["quality"].to_numpy() == 0)


def labelled_statistics(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Statistics of the sampled documents only.

    They are neither filtered nor sorted here: Spark would move a filter to the documents,
    and measure all of them, and would measure the sample twice to sort it.
    """
    # The sample has a fixed largest size, so it can be sent to every task.
    return (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "quality", statistics(utf8()).alias("s"))
            .select("quality", F.xxhash64("doc_id").alias("order"), base_failed(F.col("s")).alias("failed"), "s.*"))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics and verdict of every text.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept). Null and empty texts have no words and fail.
    """
    small_batches(docs.sparkSession)
    s = F.col("s")
    return (docs.select("doc_id", statistics(utf8()).alias("s"))
            .select("doc_id", *[s[c].alias(c) for c in COUNTS], base_failed(s).alias("base_failed"),
                    passes(rules, s).alias("kept")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document, by rules learned from ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    return judge(docs, rules_from_labels(docs, read_table(spark, tables_dir, "labels")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    rules = rules_from_labels(docs, labels)
    return docs.where(passes(rules, statistics(utf8())))
