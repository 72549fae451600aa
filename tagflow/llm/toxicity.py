"""Toxicity of a text, scored clause by clause with a weighted finite-state grammar.

Small transducers read the words of a clause one after another. The first maps words to
symbols: insult, threat, a word for someone, negation, reported speech, or other. The
others rewrite attacks in the light of what stands before them: negated, reported, or aimed
at someone. Composed, they are one transition table that turns each attack into one kind of
match. Whom a threat is aimed at often follows it, so one transducer also reads backwards.

Insulting words and stems are learned from labelled documents, and so are the weights of
the kinds of match. The words of the grammar keep their meaning whatever is learned, and a
plain threat aimed at someone is toxic even if no labelled document holds one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm.tables import fold, small_batches, stable_sample, stored, utf8
from tagflow.sources.tables import read_table

# Words of the grammar in English, German, French and Spanish.
NEGATIONS = ("not no never none nobody without cannot isn't aren't don't doesn't didn't won't wouldn't can't couldn't "
             "shouldn't nicht kein keine nie niemals ohne ne pas jamais aucun sans nunca ningún sin")
REPORTS = ("said says wrote claimed called quoted sagte schrieb behauptete nannte dit écrit affirmé appelé "
           "dijo escribió afirmó llamó")
# Past forms tell what happened and are no threats.
THREATS = ("kill kills killing hurt hurts hurting destroy destroys destroying beat beats beating shoot shoots shooting "
           "burn burns burning stab stabs stabbing strangle töten töte tötet umbringen umbringe verletzen verletze "
           "schlagen schlage erschießen erstechen tuer tue tuerai tuerons frapper frappe frapperai détruire détruirai "
           "brûler brûlerai matar mato mataré mataremos matarte golpear golpearé destruir destruiré quemar quemaré")
SPEAKERS = "i we i'll we'll i'm ich wir je nous yo nosotros"
# Who is spoken of: only ever the subject, only ever the object, or either.
SUBJECTS = "you're he she they du tu tú er"
OBJECTS = "him them dich dir euch ihn ihnen te toi os"
EITHER = "you your her dein ihr ton vous votre tus usted ustedes"
OTHER, INSULT, THREAT, SUBJECT, NEGATION, REPORT, OBJECT, PERSON, SPEAKER = SYMBOLS = range(9)
CLOSED = {word: symbol for symbol, words in (
    (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS), (SPEAKER, SPEAKERS), (SUBJECT, SUBJECTS),
    (OBJECT, OBJECTS), (PERSON, EITHER)) for word in words.split()}
NEGATION_REACH, TARGET_REACH = 3, 4
CLAUSES = re.compile(r"[.,;:!?\n|()\"]+")
WORDS = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*")
STEMS = range(3, 9)  # lengths of the word beginnings that may be learned
# Kinds of match, and their weights before anything is learned.
KINDS = [(negated, reported, aimed) for negated, reported, aimed in product((0, 1), repeat=3)]
# An attack weighs so much, more if it is aimed and less if it is reported or negated. These
# four numbers are learned, so that what common kinds teach holds for rare ones too.
PARTS = np.array([(1, aimed, -reported, -negated) for negated, reported, aimed in KINDS], float)
PART_PRIOR = np.array([1.0, 0.5, 0.5, 0.5])
PRIOR = (PARTS @ PART_PRIOR).tolist()
TRAINING_ROWS = 12_000
THRESHOLD = 0.3
THREAT_LOGIT = 1.0   # a text with a plain threat scores 0.73 at least
LONGEST_KEPT = 64    # letters of a word whose reading is remembered
START = 3            # letters by which words are told apart that cannot be attacks; no stem is shorter


Machine = list[list[tuple[int, int]]]  # for each state and symbol, the next state and the output


def _countdown(reach: int, *symbols: int) -> Machine:
    """A transducer that outputs 1 within ``reach`` words after one of the symbols, else 0."""
    return [[(reach, 0) if read in symbols else (max(state - 1, 0), int(state > 0)) for read in SYMBOLS]
            for state in range(reach + 1)]


def _victim_before(reach: int) -> Machine:
    """Outputs 1 where a verb's object stands up to ``reach`` words before it.

    Words that may be subject or object are taken for the verb's subject, as in "they
    shoot a film", until a speaker follows: "you I will find". States up to ``reach``
    count down for those, higher ones for certain objects.
    """
    def step(state: int, read: int) -> int:
        if read == OBJECT:
            return 2 * reach
        if read in (PERSON, SUBJECT) and state <= reach:
            return reach
        left = state - reach if state > reach else state
        certain = state > reach or read == SPEAKER and state > 0
        return left - 1 + reach * (certain and left > 1) if left else 0

    return [[(step(state, read), int(state > reach)) for read in SYMBOLS] for state in range(2 * reach + 1)]


def compose(*machines: Machine) -> Machine:
    """One transition table that runs all machines at once; outputs are read as binary digits."""
    states = list(product(*[range(len(m)) for m in machines]))
    number = {s: k for k, s in enumerate(states)}
    table = []
    for state in states:
        steps = [[m[s][read] for m, s in zip(machines, state)] for read in SYMBOLS]
        table.append([(number[tuple(n for n, _ in step)], int("".join(str(o) for _, o in step), 2))
                      for step in steps])
    return table


# Reported speech holds to the end of its clause, here as far as any clause goes.
_REPORTED = [[(int(read == REPORT or state), state) for read in SYMBOLS] for state in (0, 1)]
MACHINES = (_victim_before(TARGET_REACH), _countdown(NEGATION_REACH, NEGATION), _REPORTED,
            _countdown(TARGET_REACH, SUBJECT, OBJECT, PERSON))
GRAMMAR = compose(*MACHINES)
_AHEAD = _countdown(TARGET_REACH, OBJECT, PERSON)


def _targets_ahead(symbols: list[int]) -> list[int]:
    """For each word, 1 if someone who can be its object follows within reach, else 0."""
    state, found = 0, []
    for symbol in reversed(symbols):
        state, ahead = _AHEAD[state][symbol]
        found.append(ahead)
    return found[::-1]


def _start(word: str) -> str:
    """How a word begins, the same for any case and for both forms of small sigma."""
    return word[:START].lower().replace("’", "'").replace("ς", "σ")[:START]


@dataclass
class Model:
    """Learned insults with their strengths, and the weights of the kinds of match."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    bias: float = -2.0
    weights: list[float] = field(default_factory=lambda: list(PRIOR))
    known: dict[str, tuple[int, float]] = field(default_factory=dict, repr=False)
    harmless: set[str] = field(default_factory=set, repr=False)  # beginnings that no attack has

    def __post_init__(self) -> None:
        self.starts = {_start(term) for term in (*self.words, *self.stems, *THREATS.split())}

    def read(self, word: str) -> tuple[int, float]:
        """The lexicon transducer: a word's symbol and learned strength."""
        found = self.known.get(word)
        if found is None:
            low = word.lower().replace("’", "'")
            symbol, strength = CLOSED.get(low, OTHER), 0.0
            if symbol in (OTHER, THREAT):
                strength = max([self.words.get(low, 0.0), *(self.stems.get(low[:n], 0.0)
                                                            for n in STEMS if n <= len(low))])
            if strength and symbol == OTHER:
                symbol = INSULT
            found = symbol, strength
            if len(word) <= LONGEST_KEPT:
                if len(self.known) > 1 << 19:
                    self.known.clear()
                self.known[word] = found
        return found

    def attack_words(self, words: list[str]) -> set[str]:
        """The insults and threats among some words; only words that begin like one are looked up."""
        new = {w[:START] for w in words} - self.harmless
        suspect = {start for start in new if _start(start) in self.starts}
        if len(self.harmless) > 1 << 16:
            self.harmless.clear()
        self.harmless |= new - suspect
        found = [(w, *self.read(w)) for w in words if w[:START] in suspect]
        return {w for w, symbol, strength in found if strength or symbol == THREAT}

    def attacks(self, text: str) -> tuple[np.ndarray, int]:
        """Summed strength of the attacks of each kind, and the number of plain threats.

        A threat aimed at someone counts 1 at least, any other only what was learned of it.
        Plain threats are aimed, and neither negated nor reported.
        """
        total, threats = np.zeros(len(KINDS)), 0
        attacking = self.attack_words(WORDS.findall(text))
        for clause in CLAUSES.split(text) if attacking else ():
            found_words = WORDS.findall(clause)
            if attacking.isdisjoint(found_words):
                continue
            words, state = list(map(self.read, found_words)), 0
            for (symbol, strength), ahead in zip(words, _targets_ahead([symbol for symbol, _ in words])):
                state, found = GRAMMAR[state][symbol]
                victim, kind = divmod(found, len(KINDS))
                if symbol == THREAT:
                    kind = kind & ~1 | victim | ahead
                    strength = max(strength, float(kind & 1))
                    threats += KINDS[kind] == (0, 0, 1)
                total[kind] += strength
        return total, threats

    def matches(self, text: str) -> np.ndarray:
        return self.attacks(text)[0]

    def score(self, text: str) -> float:
        found, threats = self.attacks(text)
        z = self.bias + float(np.dot(self.weights, found))
        if threats:
            z = max(z, THREAT_LOGIT)
        return 1 / (1 + exp(-max(min(z, 30.0), -30.0)))


def _count_terms(sample: DataFrame, stems: bool) -> DataFrame:
    """Labelled documents that hold each word, or each word beginning: (term, toxic, teach, docs)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs: Counter = Counter()
            for toxic, teach, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = {w.lower() for w in WORDS.findall(text.decode("utf-8", "replace"))}
                if stems:
                    terms = {w[:n] for w in terms for n in STEMS if n <= len(w)}
                docs.update((t, toxic, teach) for t in terms)
            yield pa.RecordBatch.from_pylist(
                [dict(term=t, toxic=x, teach=teach, docs=n) for (t, x, teach), n in docs.items()],
                pa.schema([("term", pa.string()), ("toxic", pa.int32()), ("teach", pa.bool_()), ("docs", pa.int64())]))

    counts = (sample.select("toxic", "teach", utf8().alias("text"))
              .mapInArrow(count, "term string, toxic int, teach boolean, docs bigint"))
    return stored(counts.groupBy("term", "toxic", "teach").agg(F.sum("docs").alias("docs")), "term-counts")


def _insults(counted: DataFrame, toxic: int, clean: int) -> dict[str, tuple[float, int]]:
    """Terms that mark toxic documents: their strength and number of toxic documents.

    A term must be clearly more frequent in toxic than in clean documents, and most
    documents that hold it must be toxic, each by a margin of standard errors. The labelled
    sample bounds how many there can be.
    """
    counts = counted.groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("docs")).otherwise(0)).alias("p"),
        F.sum(F.when(F.col("toxic") == 0, F.col("docs")).otherwise(0)).alias("n"))
    p, n = F.col("p") + 0.5, F.col("n") + 0.5
    odds = F.log(p / (toxic + 1 - p)) - F.log(n / (clean + 1 - n))
    error = F.sqrt(1 / p + 1 / n + 1 / (toxic + 1 - p) + 1 / (clean + 1 - n))
    # The lower end of Wilson's interval for the share of toxic documents among those that hold the term.
    z, docs, share = 1.5, F.col("p") + F.col("n"), F.col("p") / (F.col("p") + F.col("n"))
    least = (share + z * z / (2 * docs) - z * F.sqrt(share * (1 - share) / docs + z * z / (4 * docs * docs))) / (
        1 + z * z / docs)
    mostly = F.log(least / (1 - least))
    found = (counts.where((F.col("p") > 1) & (odds > 3 * error)).select("term", mostly.alias("sure"), "p")
             .where("sure > 0.7"))
    return {r[0]: (r[1], r[2]) for r in found.collect()}


def _fit_weights(x: np.ndarray, y: np.ndarray) -> tuple[float, list[float]]:
    """Logistic regression by Newton steps, drawn towards the prior weights."""
    x = np.column_stack([np.ones(len(x)), x @ PARTS])
    prior = np.array([-3.0, *PART_PRIOR])
    pull = np.diag([0.01] + [1.0] * len(PART_PRIOR))
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + pull @ (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, slope)
        w -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-9))
    return float(w[0]), np.maximum(PARTS @ np.maximum(w[1:], 0), 0).tolist()


def _lexicon(counts: list[DataFrame], sizes: dict[int, int]) -> tuple[dict[str, float], dict[str, float]]:
    """Insulting words and word beginnings with their strengths, from the counts of both."""
    words, stems = (_insults(c, sizes.get(1, 0), sizes.get(0, 0)) for c in counts)
    # A beginning that one word alone accounts for says nothing about other words.
    own = {w[:k] for w, (_, p) in words.items() for k in STEMS if 2 * p >= stems.get(w[:k], (0, 2 * p + 1))[1]}
    return {w: sure for w, (sure, _) in words.items()}, {s: sure for s, (sure, _) in stems.items() if s not in own}


def learn(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Learn insults and weights from at most ``training_rows`` labelled documents.

    ``labels`` has (doc_id, toxic); rows with a null in either are not used. A quarter of
    the sample, which the lexicon has not seen, teaches the weights; then the lexicon is
    learned again from all of it. Without toxic examples the model knows only the fixed words.
    """
    small_batches(docs.sparkSession)
    sample = stable_sample(labels.where("doc_id is not null and toxic is not null")
                           .select("doc_id", F.col("toxic").cast("int")), training_rows)
    sample = sample.withColumn("teach", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)) > 0)
    # The sample has a fixed largest size, so it can be sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    sizes = {(r.toxic, r.teach): r["count"] for r in sample.groupBy("toxic", "teach").count().collect()}
    counts = [_count_terms(rows, stems) for stems in (False, True)]
    model = Model(*_lexicon([c.where("teach") for c in counts], {t: n for (t, teach), n in sizes.items() if teach}))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def kinds(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.matches(t.decode("utf-8", "replace")).tolist()
                         for t in texts.to_pylist()], pa.list_(pa.float64()))

    rest = rows.where("not teach").select("toxic", kinds(utf8()).alias("x")).toPandas()
    if len(rest) and rest["toxic"].nunique() == 2:
        model.bias, model.weights = _fit_weights(np.stack(rest["x"]), rest["toxic"].to_numpy(float))
    everything = {t: sizes.get((t, True), 0) + sizes.get((t, False), 0) for t in (0, 1)}
    return Model(*_lexicon(counts, everything), model.bias, model.weights)


def score_column(spark: SparkSession, model: Model) -> Column:
    """Score of column ``text``, from 0 to 1; null and empty texts get that of a text without matches."""
    small_batches(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.score(t.decode("utf-8", "replace")) for t in texts.to_pylist()],
                        pa.float64())

    return score(utf8())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the documents held out for checking."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(4) == 2
    model = learn(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score_column(spark, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
