"""Toxicity by a weighted grammar of finite-state transducers.

Single words say little: an insult may be denied or merely reported. So a text is
searched for words that insult or threaten, and only the sentences around them
are parsed. Each of their words becomes a symbol, and a chain of small transducers
rewrites the symbols, one for each thing that changes what is meant:

    words -> symbols -> denied -> reported -> aimed at someone -> matched clauses

Each matched clause counts as much as its most telling word, and the document's
score is a logistic function of these sums by kind of clause. The insults, as words
or beginnings of words with weights, and the weights of the kinds are learned from
labelled documents. The small words of the grammar are listed below.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.documents import read_documents, split_bucket
from reelcast.llm.labels import read_labels, training_sample
from reelcast.session import cut_lineage

# Words of the grammar in English, German, French and Spanish.
THREATS = "kill hurt destroy beat töten umbringen verletzen tuer frapper matar golpear".split()
TARGETS = ("you your yourself he she they him her them du dich dir dein ihr euch er sie "
           "tu toi te vous votre il elle ils elles tú ti usted ustedes él ella ellos ellas").split()
DENIALS = "not no never nobody isn't aren't nicht kein keine nie ne pas jamais aucun nunca jamás ningún".split()
REPORTS = ("said says wrote called quoted sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó "
           "\" “ ” „ « »").split()

INSULT, THREAT, TARGET, DENIAL, REPORT, CLAUSE_END, OTHER = "itdnr,."
#: What the transducers make of an insult or a threat: aimed, bare, denied or reported.
KINDS = AIMED, BARE, THREATENED, DENIED, REPORTED = "AITDR"
#: Weights before anything is learned: the intercept, then one for each kind.
PRIOR_WEIGHTS = (-3.0, 1.2, 1.0, 1.2, 0.3, 0.3)
THREAT_WEIGHT = 5.0

TRAINING_DOCUMENTS = 10_000
#: Beginnings of words have so many letters. They are learned if they stand after several different words (copies
#: of one text count once), if chance hardly explains why they prefer toxic texts, and if they do so strongly.
SHORTEST, LONGEST = 4, 8
LEAST_CONTEXTS = 4
LEAST_EVIDENCE = 24.0  # of a likelihood-ratio test
LEAST_WEIGHT = 3.0  # the logarithm of how many times likelier toxic texts have it

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*")
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*|[,;:()\"“”„«»]")
SENTENCE_END = re.compile(r"[.!?\n]")


class Transducer(NamedTuple):
    """Reads symbols one by one; ``rules`` maps (state, symbol) to (next state, written symbol).

    Without a rule, the symbol is copied and the state is kept. ``backwards`` reads from the end.
    """

    rules: dict[tuple[int, str], tuple[int, str]]
    backwards: bool = False

    def __call__(self, symbols: str) -> str:
        state, written = 0, []
        for symbol in reversed(symbols) if self.backwards else symbols:
            state, symbol = self.rules.get((state, symbol), (state, symbol))
            written.append(symbol)
        return "".join(reversed(written) if self.backwards else written)


def _denial(reach: int = 3) -> Transducer:
    """A denial holds for the next ``reach`` words of its clause."""
    rules = {(state, DENIAL): (reach, DENIAL) for state in range(reach + 1)}
    for state in range(1, reach + 1):
        rules |= {(state, s): (state - 1, s) for s in (OTHER, TARGET, REPORT)}
        rules |= {(state, s): (state - 1, DENIED) for s in (INSULT, THREAT)} | {(state, CLAUSE_END): (0, CLAUSE_END)}
    return Transducer(rules)


def _report() -> Transducer:
    """What follows a verb of speech or a quotation mark is reported, up to the end of the next clause."""
    rules = {(state, REPORT): (2, REPORT) for state in range(3)}
    for state in (1, 2):
        rules |= {(state, s): (state, REPORTED) for s in (INSULT, THREAT)} | {(state, CLAUSE_END): (state - 1, CLAUSE_END)}
    return Transducer(rules)


def _aim(backwards: bool) -> Transducer:
    """An insult or threat is aimed at a target in the same clause."""
    return Transducer({(0, TARGET): (1, TARGET), (1, INSULT): (1, AIMED), (1, THREAT): (1, THREATENED),
                       (1, CLAUSE_END): (0, CLAUSE_END)}, backwards)


GRAMMAR = (_denial(), _report(), _aim(backwards=False), _aim(backwards=True))


def parse(symbols: str) -> Iterator[tuple[str | None, int]]:
    """The kind of each clause of a sentence, or none, and its length in symbols. A threat to nobody is none."""
    for transducer in GRAMMAR:
        symbols = transducer(symbols)
    for clause in symbols.replace(INSULT, BARE).replace(THREAT, OTHER).split(CLAUSE_END):
        yield next((kind for kind in (THREATENED, AIMED, BARE, DENIED, REPORTED) if kind in clause), None), len(clause)


class ToxicityModel(NamedTuple):
    insults: dict[str, float]  # weights of beginnings of words; one that ends in a space is a whole word
    weights: tuple[float, ...] = PRIOR_WEIGHTS


class Scorer:
    """Finds and weighs the toxic clauses of single texts."""

    def __init__(self, model: ToxicityModel) -> None:
        self.weights = np.array(model.weights)
        self.symbols = {w: s for s, words in ((REPORT, REPORTS), (DENIAL, DENIALS), (TARGET, TARGETS), (THREAT, THREATS)) for w in words}
        self.insults = model.insults
        self.search = ahocorasick.Automaton()
        for word in {w.strip() for w in model.insults} | set(THREATS):
            self.search.add_word(word, len(word))
        self.search.make_automaton()

    def _symbol(self, word: str) -> tuple[str, float]:
        """What a word is to the grammar, and its weight. The longest known beginning tells most."""
        weight = next((self.insults[p] for p in reversed([*_beginnings(word)]) if p in self.insults), 0.0)
        if weight:
            return INSULT, weight
        symbol = self.symbols.get(word) or (OTHER if word[0].isalpha() else CLAUSE_END)
        return symbol, THREAT_WEIGHT if symbol == THREAT else 0.0

    def clauses(self, text: str | None) -> np.ndarray:
        """The summed weights of the toxic clauses of each kind."""
        text, done, found = (text or "").lower(), 0, dict.fromkeys(KINDS, 0.0)
        for at, length in self.search.iter(text):
            start = at + 1 - length
            if start < done or (start and text[start - 1].isalpha()):
                continue
            while sentence_end := SENTENCE_END.search(text, done, start):
                done = sentence_end.end()
            end = SENTENCE_END.search(text, start)
            end = end.end() if end else len(text)
            symbols, at_word = [self._symbol(w) for w in TOKEN.findall(text, done, end)], 0
            for kind, length in parse("".join(s for s, _ in symbols)):
                if kind:
                    found[kind] += max(weight for _, weight in symbols[at_word:at_word + length])
                at_word += length + 1
            done = end
        return np.array([found[kind] for kind in KINDS])

    def score(self, clauses: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + clauses @ self.weights[1:], -50, 50)))


def _beginnings(word: str) -> Iterator[str]:
    """The beginnings of a word, shortest first, and last the whole word."""
    for n in range(SHORTEST, min(LONGEST, len(word)) + 1):
        yield word[:n]
    yield word + " "


def _count_beginnings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each beginning stands, added up over some texts; the empty one stands in all."""
    rows = ((t, x) for b in batches for t, x in zip(b.column("text").to_pylist(), b.column("label").to_pylist(), strict=True))
    while some := list(islice(rows, 500)):
        toxic, other = Counter(), Counter()
        for text, label in some:
            (toxic if label else other).update({"", *(p for w in set(WORD.findall(text.lower())) for p in _beginnings(w))})
        words = list(toxic | other)
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([toxic[w] for w in words], pa.int64()),
                                          pa.array([other[w] for w in words], pa.int64())], names=["word", "toxic", "other"])


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Words and beginnings of words that mark toxic texts, from a bounded sample with columns ``text`` and ``label``."""
    counts = cut_lineage(sample.mapInArrow(_count_beginnings, "word string, toxic long, other long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    texts = counts.filter("word = ''").first()
    if not texts or not texts.toxic or not texts.other:
        return {}
    toxic, other, share = F.col("toxic"), F.col("other"), texts.toxic / (texts.toxic + texts.other)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / ((toxic + other) * expected))).otherwise(0.0)
    weight = F.log((toxic + 0.5) / (texts.toxic + 1)) - F.log((other + 0.5) / (texts.other + 1))
    telling = (counts.filter("word != ''").withColumn("weight", weight).withColumn("evidence", 2 * (part(toxic, share) + part(other, 1 - share)))
               .filter((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= LEAST_EVIDENCE)))
    telling = {r.word: r.weight for r in telling.collect()}

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column("text").to_pylist():
                words = WORD.findall(text.lower())
                found |= {(p, before) for before, w in zip(["", *words], words, strict=False) for p in _beginnings(w) if p in telling}
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], names=["word", "before"])

    found = (sample.filter("label = 1").mapInArrow(contexts, "word string, before string").distinct()
             .groupBy("word").count().filter(F.col("count") >= LEAST_CONTEXTS).collect())
    return {r.word: telling[r.word] for r in found}


def learn_weights(clauses: np.ndarray, labels: np.ndarray, prior: tuple[float, ...] = PRIOR_WEIGHTS, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression by Newton steps, drawn towards the prior weights where labels say little."""
    x = np.column_stack([np.ones(len(clauses)), clauses])
    weights = before = np.array(prior)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        slope = x.T @ (p - labels) + (weights - before)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), slope)
        weights = weights - step / max(1.0, float(np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(w) for w in weights)


def train_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn insults and weights from a bounded sample with columns ``text`` and ``label`` (1: toxic)."""
    model = ToxicityModel(learn_insults(sample))
    schema = "label double, " + ", ".join(f"k{i} double" for i in range(len(KINDS)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            found = np.array([scorer.clauses(t) for t in batch.column("text").to_pylist()]).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.float64()), *map(pa.array, found.T.copy())],
                                             names=["label", *(f"k{i}" for i in range(len(KINDS)))])

    rows = np.array(sample.mapInArrow(count, schema).collect(), dtype=float).reshape(-1, len(KINDS) + 1)
    return model._replace(weights=learn_weights(rows[:, 1:], rows[:, 0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row: the id column, ``score`` (0 to 1, higher is more toxic) and ``matched``, the weight of its toxic clauses.

    Null and empty texts and texts without a match get the model's base score.
    Repeated rows and rows without an id are scored alike.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            found = np.array([scorer.clauses(t) for t in batch.column("_text").to_pylist()]).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(scorer.score(found)), pa.array(found.sum(axis=1))],
                                             names=["_id", "score", "matched"])

    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInArrow(score, f"_id {id_type}, score double, matched double").withColumnRenamed("_id", id_col))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from labels of four fifths of them."""
    docs, held_out = read_documents(spark, data_dir), split_bucket(F.col("doc_id"), 5) == 0
    model = train_toxicity(training_sample(docs, read_labels(spark, data_dir), "toxic", TRAINING_DOCUMENTS, ~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"), "matched")
