"""Text quality by a generalised additive model with pairwise interactions.

The log-odds of a text being good are a sum of lookup tables: one for each measure
of the text, and one for each of a few pairs of measures. The tables are grown by
boosting: measures take turns, and each turn adds a small part of a shallow tree
over one measure, fitted to what the sum still gets wrong. Pairs follow in the same
way. To score texts is to look up and add. Each table can be read or plotted, so a
score can be explained.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.documents import read_documents, split_bucket
from reelcast.llm.labels import read_labels, training_sample
from reelcast.llm.words import TextSlice, find_words, hash_words, mix, text_slices

MEASURES = ["words", "word_length", "capitals", "symbols", "digits", "different_words", "stuttering", "words_per_line", "marked_words"]

TRAINING_DOCUMENTS = 20_000
#: Bins of a table over one measure, and along each side of a table over two.
BINS, PAIR_BINS = 32, 8
PAIRS = 6
ROUNDS, PAIR_ROUNDS = 150, 60
LEARNING_RATE = 0.1
#: Added to the weight of a tree's leaf, so that few texts move a table little.
CAUTION = 5.0

_CODES = np.arange(256)
_CAPITAL = (_CODES >= 0x41) & (_CODES <= 0x5A)
_DIGIT = (_CODES >= 0x30) & (_CODES <= 0x39)
_LETTER = _CAPITAL | (_CODES >= 0x61) & (_CODES <= 0x7A) | (_CODES >= 0x80)
_SYMBOL = (_CODES > 0x20) & ~_DIGIT & ~_LETTER
_PAUSE = np.isin(_CODES, np.frombuffer(b".,;:'\"()", dtype=np.uint8))


def measure(part: TextSlice) -> np.ndarray:
    """One row of MEASURES for each text. Texts without words measure zero throughout."""
    words = find_words(part)
    n = np.diff(words.rows)
    row = np.repeat(np.arange(len(n)), n)
    count = lambda marks, bounds: np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])
    of_bytes = lambda kind: count(kind[part.data], part.offsets)
    hashes = hash_words(part, words)
    different = np.unique(hashes + mix(row), return_index=True)[1]
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    last = part.data[words.ends - 1]
    some, size = np.maximum(n, 1), np.maximum(of_bytes(_LETTER | _DIGIT | _SYMBOL), 1)
    return np.column_stack([
        np.log2(1 + n), count(words.ends - words.begins, words.rows) / some, of_bytes(_CAPITAL) / size, of_bytes(_SYMBOL) / size,
        of_bytes(_DIGIT) / size, np.bincount(row[different], minlength=len(n)) / some, count(again, words.rows) / some,
        np.log2(1 + n / (1 + of_bytes(_CODES == 0x0A))), count(_SYMBOL[last] & ~_PAUSE[last], words.rows) / some,
    ]) * (n > 0)[:, None]


class QualityModel(NamedTuple):
    edges: list[np.ndarray]  # where the bins of each measure end
    intercept: float
    tables: np.ndarray  # (measure, bin)
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # (pair, coarse bin of the first, coarse bin of the second)

    def bins(self, measures: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, measures.T, strict=True)])

    def score(self, measures: np.ndarray) -> np.ndarray:
        """The probability of each text being good: lookups, added up."""
        bins = self.bins(measures)
        total = self.intercept + self.tables[np.arange(len(self.edges)), bins].sum(axis=1)
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[_coarse(bins[:, a]), _coarse(bins[:, b])]
        return _probability(total)


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _shallow_tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A step for each bin, from a tree that cuts the bins ``depth`` times where that explains most."""
    total, heft = slope.sum(), weight.sum() + CAUTION
    if depth and len(slope) > 1:
        left, left_heft = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1] + CAUTION
        gain = left ** 2 / left_heft + (total - left) ** 2 / (heft + CAUTION - left_heft)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > total ** 2 / heft:
            return np.concatenate([_shallow_tree(slope[:cut], weight[:cut], depth - 1), _shallow_tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), total / heft)


def _corner_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts both measures of a grid once: how much it explains beyond no cut, and its steps."""
    def corners(grid: np.ndarray) -> np.ndarray:
        low = np.cumsum(np.cumsum(grid, axis=0), axis=1)
        inner, right, below = low[:-1, :-1], low[:-1, -1:], low[-1:, :-1]
        return np.stack([inner, right - inner, below - inner, low[-1, -1] - right - below + inner])

    steps = (sums := corners(slope)) / (hefts := corners(weight) + CAUTION)
    gain = (sums ** 2 / hefts).sum(axis=0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    out = np.empty_like(slope)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = steps[:, i, j]
    return gain[i, j] - slope.sum() ** 2 / (weight.sum() + CAUTION), out


def train_quality(measures: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Learn the tables from measured texts and their labels (1: good). Without any, every text scores 0.5."""
    n_measures = len(MEASURES)
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for x in measures.T]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel(edges, float(np.log(share / (1 - share))), np.zeros((n_measures, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    bins = model.bins(measures)
    total = np.full(len(labels), model.intercept)

    def misfit(cells: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
        p = _probability(total)
        return np.bincount(cells, labels - p, n_cells), np.bincount(cells, p * (1 - p), n_cells)

    for _ in range(ROUNDS):
        for i in range(n_measures):
            step = LEARNING_RATE * _shallow_tree(*misfit(bins[:, i], BINS))
            model.tables[i] += step
            total += step[bins[:, i]]

    grid = (PAIR_BINS, PAIR_BINS)
    cells = {(a, b): _coarse(bins[:, a]) * PAIR_BINS + _coarse(bins[:, b]) for a, b in combinations(range(n_measures), 2)}
    tree = lambda pair: _corner_tree(*(x.reshape(grid) for x in misfit(cells[pair], PAIR_BINS ** 2)))
    pairs = sorted(cells, key=lambda pair: -tree(pair)[0])[:PAIRS]
    tables = np.zeros((len(pairs), *grid))
    for _ in range(PAIR_ROUNDS):
        for table, pair in zip(tables, pairs, strict=True):
            step = LEARNING_RATE * tree(pair)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model._replace(pairs=pairs, pair_tables=tables)


def learn_quality(sample: DataFrame) -> QualityModel:
    """Learn from a bounded sample with columns ``text`` and ``label``. Only the measures come to the driver."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                found = measure(part)
                yield pa.RecordBatch.from_arrays([batch.column("label")[part.first_row:part.first_row + len(found)].cast(pa.float64()),
                                                  *map(pa.array, found.T.copy())], names=["label", *MEASURES])

    rows = sample.mapInArrow(measured, ", ".join(f"{c} double" for c in ("label", *MEASURES)))
    # In one order, so that the same sample always gives the same sums.
    rows = np.array(sorted(map(tuple, rows.collect())), dtype=float).reshape(-1, len(MEASURES) + 1)
    return train_quality(rows[:, 1:], rows[:, 0])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row: the id column and ``score`` (0 to 1, higher is better).

    Null and empty texts are scored as texts of no words. Repeated rows and rows
    without an id are scored alike.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("_text")):
                found = model.score(measure(part))
                yield pa.RecordBatch.from_arrays([batch.column("_id")[part.first_row:part.first_row + len(found)], pa.array(found)],
                                                 names=["_id", "score"])

    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInArrow(score, f"_id {id_type}, score double").withColumnRenamed("_id", id_col))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from labels of three fourths of them."""
    docs, held_out = read_documents(spark, data_dir), split_bucket(F.col("doc_id"), 4) == 2
    model = learn_quality(training_sample(docs, read_labels(spark, data_dir), "quality", TRAINING_DOCUMENTS, ~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= 0.7).cast("int").alias("predicted"))
