"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's score uses its own features and those of the lines next
to it, and lines in a row tend to agree. Forward-backward gives each line's chance of being
bad; their mean, weighted by line length, is the document's badness, which a logistic curve
fitted on labelled documents turns into a quality score.

Labels exist for documents only. The fit starts with every line of a bad document as bad and
then relabels those lines by the model itself, so clean lines within bad documents are learned
as clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from taxilake.llm.arrays import flat, slices, span_hashes, word_bounds
from taxilake.llm.training import held_out, training_texts

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 3_000

_CLASSES = [
    np.isin(np.arange(256), list(range(65, 91))),
    np.isin(np.arange(256), list(range(48, 58))),
    np.isin(np.arange(256), list(b"!\"#$%&*+/<=>@[\\]^_`{|}~")),
    np.isin(np.arange(256), list(b".,;:?'()-")),
    np.arange(256) >= 128,
]


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line that has a word, its bytes, and the first line of each text."""
    data, offsets = flat(texts)
    starts, ends, first_word = word_bounds(data, offsets)
    # A line begins at a text's first word and at the first word behind a line feed.
    feeds = np.concatenate([[0], np.cumsum(data == 10, dtype=np.int64)])[starts]
    new = np.ones(len(starts), bool)
    new[1:] = feeds[1:] != feeds[:-1]
    new[first_word[:-1][np.diff(first_word) > 0]] = True
    head = np.flatnonzero(new)
    if not len(head):
        return np.empty((0, 3 * 11)), np.empty(0), np.zeros(len(offsets), np.int64)
    tail = np.append(head[1:], len(starts))
    low, high, words = starts[head], ends[tail - 1], tail - head
    size = high - low
    share = []
    for kind in _CLASSES:
        sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        share.append((sums[high] - sums[low]) / size)
    hashes = span_hashes(data, starts, ends)
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]]) & ~new
    lone = (ends - starts) == 1
    sums = lambda x: np.add.reduceat(x.astype(np.int64), head)
    own = np.stack(
        [*share, sums(again) / words, sums(lone) / words, np.log(size) / 8, np.log(words) / 6, size / words / 20, words < 4], axis=1
    ).astype(np.float64)
    lines = np.searchsorted(head, first_word)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    filled = lines[:-1][np.diff(lines) > 0]
    before[filled] = 0
    after[filled - 1] = 0
    return np.concatenate([own, before, after], axis=1), size.astype(np.float64), lines


@dataclass
class LineModel:
    """Weights of a two-state chain: ``weights`` and ``bias`` for bad lines, ``stay`` for equal neighbours."""

    weights: np.ndarray
    bias: float = 0.0
    stay: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def _pass(self, odds: np.ndarray, first: np.ndarray, reverse: bool) -> np.ndarray:
        """Log odds of "bad" that reach each line from the lines before it (or behind it)."""
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        counts, at = counts[order], (first[1:] - 1 if reverse else first[:-1])[order]
        step, got = -1 if reverse else 1, np.zeros(len(odds))
        for k in range(1, int(counts[0]) if len(counts) else 0):
            at = at[: np.searchsorted(-counts, -k)]
            x = odds[at] + got[at]
            got[at + step] = np.logaddexp(x + self.stay, 0) - np.logaddexp(x, self.stay)
            at = at + step
        return got

    def odds(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = features @ self.weights + self.bias
        return own, self._pass(own, first, False), self._pass(own, first, True)

    def badness(self, features: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean chance of a bad line, by length; 1 for a text without words."""
        bad = _chance(sum(self.odds(features, first)))
        total = np.concatenate([[0], np.cumsum(sizes)])
        part = np.concatenate([[0], np.cumsum(bad * sizes)])
        whole = np.diff(total[first])
        return np.where(whole > 0, np.diff(part[first]) / np.maximum(whole, 1), 1.0)

    def score(self, *lines: np.ndarray) -> np.ndarray:
        return _chance(self.shift - self.slope * self.badness(*lines))


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_line_model(features: np.ndarray, sizes: np.ndarray, first: np.ndarray, good: np.ndarray) -> LineModel:
    """Fit the chain and the curve from texts' lines and document labels."""
    model = LineModel(np.zeros(features.shape[1]))
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    bad = ~good[owner]
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    for _ in range(3):
        moment, spread = np.zeros(features.shape[1] + 2), np.zeros(features.shape[1] + 2)
        same = (bad[inner] == bad[inner + 1]).mean() if len(inner) else 0
        for step in range(1, 201):
            own, left, right = model.odds(features, first)
            miss = bad - _chance(own + left + right)
            grown = np.zeros(features.shape[1] + 2)
            grown[:-2], grown[-2] = features.T @ miss / len(miss) - 1e-4 * model.weights, miss.mean()
            if len(inner):
                x, y = (own + left)[inner], (own + right)[inner + 1]
                equal = np.logaddexp(x + y, 0) + model.stay
                grown[-1] = same - _chance(equal - np.logaddexp(x, y)).mean() - 1e-3 * model.stay
            moment, spread = 0.9 * moment + 0.1 * grown, 0.99 * spread + 0.01 * grown**2
            move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
            model.weights, model.bias, model.stay = model.weights + move[:-2], model.bias + move[-2], model.stay + move[-1]
        # Lines of bad documents that the model takes for clean are clean from now on.
        found = _chance(sum(model.odds(features, first)))
        worst = np.zeros(len(counts))
        np.maximum.at(worst, owner, found)
        bad = ~good[owner] & ((found > 0.5) | (found >= worst[owner]))
    badness = model.badness(features, sizes, first)
    pair = np.array([0.0, 1.0])
    for _ in range(50):
        p = _chance(pair[0] - pair[1] * badness)
        x = np.stack([np.ones(len(p)), -badness], axis=1)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        pair = pair + np.clip(np.linalg.solve(hessian, x.T @ (good - p) - 1e-2 * pair), -2, 2)
    model.shift, model.slope = pair
    return model


def _training_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            features, sizes, first = line_features(part.column("text"))
            rows = []
            for a, b, label in zip(first[:-1], first[1:], part.column("label").to_pylist()):
                if b > a:
                    rows.append((features[a:b].tobytes(), sizes[a:b].astype(np.float64).tobytes(), bool(label)))
            yield pa.RecordBatch.from_pylist(
                [{"features": x, "sizes": y, "good": z} for x, y, z in rows],
                pa.schema([("features", pa.binary()), ("sizes", pa.binary()), ("good", pa.bool_())]),
            )


def train_quality(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit on the ``quality`` labels (1: good) of up to ``limit`` documents outside the held-out fold."""
    texts = training_texts(documents, labels, "quality", limit)
    rows = texts.mapInArrow(_training_lines, "features binary, sizes binary, good boolean").collect()
    width = 3 * 11
    if not rows:
        return LineModel(np.zeros(width))
    rows.sort(key=lambda r: (r["good"], r["features"]))
    sizes = [np.frombuffer(r["sizes"]) for r in rows]
    return fit_line_model(
        np.concatenate([np.frombuffer(r["features"]).reshape(-1, width) for r in rows]),
        np.concatenate(sizes),
        np.cumsum([0, *map(len, sizes)]),
        np.array([r["good"] for r in rows]),
    )


def score_quality(documents: DataFrame, model: LineModel, threshold: float = 0.3) -> DataFrame:
    """All input columns with ``quality_score`` (0 to 1, higher is better) and ``quality_kept``.

    The score is that of the whole text. A null text counts as empty; a text without words
    gets the score of a document whose lines are all bad. Repeated rows are scored alike.
    """
    rows = documents.drop("quality_score", "quality_kept")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = model.score(*line_features(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scores), pa.array(scores >= threshold)],
                    [*part.schema.names, "quality_score", "quality_kept"],
                )

    added = [StructField("quality_score", DoubleType()), StructField("quality_kept", BooleanType())]
    return rows.mapInArrow(run, StructType([*rows.schema.fields, *added]))


def quality_report(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Fit on the labels, then score every document: id, fold, score and decision."""
    scored = score_quality(documents.select("doc_id", "text"), train_quality(documents, labels), threshold)
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), F.col("quality_kept").cast("int").alias("predicted")
    )
