"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text more.

One dictionary is made from toxic text, one from ordinary text. Every word of a document, the
window here, is compressed with both. The share of its length that the toxic dictionary saves is
the word's gain. How much more often toxic texts show such a gain is its weight, and the sum of
the weights gives the score.

Zstandard's own trainer keeps what is frequent, which both classes share, so each dictionary
is filled with the words that tell its class from the other. Inflected and compound words are
rare one by one, so beginnings of words count with all their endings. Letters are written as
two-byte codes before compression, so that even short words outweigh the format's fixed cost.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from taxilake.llm.arrays import flat, slices, span_hashes
from taxilake.llm.training import held_out, training_texts

#: Labelled documents that the dictionaries and thresholds are made from, at most.
TRAINING_DOCUMENTS = 4_000
#: Chance, at most, that a dictionary holds any word that does not tell the classes apart.
CHANCE = 0.01
#: Letters of the shortest beginning that counts as a word of its own.
STEM = 4
#: Gains that part the levels which are weighed.
LEVELS = np.arange(0.1, 0.6, 0.05)
#: Words whose result a worker remembers.
REMEMBERED = 400_000

_CODES = np.random.default_rng(5).integers(0, 256, (256, 2), dtype=np.uint8)
_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_PARAMETERS = dict(min_match=7, strategy=zstandard.STRATEGY_FAST, write_content_size=False, write_dict_id=False)


def _contexts(texts: Iterable[str]) -> dict[str, int]:
    """For each word and beginning of a word, how many different words precede first uses in a text.

    Copies of a text repeat the same context, so they count once. A beginning has the sum of its
    words, and the empty one that of all words.
    """
    found = defaultdict(set)
    for text in texts:
        before, seen = "", set()
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            if word not in seen:
                seen.add(word)
                found[word].add(before)
            before = word
    counts = defaultdict(int)
    for word, befores in found.items():
        for end in (0, *range(min(STEM, len(word)), len(word) + 1)):
            counts[word[:end]] += len(befores)
    return dict(counts)


def telling_words(own: dict[str, int], other: dict[str, int]) -> list[str]:
    """Words and beginnings significantly over-represented in ``own``, the most telling one last.

    Each is tested by itself (likelihood ratio, corrected for the number of tests), and most of
    its uses have to be in ``own``. Of words that begin alike the most telling beginning is kept.
    """
    words, others = own.get("", 0), other.get("", 0)
    share, scored = words / max(words + others, 1), []
    for word, a in own.items():
        b = other.get(word, 0)
        expected = (a + b) * share
        if word and a > expected and a >= b:
            ratio = a * math.log(a / expected) + (b * math.log(b / (a + b - expected)) if b else 0)
            scored.append((ratio, len(word), word))
    tests, kept, begun = len(own.keys() | other.keys()), {}, set()
    for ratio, _, word in sorted(scored, reverse=True):
        if math.erfc(math.sqrt(ratio)) * tests >= CHANCE:
            break
        beginnings = [word[:end] for end in range(1, len(word) + 1)]
        if word not in begun and not any(b in kept for b in beginnings):
            kept[word] = ratio
            begun.update(beginnings)
    return list(kept)[::-1]


def _entries(words: list[str]) -> bytes:
    """The words one after another, each from a multiple of three bytes on.

    The fast strategy indexes every third position of a dictionary, and matches start there.
    """
    entries = [f"  {word}".encode() for word in words]
    return b"".join(entry + b" " * (-len(entry) % 3) for entry in entries) + b"    "


class CompressionDistance:
    """Compares words' compressed lengths under a toxic and an ordinary dictionary."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        self.words = toxic, ordinary
        #: Weight of each level of gain, the sum that parts the classes, and the score if all texts share one.
        self.weights, self.cut, self.fixed = np.zeros(len(LEVELS) + 1), 0.0, None
        self._open()

    def _open(self) -> None:
        parameters = zstandard.ZstdCompressionParameters.from_level(3, **_PARAMETERS)
        self._compressors = [
            zstandard.ZstdCompressor(
                compression_params=parameters,
                dict_data=zstandard.ZstdCompressionDict(
                    _CODES[np.frombuffer(_entries(words), np.uint8)].tobytes(),
                    dict_type=zstandard.DICT_TYPE_RAWCONTENT,
                ),
            )
            for words in self.words
        ]
        self._known: dict[int, float] = {}

    def __getstate__(self):
        return self.words, self.weights, self.cut, self.fixed

    def __setstate__(self, state):
        self.words, self.weights, self.cut, self.fixed = state
        self._open()

    def _saved(self, window: str) -> float:
        coded = _CODES[np.frombuffer(window.encode(), np.uint8)].tobytes()
        toxic, ordinary = (len(c.compress(coded)) for c in self._compressors)
        return 1 - toxic / ordinary

    def gain(self, word: str) -> float:
        """Share of the length under the ordinary dictionary that the toxic one saves.

        A long ending would hide a telling beginning, so the beginning with the largest share counts.
        """
        whole = self._saved(f"  {word}  ")
        if whole <= 0:
            return whole
        return max(whole, *(self._saved(f"  {word[:end]}") for end in range(min(STEM, len(word)), len(word) + 1)))

    def gains(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Gain of every word of the texts, and each text's first word."""
        data, offsets = flat(pc.utf8_lower(texts))
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _LETTERS[data]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
        keys, where, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED:
            self._known = {}
        known, found = self._known, np.empty(len(keys))
        for i, key in enumerate(keys.tolist()):
            value = known.get(key)
            if value is None:
                at = where[i]
                value = known[key] = self.gain(data[starts[at] : ends[at]].tobytes().decode())
            found[i] = value
        return found[back], np.searchsorted(starts, offsets)

    def levels(self, texts: pa.Array) -> np.ndarray:
        """For each text, how many of its words have each level of gain."""
        gains, first = self.gains(texts)
        size = len(LEVELS) + 1
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        return np.bincount(text * size + np.digitize(gains, LEVELS), minlength=len(texts) * size).reshape(-1, size)

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.fixed is not None:
            return np.full(len(texts), self.fixed)
        over = (self.levels(texts) * self.weights).sum(axis=1) - self.cut
        return 0.5 + 0.5 * over / (1 + np.abs(over))


def fit_distance(texts: list[str], toxic: np.ndarray) -> CompressionDistance:
    """Fill both dictionaries from labelled texts, weigh the levels of gain and part the classes."""
    bad = _contexts(t for t, y in zip(texts, toxic) if y)
    fine = _contexts(t for t, y in zip(texts, toxic) if not y)
    model = CompressionDistance(telling_words(bad, fine), telling_words(fine, bad))
    if toxic.all() or not toxic.any():
        model.fixed = float(toxic.any())
        return model
    levels = np.concatenate([model.levels(pa.array(texts[i : i + 200])) for i in range(0, len(texts), 200)])
    shares = [(part + 0.5) / (part + 0.5).sum() for part in (levels[toxic].sum(axis=0), levels[~toxic].sum(axis=0))]
    model.weights = np.log(shares[0] / shares[1])
    # The cut with the fewest errors, halfway between two sums; a text that shows nothing stays below it.
    sums = (levels * model.weights).sum(axis=1)
    steps = np.unique(np.append(sums[sums > 0], 0.0))
    cuts = np.append((steps[1:] + steps[:-1]) / 2, steps[-1] + 1)
    missed = np.searchsorted(np.sort(sums[toxic]), cuts)
    alarms = (~toxic).sum() - np.searchsorted(np.sort(sums[~toxic]), cuts)
    model.cut = float(cuts[np.argmin(missed + alarms)])
    return model


def train_toxicity(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> CompressionDistance:
    """Fit on the ``toxic`` labels (1: toxic) of up to ``limit`` documents outside the held-out fold."""
    rows = sorted(training_texts(documents, labels, "toxic", limit).collect())
    return fit_distance([r["text"] for r in rows], np.array([bool(r["label"]) for r in rows], bool))


def score_toxicity(documents: DataFrame, model: CompressionDistance) -> DataFrame:
    """All input columns with ``toxicity`` (0 to 1, higher is more toxic), from the whole text.

    A null text counts as empty; a text without words is never toxic, unless all labelled ones are.
    """
    rows = documents.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = pa.array(model.score(part.column("text")).astype(np.float64))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, "toxicity"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("toxicity", DoubleType())]))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labels, then score every document: id, fold, score and decision (score of 0.5 or more)."""
    scored = score_toxicity(documents.select("doc_id", "text"), train_toxicity(documents, labels))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
