"""Language identification by the nearest centroid of character n-gram vectors.

A text is a vector of its byte trigrams' TF-IDF weights (hashed, lower case, length 1). Each
language has several centroids, found by spherical k-means on labelled documents. The language
of the centroid with the highest cosine wins; a text too far from all centroids is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from taxilake.llm.arrays import flat, slices
from taxilake.llm.training import held_out, training_texts

#: Labelled documents that the centroids are fitted on, at most.
TRAINING_DOCUMENTS = 4_000
#: Hash buckets of the n-gram vectors.
BUCKETS = 4096
#: Centroids of each language.
CENTROIDS = 3
#: A text is rejected below this share of the lowest cosine of training texts of like length.
MARGIN = 0.5
UNKNOWN = "und"
_ROWS = 256


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed byte trigrams for each text; a run of ASCII characters without letters is one gap."""
    data, offsets = flat(pc.utf8_lower(texts))
    gap = _GAPS[data]
    kept = ~gap
    kept[1:] |= ~gap[:-1]
    data, offsets = np.where(gap, np.uint8(32), data)[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]
    if len(data) < 3:
        return np.zeros((len(texts), BUCKETS), np.float32)
    codes = data.astype(np.uint32)
    grams = ((codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.diff(offsets)
    rows = np.repeat(np.arange(len(texts), dtype=np.int64) * BUCKETS, np.maximum(counts - 2, 0))
    starts = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(np.maximum(counts - 2, 0))[:-1]]), np.maximum(counts - 2, 0))
    cells = rows + grams[starts + np.arange(len(starts))]
    return np.bincount(cells, minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS).astype(np.float32)


_GAPS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


@dataclass
class Centroids:
    """Weights of the buckets, the centroids with their languages, and lowest cosines by length."""

    idf: np.ndarray
    points: np.ndarray
    languages: list[str]
    nearest: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def find(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether the text is near enough, for each text."""
        names, scores, near = [], [], []
        for at in range(0, len(texts), _ROWS):
            part = texts.slice(at, _ROWS)
            counts = gram_counts(part)
            cosines = self.vectors(counts) @ self.points.T
            best = cosines.argmax(axis=1)
            top = np.clip(cosines[np.arange(len(part)), best].astype(np.float64), 0, 1)
            lettered = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
            scores.append(np.where(lettered, top, 0.0))
            near.append(lettered & (top >= MARGIN * self.nearest[_length(counts)]))
        return names, np.concatenate([*scores, np.empty(0)]), np.concatenate([*near, np.empty(0, bool)])


def _length(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(counts.sum(axis=1) + 1).astype(int), 19)


def fit_centroids(counts: np.ndarray, labels: np.ndarray, per_language: int = CENTROIDS) -> Centroids:
    """Fit on one row of bucket counts per text; only the vectors of one language are held at a time."""
    blocks = [slice(at, at + _ROWS) for at in range(0, len(counts), _ROWS)]
    texts = sum(((counts[rows] > 0).sum(axis=0) for rows in blocks), np.zeros(BUCKETS, np.int64))
    idf = np.log((1 + len(counts)) / (1 + texts)).astype(np.float32) + 1
    model = Centroids(idf, np.zeros((1, BUCKETS), np.float32), [UNKNOWN], np.zeros(20))
    points, names = [], []
    for name in sorted(set(labels)):
        chosen = np.flatnonzero(labels == name)
        own = np.empty((len(chosen), BUCKETS), np.float32)
        for at in range(0, len(chosen), _ROWS):
            own[at : at + _ROWS] = model.vectors(counts[chosen[at : at + _ROWS]].astype(np.float32))
        # Start from texts that are far from each other.
        centres = own[:1]
        while len(centres) < min(per_language, len(own)):
            centres = np.concatenate([centres, own[[(own @ centres.T).max(axis=1).argmin()]]])
        for _ in range(10):
            nearest = (own @ centres.T).argmax(axis=1)
            sums = np.stack([own[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        points.append(centres)
        names += [str(name)] * len(centres)
        del own
    if points:
        model.points, model.languages = np.concatenate(points).astype(np.float32), names
        lowest = np.full(20, np.inf)
        for rows in blocks:
            part = counts[rows].astype(np.float32)
            np.minimum.at(lowest, _length(part), (model.vectors(part) @ model.points.T).max(axis=1))
        # Shorter texts are farther away: a length without training texts takes the next longer one's, at most.
        model.nearest = np.minimum.accumulate(np.where(np.isinf(lowest), 1, lowest)[::-1])[::-1] * (np.cumsum(~np.isinf(lowest)) > 0)
    return model


def train_language(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Centroids:
    """Fit on text and ``lang`` of up to ``limit`` documents outside the held-out fold."""
    named = documents.where("text is not null")
    texts = training_texts(named, named.select("doc_id", "lang"), "lang", limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for at in range(0, part.num_rows, _ROWS):
                    rows = part.slice(at, _ROWS)
                    found = np.minimum(gram_counts(rows.column("text")), 65535).astype(np.uint16)
                    # Most buckets of a text are empty, so its counts travel in a fraction of their size.
                    yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(f, 1) for f in found]), rows.column("label")], ["counts", "label"])

    rows = texts.mapInArrow(count, "counts binary, label string").collect()
    rows.sort(key=lambda r: (zlib.decompress(r["counts"]), r["label"]))
    counts = np.empty((len(rows), BUCKETS), np.uint16)
    for own, row in zip(counts, rows):
        own[:] = np.frombuffer(zlib.decompress(row["counts"]), np.uint16)
    return fit_centroids(counts, np.array([r["label"] for r in rows]))


def detect_language(documents: DataFrame, model: Centroids) -> DataFrame:
    """All input columns with ``lang_pred``, ``lang_score`` (cosine) and ``lang_near`` (false: rejected).

    A null text or one without a letter is ``und`` with score 0 and rejected. Texts are read
    whole; repeated rows get the same answer.
    """
    rows = documents.drop("lang_pred", "lang_score", "lang_near")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, scores, near = model.find(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(scores), pa.array(near)],
                    [*part.schema.names, "lang_pred", "lang_score", "lang_near"],
                )

    added = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType()), StructField("lang_near", BooleanType())]
    return rows.mapInArrow(run, StructType([*rows.schema.fields, *added]))


def language_report(documents: DataFrame) -> DataFrame:
    """Fit on the documents' own languages, then name every document's: id, fold, language and score."""
    found = detect_language(documents.select("doc_id", "text"), train_language(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_near")
