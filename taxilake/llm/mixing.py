"""A training mix with given shares of sources, languages and topics.

Iterative proportional fitting (raking) scales the tokens of each source-language-topic cell
until the totals of every source, every language and every topic meet their targets. What a
cell is to give, over what it has, is the chance with which each of its documents is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from taxilake.llm import packing
from taxilake.llm.arrays import slices
from taxilake.llm.language import BUCKETS, gram_counts
from taxilake.llm.scratch import Scratch

#: Cells that the fit accepts. They are the combinations of category values and do not grow
#: with the documents; a column with more values than this is not a category.
MOST_CELLS = 1_000_000
#: Topics, the numbers that describe a text while they are fitted, and rounds of the fit at most.
TOPICS = 8
AXES = 64
ROUNDS = 20
DIMENSIONS = ("source", "lang", "topic")
_ROWS = 256


# Each bucket of the n-gram vectors gets a random direction, which nearly keeps the angles between texts.
_AXES = np.random.default_rng(20240207).choice(np.array([-1, 1], np.float32), (BUCKETS, AXES))


def _places(texts: pa.Array) -> np.ndarray:
    """A row of ``AXES`` whole numbers per text: the direction of its character n-gram vector."""
    parts = [np.zeros((0, AXES), np.int16)]
    for at in range(0, len(texts), _ROWS):
        x = np.log1p(gram_counts(texts.slice(at, _ROWS)))
        x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
        parts.append(np.clip(np.rint(x @ _AXES * 1024), -32767, 32767).astype(np.int16))
    return np.concatenate(parts)


@dataclass
class Topics:
    """The mean place of all texts, and each topic's direction from there."""

    mean: np.ndarray
    points: np.ndarray

    def nearest(self, places: np.ndarray) -> np.ndarray:
        return ((places - self.mean) @ self.points.T).argmax(axis=1)


def _sums(places: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all places. Each task returns one small array of whole numbers, so the order does not matter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = np.frombuffer(b"".join(batch.column("place").to_pylist()), np.int16).reshape(-1, AXES)
                total = total + measure(rows.astype(np.float64))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.int64).tobytes()])], ["sums"])

    found = [np.frombuffer(bytes(r["sums"]), np.int64) for r in places.select("place").mapInArrow(run, "sums binary").toLocalIterator()]
    return sum(found, np.zeros(1, np.int64))


def fit_topics(documents: DataFrame, topics: int = TOPICS) -> Topics:
    """Cluster all texts by their character n-grams, with k-means.

    Null and empty texts take no part; repeated rows count once. The first centres lie on both sides of
    the mean along the axes in which the texts differ most. Texts are read once; the rounds
    read a short row for each, stored meanwhile.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [row.tobytes() for row in _places(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("at"), pa.array(found, pa.binary())], ["at", "place"])

    named = documents.where("octet_length(text) > 0").select(F.xxhash64("doc_id", "text").alias("at"), "text")
    places = named.mapInArrow(place, "at long, place binary").dropDuplicates(["at"])
    places = Scratch(documents.sparkSession, "topics").keep(places)

    def moments(rows: np.ndarray) -> np.ndarray:
        rows = np.column_stack([np.ones(len(rows)), rows])
        return (rows.T @ rows).ravel()

    found = _sums(places, moments)
    if len(found) == 1:
        return Topics(np.zeros(AXES), np.zeros((1, AXES)))
    found = found.reshape(AXES + 1, AXES + 1) / found[0]
    mean = found[0, 1:]
    _, axes = np.linalg.eigh(found[1:, 1:] - np.outer(mean, mean))
    axes = axes.T[::-1][: -(-topics // 2)]
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    model = Topics(mean, np.stack([axes, -axes], axis=1).reshape(-1, AXES)[:topics])

    for _ in range(ROUNDS):

        def members(rows: np.ndarray, model: Topics = model) -> np.ndarray:
            chosen = np.eye(len(model.points))[model.nearest(rows)]
            return (chosen.T @ np.column_stack([np.ones(len(rows)), rows])).ravel()

        sums = _sums(places, members).reshape(-1, AXES + 1)
        moved = sums[:, 1:] / np.maximum(sums[:, :1], 1) - mean
        length = np.linalg.norm(moved, axis=1, keepdims=True)
        points = np.where((sums[:, :1] > 0) & (length > 1e-9), moved / np.maximum(length, 1e-9), model.points)
        if np.allclose(points, model.points, rtol=0, atol=1e-3):
            break
        model = Topics(mean, points)
    return model


def describe_texts(documents: DataFrame, model: Topics, tokenizer: str | None = None) -> DataFrame:
    """All input columns with ``topic``, the number of the nearest cluster, and ``tokens``.

    ``tokens`` is the length of the text in ids and its end mark. A null text is described like an
    empty one. Input columns of these names are replaced.
    """
    path, rows = tokenizer or packing.default_tokenizer(), documents.drop("topic", "tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                best = model.nearest(_places(texts))
                _, bounds = packing.load_tokenizer(path).encode(texts)
                added = [pa.array(best.astype(np.int32)), pa.array(np.diff(bounds) + 1, pa.int64())]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "topic", "tokens"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("topic", IntegerType()), StructField("tokens", LongType())]))


def rake(
    tokens: np.ndarray, cells: list[np.ndarray], targets: list[np.ndarray], keep: float, rounds: int = 1000, tolerance: float = 1e-6
) -> np.ndarray:
    """Tokens that each cell gives so that ``keep`` of all tokens remain, with the targets' shares.

    ``cells`` holds each dimension's category number for every cell, ``targets`` the shares
    of its categories. No cell gives more than it has; where the targets ask for more, the
    result is as near as the tokens allow.
    """
    wanted = keep * tokens.sum()
    given = tokens * keep
    for _ in range(rounds):
        before = given
        for number, share in zip(cells, targets):
            total = np.bincount(number, given, len(share))
            given = np.minimum(given * (share * wanted / np.maximum(total, 1e-300))[number], tokens)
        if np.abs(given - before).sum() <= tolerance * wanted:
            break
    return given


def tempered(tokens: np.ndarray, power: float = 0.7) -> np.ndarray:
    """Shares by a power of the present tokens, which lifts small categories."""
    share = tokens**power
    return share / max(share.sum(), 1e-300)


def _draw(seed: int) -> Column:
    """A number from 0 up to 1 from a document's id and text."""
    return F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(2**53 - 1) / float(2**53)


def _rates(measured: DataFrame, targets: Mapping[str, Mapping[object, float]] | None, keep: float) -> DataFrame:
    """The chance with which each cell's documents are kept; a row per cell, ``MOST_CELLS`` at most."""
    groups = measured.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    cells = sorted(groups.limit(MOST_CELLS + 1).collect(), key=lambda r: tuple(map(repr, r)))
    if len(cells) > MOST_CELLS:
        raise ValueError(f"source, lang and topic have over {MOST_CELLS} combinations; group their rare values first")
    tokens = np.array([r["tokens"] for r in cells], np.float64)
    numbers, shares = [], []
    for name in DIMENSIONS:
        values = {value: i for i, value in enumerate(dict.fromkeys(r[name] for r in cells))}
        number = np.array([values[r[name]] for r in cells], np.int64)
        if targets and name in targets:
            share = np.array([targets[name].get(value, 0.0) for value in values], np.float64)
            share /= max(share.sum(), 1e-300)
        else:
            share = tempered(np.bincount(number, tokens, len(values)))
        numbers.append(number)
        shares.append(share)
    given = rake(tokens, numbers, shares, keep) if cells else tokens
    rates = [(*(r[name] for name in DIMENSIONS), float(g / t)) for r, g, t in zip(cells, given, tokens)]
    fields = [StructField(f"_{name}", measured.schema[name].dataType) for name in DIMENSIONS]
    return measured.sparkSession.createDataFrame(rates, StructType([*fields, StructField("keep_probability", DoubleType())]))


def _sample(documents: DataFrame, rates: DataFrame, draw: Column) -> DataFrame:
    documents = documents.drop("keep_probability")
    same = [documents[name].eqNullSafe(rates[f"_{name}"]) for name in DIMENSIONS]
    kept = documents.join(F.broadcast(rates), same).where(draw < F.col("keep_probability"))
    return kept.select(documents["*"], "keep_probability")


def mix_documents(
    documents: DataFrame,
    targets: Mapping[str, Mapping[object, float]] | None = None,
    keep: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so that about ``keep`` of the tokens remain in the targets' proportions.

    ``documents`` has ``doc_id, text, source, lang, topic, tokens`` and is read twice (see
    :func:`describe_texts`). ``targets`` maps a dimension to the shares of its values; values
    left out get none, and a dimension left out is tempered (see ``tempered``). Null is a category of
    its own. Returns the kept rows with ``keep_probability``, which replaces a column of that name. The
    choice depends on id, text and seed only, so repeated rows share their fate and a repeated
    task decides alike. Without documents nothing is returned.
    """
    return _sample(documents, _rates(documents, targets, keep), _draw(seed))


def mix_report(documents: DataFrame, keep: float = 0.5, seed: int = 0) -> DataFrame:
    """Find topics, rake to tempered shares and return the kept documents' ids, cells and probabilities."""
    described = describe_texts(documents.select("doc_id", "text", "source", "lang"), fit_topics(documents))
    # Texts are read once; what is stored of them is a narrow row each.
    narrow = described.select("doc_id", *DIMENSIONS, "tokens", _draw(seed).alias("draw"))
    narrow = Scratch(documents.sparkSession, "mixing").keep(narrow)
    return _sample(narrow, _rates(narrow, None, keep), F.col("draw")).drop("draw")
